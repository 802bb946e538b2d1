SELECT if(birthdate IS NULL, 'n/a',
        ['Under 20', '20-29', '30-39', '40-49', '50 and Above'][least(5, greatest(1, (2002 - year(birthdate)) // 10))])
        AS age_group,
    count(*) AS customers
FROM dim_customers
GROUP BY ALL
