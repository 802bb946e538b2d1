WITH spans AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, count(*) AS lines, sum(sls_sales) AS sales
    FROM silver_sales
    WHERE ordered IS NOT NULL AND (shipped IS NULL OR shipped >= ordered)
    GROUP BY ALL)
SELECT backlog_date,
    ifnull(sum(lines) FILTER (ordered = backlog_date), 0)::BIGINT AS lines_ordered,
    ifnull(sum(lines) FILTER (shipped = backlog_date), 0)::BIGINT AS lines_shipped,
    ifnull(sum(lines) FILTER (shipped IS DISTINCT FROM backlog_date), 0)::BIGINT AS open_lines,
    ifnull(sum(sales) FILTER (shipped IS DISTINCT FROM backlog_date), 0)::BIGINT AS open_sales
FROM (SELECT ordered AS backlog_date FROM spans UNION SELECT shipped FROM spans)
JOIN spans ON backlog_date BETWEEN ordered AND ifnull(shipped, DATE '9999-12-31')
GROUP BY backlog_date
