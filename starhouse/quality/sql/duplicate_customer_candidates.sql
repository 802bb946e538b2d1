-- DuckDB's levenshtein counts bytes, so the characters of each pair are first mapped to single-byte ones.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, string_split(upper(cst_firstname || ' ' || cst_lastname), '') AS letters
    FROM silver_customers JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_firstname != '' AND cst_lastname != ''),
compared AS (
    SELECT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b, bdate, levenshtein(
        array_to_string([chr(list_position(a.letters || b.letters, letter)) FOR letter IN a.letters], ''),
        array_to_string([chr(list_position(a.letters || b.letters, letter)) FOR letter IN b.letters], '')) AS edits
    FROM people a JOIN people b USING (bdate)
    WHERE a.cst_id < b.cst_id)
SELECT customer_id_a, customer_id_b, min(bdate) AS birthdate, edits::INT AS name_distance
FROM compared
WHERE edits <= 2
GROUP BY ALL
