-- Every data line with its fields and what is wrong with it. A feed's kinds give one letter per field:
-- text, int, long, date or moment.
WITH kinds(feed, letters) AS (VALUES
    ('crm_cust_info', 'ltttttd'), ('crm_prd_info', 'lttitmm'), ('crm_sales_details', 'ttliiiiii'),
    ('erp_cust_az12', 'tdt'), ('erp_loc_a101', 'tt'), ('erp_px_cat_g1v2', 'tttt')),
data_lines AS (
    SELECT feed, file_name, line_no, regexp_replace(l.line_text, '\r$', '') AS text, letters,
        [nullif(field, '') FOR field IN string_split(text, ',')] AS fields
    FROM feed_lines l JOIN kinds USING (feed)
    WHERE line_no > 1 AND text != ''),
judged AS (
    SELECT feed, file_name, line_no, text AS line_text, fields, CASE
        WHEN len(fields) != length(letters) THEN 'field_count'
        WHEN list_bool_or(list_transform(fields, lambda field, place: field IS NOT NULL AND NOT CASE letters[place]
            WHEN 't' THEN true
            WHEN 'i' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
            WHEN 'l' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND field[:4] != '0000'
                AND try_cast(field[:10] AS DATE) IS NOT NULL AND (letters[place] = 'm' OR length(field) = 10)
            END)) THEN 'bad_value'
        WHEN list_bool_or(list_transform(fields, lambda field, place: letters[place] = 't' AND length(field) > 50))
            THEN 'too_long'
        END AS reason
    FROM data_lines)
SELECT *, count(reason) OVER (PARTITION BY feed, file_name) > 10 AS file_refused FROM judged
