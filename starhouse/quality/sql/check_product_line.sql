SELECT layer, prd_id, prd_line
FROM products_in_both_layers
WHERE regexp_matches(prd_line, '^[mrst] *$|^ +[^ ]') IS NOT FALSE
