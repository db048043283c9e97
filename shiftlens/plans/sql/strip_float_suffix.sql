SELECT row_id, regexp_replace(COLUMNS(['planned_seller', 'substitute_seller']), '\.0$', '')
FROM shifts
