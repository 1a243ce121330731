-- The trimmed text if it is a number, else null.
nullif(regexp_extract({{trimmed $1}}, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), '')
