-- The mean as a whole number.
CAST({{rounded sum($1); count($1); 0}} AS BIGINT)
