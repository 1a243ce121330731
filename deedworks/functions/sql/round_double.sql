-- A double rounded to so many places, ignoring binary noise.
CAST(round(CAST($1 AS DECIMAL(30, 10)), $2) AS DOUBLE)
