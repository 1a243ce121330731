-- A quotient of counts or amounts to so many places, halves away from zero, in integer arithmetic.
sign($1) * sign($2) * (
    (2 * CAST(abs($1) * 100 AS HUGEINT) * CAST(10 ** $3 AS HUGEINT) + CAST(abs($2) * 100 AS HUGEINT))
    // nullif(2 * CAST(abs($2) * 100 AS HUGEINT), 0)
) / 10 ** $3
