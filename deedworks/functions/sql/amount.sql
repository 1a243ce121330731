-- The number in a text, in cents.
TRY_CAST({{numeral $1}} AS DECIMAL(12, 2))
