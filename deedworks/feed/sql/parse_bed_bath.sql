SELECT row_seq,
    IF(found[1] = 'Studio', 0, TRY_CAST(rtrim(found[1], 'BR') AS INTEGER)) AS bedrooms,
    TRY_CAST(rtrim(found[2], 'BA') AS DECIMAL(3, 1)) AS bathrooms
FROM (
    SELECT row_seq, string_split(regexp_extract(bed_bath_info, '([0-9]+BR|Studio)/[0-9]+(\.[0-9]+)?BA'), '/') AS found
    FROM ${feed_rows}
)
