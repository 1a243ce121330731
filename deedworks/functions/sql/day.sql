-- The calendar day in a text.
list_transform([{{trimmed $1}}], lambda written: CAST(CASE
    WHEN regexp_matches(written, '^0000|0000$') THEN NULL
    WHEN regexp_full_match(written, '\d\d\d\d-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
    WHEN regexp_full_match(written, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(written, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(written, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime(written, '%m/%d/%Y')
    WHEN regexp_full_match(written, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(left(written, -2) || '20' || right(written, 2), '%m/%d/%Y')
END AS DATE))[1]
