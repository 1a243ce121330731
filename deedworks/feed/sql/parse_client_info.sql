SELECT row_seq, side, names[1] AS first_name, coalesce(array_to_string(names[2:], ' '), '') AS last_name,
    parts[2] AS profession,
    TRY_CAST(TRY_CAST(figures[1] AS DECIMAL(28, 16)) * IF(figures[2] IS NULL, 1, units[1]) AS DECIMAL(12, 2)) AS budget_min,
    TRY_CAST(TRY_CAST(figures[2] AS DECIMAL(28, 16)) * IF(figures[1] IS NULL, NULL, units[2]) AS DECIMAL(12, 2)) AS budget_max,
    parts[4] AS notes
FROM (
    SELECT *, {{words parts[1]}} AS names,
        IF(contains(parts[3], 'Budget') AND contains(parts[3], '-'),
           string_split(replace(parts[3], 'Budget ', ''), '-'), NULL) AS bounds,
        list_transform(bounds, lambda bound: {{numeral regexp_replace(bound, '[MK]', '', 'g')}}) AS figures,
        list_transform(bounds, lambda bound: IF(contains(bound, 'M'), 1000000, IF(contains(bound, 'K'), 1000, 1))) AS units
    FROM ${named_parties}
)
