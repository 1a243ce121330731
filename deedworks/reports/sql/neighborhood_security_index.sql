SELECT city, zip_code, n AS total_properties, whole_value AS avg_property_value, guarded AS security_properties,
    {{percent guarded; n}} AS security_feature_percentage,
    IF(2 * guarded >= n, 'High Security Area', IF(4 * guarded >= n, 'Medium Security Area', 'Standard Area'))
        AS security_rating,
    {{round_double 100 * level / avg(level) OVER (); 2}} AS relative_value_index
FROM (
    SELECT city, zip_code, count(*) AS n, avg(list_price) AS level, {{whole_mean list_price}} AS whole_value,
        count(*) FILTER (regexp_matches(lower(feature_name), 'security|alarm|gate')) AS guarded
    FROM listings LEFT JOIN ${feature_entries} USING (property_id)
    WHERE list_price > 0 AND current_status IN ('active', 'sold') GROUP BY city, zip_code
)
WHERE n >= 5
