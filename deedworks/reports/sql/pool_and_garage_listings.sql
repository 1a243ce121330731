SELECT property_id, address, city, state, array_to_string(list_sort(names), ', ') AS features
FROM listings
JOIN (
    SELECT property_id, list(feature_name) AS names FROM ${feature_entries} WHERE feature_name IS NOT NULL GROUP BY ALL
    HAVING bool_or(contains(lower(feature_name), 'pool')) AND bool_or(contains(lower(feature_name), 'garage'))
) USING (property_id)
