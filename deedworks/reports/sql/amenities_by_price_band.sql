SELECT * EXCLUDE (in_band), {{percent feature_count; in_band}} AS percentage_in_range
FROM (
    SELECT *, sum(feature_count) OVER (PARTITION BY price_range) AS in_band
    FROM (
        SELECT ['Under $300K', '$300K-500K', '$500K-750K', 'Over $750K']
                [1 + len(list_filter([300000, 500000, 750000], lambda bound: list_price >= bound))] AS price_range,
            feature_type, feature_name, count(*) AS feature_count
        FROM listings JOIN ${feature_entries} USING (property_id)
        WHERE list_price > 0 AND current_status IN ('active', 'sold') GROUP BY ALL
    )
    WHERE feature_count >= 5
)
