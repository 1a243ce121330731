SELECT row_seq, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, mls_listing_number AS mls_number,
    'amenity' AS feature_type, unnest(names) AS feature_name
FROM (SELECT *, {{items property_features_list}} AS names FROM ${feed_rows})
WHERE mls_listing_number <> '' AND list_max(list_transform(names, lambda name: length(name))) <= 100
