-- One row per entry of a listing's features.
SELECT property_id, entry.feature_type, entry.feature_name, entry.feature_value
FROM (SELECT property_id, unnest(features) AS entry FROM listings)
