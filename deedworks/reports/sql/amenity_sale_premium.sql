WITH indexed AS (
    SELECT property_id, unit_price / avg(unit_price) OVER (PARTITION BY zip_code) AS score FROM ${measured_sales}
), owned AS (
    SELECT DISTINCT property_id, lower(trim(feature_name, ' ')) AS amenity FROM ${feature_entries}
)
SELECT *, index_with / index_without AS price_ratio
FROM (
    SELECT *, (SELECT avg(score) FROM indexed
               WHERE property_id NOT IN (SELECT property_id FROM owned WHERE owned.amenity = common.amenity)) AS index_without
    FROM (
        SELECT amenity, count(*) AS sales_with, avg(score) AS index_with
        FROM indexed JOIN owned USING (property_id) WHERE amenity <> '' GROUP BY amenity HAVING sales_with >= 3
    ) AS common
)
