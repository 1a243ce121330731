SELECT feature_type, feature_name, count(*) AS properties_with_feature,
    {{whole_mean monthly_rent}} AS avg_rent_with_feature,
    CAST({{round_double avg(monthly_rent) - max(typical); 0}} AS BIGINT) AS rent_premium,
    {{round_double avg(monthly_rent / square_footage) FILTER (square_footage <> 0); 2}} AS rent_per_sqft
FROM (SELECT *, avg(monthly_rent) OVER () AS typical FROM ${let_homes}) JOIN ${feature_entries} USING (property_id)
WHERE current_status = 'rented'
GROUP BY feature_type, feature_name HAVING properties_with_feature >= 3
