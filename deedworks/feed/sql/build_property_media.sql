SELECT row_seq, IF(photo, 'photo', 'floor_plan') AS media_type, mls_listing_number AS mls_number, property_id,
    IF(photo, 'Main Property Photo', 'Floor Plan') AS title, photo AS is_primary,
    '/media/property_' || property_id || IF(photo, '/main.jpg', '/floorplan.pdf') AS file_url,
    listing_agent_email AS uploaded_by
FROM (SELECT *, unnest([true, false]) AS photo FROM ${feed_rows})
JOIN (
    SELECT mls_listing_number, row_number() OVER (ORDER BY min(row_seq)) AS property_id
    FROM ${feed_rows} WHERE mls_listing_number <> '' GROUP BY mls_listing_number
) USING (mls_listing_number)
