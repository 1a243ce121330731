WITH lists AS (
    SELECT * FROM (SELECT *, {{items documents_required}} AS names FROM ${typed_feed})
    WHERE is_deal AND documents_required <> '' AND len(list_filter(names, lambda name: length(name) > 200)) = 0
)
SELECT row_seq, CAST(place AS INTEGER) AS position, transaction_id AS transaction_code, name AS document_name,
    CASE WHEN name = 'Title Report' THEN 'title_report' WHEN name = 'Inspection' THEN 'inspection_report'
        WHEN name IN ('Appraisal', 'Disclosure', 'Contract', 'Insurance') THEN lower(name) ELSE 'other' END AS document_type,
    '/documents/' || replace(lower(name), ' ', '_') || '.pdf' AS file_path, true AS is_required
FROM (SELECT row_seq, transaction_id, generate_subscripts(names, 1) AS place, unnest(names) AS name FROM lists)
UNION ALL
SELECT row_seq, CAST(len(names) + 1 AS INTEGER), transaction_id, 'Property Appraisal Report', 'appraisal',
    '/documents/appraisal_' || transaction_id || '.pdf', true
FROM lists WHERE appraised <> 0 AND inspected_on IS NOT NULL
