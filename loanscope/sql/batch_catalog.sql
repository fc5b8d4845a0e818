-- batch_catalog: reference result in DuckDB SQL over the raw tables.
SELECT 0 AS agency_id, source_file,
       CASE WHEN lower(source_file) LIKE '%harp%' THEN 'HARP'
            ELSE regexp_extract(source_file, '((19|20)[0-9]{2}Q[1-4])', 1) END AS batch,
       lower(source_file) LIKE '%harp%' AS is_harp,
       count(DISTINCT loan_sequence_number) AS loan_count, count(*) AS row_count
FROM fannie_acquisition GROUP BY source_file
UNION ALL
SELECT 1, source_file,
       CASE WHEN lower(source_file) LIKE '%harp%' THEN 'HARP'
            ELSE regexp_extract(source_file, 'Q([1-4])((19|20)[0-9]{2})', 2) || 'Q'
                 || regexp_extract(source_file, 'Q([1-4])((19|20)[0-9]{2})', 1) END,
       lower(source_file) LIKE '%harp%',
       count(DISTINCT loan_sequence_number), count(*)
FROM freddie_origination GROUP BY source_file
