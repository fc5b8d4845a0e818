-- msa_names: reference result in DuckDB SQL over the raw tables.
WITH own AS (
    SELECT DISTINCT coalesce(msad_code, cbsa_code) AS msa,
           coalesce(msad_name, cbsa_name) AS name
    FROM county_crosswalk WHERE coalesce(msad_code, cbsa_code) IS NOT NULL
)
SELECT * FROM own
UNION ALL
SELECT DISTINCT cbsa_code, cbsa_name FROM county_crosswalk
WHERE cbsa_code IS NOT NULL AND cbsa_code NOT IN (SELECT msa FROM own)
