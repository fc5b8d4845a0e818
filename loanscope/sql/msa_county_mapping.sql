-- msa_county_mapping: reference result in DuckDB SQL over the raw tables.
SELECT DISTINCT cbsa_code AS msa, cbsa_name AS msa_name, state_fips, county_fips, county, state_abbreviation
FROM county_crosswalk
UNION ALL
SELECT msad_code, msad_name, state_fips, county_fips, county, state_abbreviation
FROM county_crosswalk WHERE msad_code IS NOT NULL
