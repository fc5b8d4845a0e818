-- zero_balance_events: reference result in DuckDB SQL over the raw tables.
WITH events AS (
    SELECT DISTINCT 0 AS agency_id, loan_sequence_number, reporting_period AS date,
           CAST(nullif(trim(zero_balance_code), '') AS INTEGER) AS zero_balance_code,
           make_date(CAST(split_part(zero_balance_date, '/', 2) AS INTEGER), CAST(split_part(zero_balance_date, '/', 1) AS INTEGER), 1) AS zero_balance_date
    FROM fannie_performance WHERE zero_balance_code IS NOT NULL
    UNION
    SELECT DISTINCT 1, loan_sequence_number, make_date(CAST(reporting_period AS INTEGER) // 100, CAST(reporting_period AS INTEGER) % 100, 1),
           CAST(nullif(trim(zero_balance_code), '') AS INTEGER),
           make_date(CAST(zero_balance_effective_date AS INTEGER) // 100, CAST(zero_balance_effective_date AS INTEGER) % 100, 1)
    FROM freddie_performance WHERE zero_balance_code IS NOT NULL
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY date) AS INTEGER) AS event_rank
    FROM events
)
SELECT * FROM ranked
