-- freddie_zero_balance_table: reference result in DuckDB SQL over the raw tables.
SELECT loan_sequence_number,
       make_date(CAST(reporting_period AS INTEGER) // 100, CAST(reporting_period AS INTEGER) % 100, 1) AS date,
       CAST(nullif(trim(zero_balance_code), '') AS INTEGER) AS zero_balance_code,
       make_date(CAST(zero_balance_effective_date AS INTEGER) // 100, CAST(zero_balance_effective_date AS INTEGER) % 100, 1) AS zero_balance_date,
       make_date(CAST(ddlpi AS INTEGER) // 100, CAST(ddlpi AS INTEGER) % 100, 1) AS last_paid_installment_date,
       mi_recoveries,
       CASE WHEN trim(net_sales_proceeds) IN ('C', 'U') THEN NULL ELSE CAST(trim(net_sales_proceeds) AS DECIMAL(14, 2)) END AS net_sales_proceeds,
       non_mi_recoveries,
       expenses,
       legal_costs,
       maintenance_costs,
       taxes_and_insurance,
       miscellaneous_expenses,
       actual_loss_calculation,
       modification_cost,
       CAST(NULL AS DATE) AS foreclosure_date,
       CAST(NULL AS DATE) AS disposition_date,
       CAST(NULL AS DECIMAL(14, 2)) AS foreclosure_costs,
       CAST(NULL AS DECIMAL(14, 2)) AS preservation_and_repair_costs,
       CAST(NULL AS DECIMAL(14, 2)) AS asset_recovery_costs,
       CAST(NULL AS DECIMAL(14, 2)) AS associated_taxes,
       CAST(NULL AS DECIMAL(14, 2)) AS net_sale_proceeds,
       CAST(NULL AS DECIMAL(14, 2)) AS credit_enhancement_proceeds,
       CAST(NULL AS DECIMAL(14, 2)) AS repurchase_make_whole_proceeds,
       CAST(NULL AS DECIMAL(14, 2)) AS other_foreclosure_proceeds,
       CAST(NULL AS DECIMAL(14, 2)) AS non_interest_bearing_upb,
       CAST(NULL AS DECIMAL(14, 2)) AS principal_forgiveness_upb,
       CAST(NULL AS VARCHAR) AS repurchase_make_whole_proceeds_flag,
       CAST(NULL AS DECIMAL(14, 2)) AS foreclosure_principal_write_off_amount,
       CAST(NULL AS VARCHAR) AS servicing_activity_indicator
FROM (SELECT DISTINCT * FROM freddie_performance WHERE zero_balance_code IS NOT NULL) p
WHERE loan_sequence_number IN (SELECT loan_sequence_number FROM freddie_origination)
