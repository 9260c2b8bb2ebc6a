"""Reference SQL (DuckDB dialect) for the business reports in :mod:`claimlake.plans.reports`."""

from claimlake.plans.feeds_sql import TRANSACTIONS, TYPED_CLAIMS, TYPED_CONTRACTS, with_ctes

_TX = with_ctes(TYPED_CLAIMS, TYPED_CONTRACTS, TRANSACTIONS)

TRANSACTION_CONTROL_TOTALS = _TX + """
SELECT TRANSACTION_TYPE, TRANSACTION_DIRECTION,
       count(*) AS ROWS,
       count(*) FILTER (WHERE CONFORMED_VALUE IS NULL) AS NULL_VALUES,
       count(*) FILTER (WHERE CONTRACT_SOURCE_SYSTEM_ID IS NULL) AS ORPHANS,
       CAST(sum(CONFORMED_VALUE) AS DECIMAL(38,5)) AS VALUE_SUM
FROM tx GROUP BY TRANSACTION_TYPE, TRANSACTION_DIRECTION
"""

CONTRACT_CLAIM_SUMMARY = _TX + """
SELECT CONTRACT_SOURCE_SYSTEM_ID,
       count(*) AS ROWS,
       count(DISTINCT NSE_KEY) AS DISTINCT_CLAIMS,
       CAST(sum(CONFORMED_VALUE) AS DECIMAL(38,5)) AS TOTAL_VALUE,
       min(BUSINESS_DATE) AS FIRST_LOSS,
       max(BUSINESS_DATE) AS LAST_LOSS
FROM tx WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL
GROUP BY CONTRACT_SOURCE_SYSTEM_ID
"""

TOP_CONTRACTS_BY_VALUE = _TX + """
, totals AS (
  SELECT CONTRACT_SOURCE_SYSTEM_ID, CAST(sum(CONFORMED_VALUE) AS DECIMAL(38,5)) AS TOTAL_VALUE
  FROM tx WHERE CONTRACT_SOURCE_SYSTEM_ID IS NOT NULL
  GROUP BY CONTRACT_SOURCE_SYSTEM_ID
)
SELECT CAST(row_number() OVER (ORDER BY TOTAL_VALUE DESC, CONTRACT_SOURCE_SYSTEM_ID) AS INTEGER) AS RANK,
       CONTRACT_SOURCE_SYSTEM_ID, TOTAL_VALUE
FROM totals WHERE TOTAL_VALUE IS NOT NULL
QUALIFY RANK <= 100
"""

MONTHLY_LOSS_TREND = _TX + """
, monthly AS (
  SELECT CAST(date_trunc('month', BUSINESS_DATE) AS DATE) AS LOSS_MONTH, TRANSACTION_TYPE,
         count(*) AS ROWS,
         CAST(coalesce(sum(CONFORMED_VALUE), 0) AS DECIMAL(38,5)) AS VALUE_SUM
  FROM tx WHERE BUSINESS_DATE IS NOT NULL
  GROUP BY 1, 2
)
SELECT LOSS_MONTH, TRANSACTION_TYPE, ROWS, VALUE_SUM,
       CAST(sum(VALUE_SUM) OVER (PARTITION BY TRANSACTION_TYPE ORDER BY LOSS_MONTH
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,5))
         AS RUNNING_SUM
FROM monthly
"""

YEARLY_TYPE_PIVOT = _TX + """
SELECT CAST(year(BUSINESS_DATE) AS INTEGER) AS LOSS_YEAR,
       CAST(sum(CONFORMED_VALUE) FILTER (WHERE TRANSACTION_TYPE = 'Private') AS DECIMAL(38,5)) AS PRIVATE,
       CAST(sum(CONFORMED_VALUE) FILTER (WHERE TRANSACTION_TYPE = 'Corporate') AS DECIMAL(38,5)) AS CORPORATE,
       CAST(sum(CONFORMED_VALUE) FILTER (WHERE TRANSACTION_TYPE = 'Unknown') AS DECIMAL(38,5)) AS UNKNOWN
FROM tx WHERE BUSINESS_DATE IS NOT NULL
GROUP BY 1
"""

DIRECTION_ROLLUP = _TX + """
SELECT CASE grouping(TRANSACTION_DIRECTION, TRANSACTION_TYPE)
         WHEN 0 THEN 'detail' WHEN 1 THEN 'direction' ELSE 'total' END AS LEVEL,
       TRANSACTION_DIRECTION, TRANSACTION_TYPE,
       count(*) AS ROWS,
       CAST(sum(CONFORMED_VALUE) AS DECIMAL(38,5)) AS VALUE_SUM
FROM tx
GROUP BY ROLLUP (TRANSACTION_DIRECTION, TRANSACTION_TYPE)
"""

REPORTING_LAG_STATS = _TX + """
, lags AS (
  SELECT TRANSACTION_TYPE, datediff('day', BUSINESS_DATE, CAST(CREATION_DATE AS DATE)) AS LAG
  FROM tx WHERE BUSINESS_DATE IS NOT NULL AND CREATION_DATE IS NOT NULL
)
SELECT TRANSACTION_TYPE, count(*) AS ROWS,
       CAST(min(LAG) AS INTEGER) AS MIN_LAG, CAST(max(LAG) AS INTEGER) AS MAX_LAG,
       CAST(avg(LAG) AS DOUBLE) AS AVG_LAG,
       CAST(quantile_cont(LAG, 0.5) AS DOUBLE) AS MEDIAN_LAG
FROM lags GROUP BY TRANSACTION_TYPE
"""

CONTRACT_TYPE_EXPOSURE = with_ctes(TYPED_CLAIMS, TYPED_CONTRACTS) + """
SELECT k.CONTRACT_TYPE, count(*) AS PAIRS, CAST(sum(c.T_AMOUNT) AS DECIMAL(38,5)) AS VALUE_SUM
FROM tc c JOIN tk k ON c.T_CONTRACT_ID = k.T_CONTRACT_ID
GROUP BY k.CONTRACT_TYPE
"""

SOURCE_SYSTEM_MATRIX = with_ctes(TYPED_CLAIMS, TYPED_CONTRACTS) + """
SELECT c.SOURCE_SYSTEM, c.CONTRACT_SOURCE_SYSTEM, count(*) AS ROWS,
       count(*) FILTER (WHERE c.T_CONTRACT_ID IN (SELECT T_CONTRACT_ID FROM tk WHERE T_CONTRACT_ID IS NOT NULL))
         AS MATCHED
FROM tc c
GROUP BY c.SOURCE_SYSTEM, c.CONTRACT_SOURCE_SYSTEM
"""

LAYER_RECONCILIATION = _TX + """
SELECT 'raw' AS LAYER, count(*) AS ROWS, count(*) FILTER (WHERE AMOUNT IS NULL) AS NULL_AMOUNTS,
       CAST(NULL AS DECIMAL(38,5)) AS AMOUNT_SUM FROM tc
UNION ALL
SELECT 'clean', count(*), count(*) FILTER (WHERE T_AMOUNT IS NULL), CAST(sum(T_AMOUNT) AS DECIMAL(38,5)) FROM tc
UNION ALL
SELECT 'serving', count(*), count(*) FILTER (WHERE CONFORMED_VALUE IS NULL),
       CAST(sum(CONFORMED_VALUE) AS DECIMAL(38,5)) FROM tx
"""

REFERENCE_SQL = {
    "transaction_control_totals": TRANSACTION_CONTROL_TOTALS,
    "contract_claim_summary": CONTRACT_CLAIM_SUMMARY,
    "top_contracts_by_value": TOP_CONTRACTS_BY_VALUE,
    "monthly_loss_trend": MONTHLY_LOSS_TREND,
    "yearly_type_pivot": YEARLY_TYPE_PIVOT,
    "direction_rollup": DIRECTION_ROLLUP,
    "reporting_lag_stats": REPORTING_LAG_STATS,
    "contract_type_exposure": CONTRACT_TYPE_EXPOSURE,
    "source_system_matrix": SOURCE_SYSTEM_MATRIX,
    "layer_reconciliation": LAYER_RECONCILIATION,
}
