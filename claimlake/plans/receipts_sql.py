"""Reference SQL (DuckDB dialect) for :mod:`claimlake.plans.receipts`: the transactions are built
and each line looks for its own."""

from claimlake.plans.delivery_sql import CLAIM_FILE_ROWS, CSV_INGEST, CSV_MALFORMED_LINES, LAND_RAW_CONTRACTS
from claimlake.plans.feeds_sql import typed_claims, typed_contracts, with_ctes

DELIVERY_RECEIPTS = with_ctes(
    f"skipped AS ({CSV_MALFORMED_LINES})",
    f"parsed AS ({CSV_INGEST})",
    f"accepted AS ({CLAIM_FILE_ROWS})",
    f"contracts AS ({LAND_RAW_CONTRACTS})",
    typed_claims("accepted"),
    typed_contracts("contracts"),
    "tx AS (SELECT tc.*, tk.T_CONTRACT_ID AS HELD FROM tc LEFT JOIN tk ON tc.T_CONTRACT_ID = tk.T_CONTRACT_ID)",
    "keyed AS (SELECT *, count(*) OVER (PARTITION BY HELD, CLAIM_ID) AS N FROM tx)",
) + """
SELECT FILE_NAME, min(LINE_NO) AS LINE_NO, 'HEADER' AS OUTCOME, NULL AS LOST_VALUES FROM claim_lines GROUP BY FILE_NAME
UNION ALL
SELECT FILE_NAME, LINE_NO, KIND, NULL FROM skipped
WHERE KIND IN ('BLANK', 'REPEATED_HEADER') AND FILE_NAME IN (SELECT FILE_NAME FROM claim_lines)
UNION ALL
SELECT FILE_NAME, LINE_NO, 'FILE_REJECTED', NULL FROM parsed WHERE FILE_NAME NOT IN (SELECT FILE_NAME FROM accepted)
UNION ALL
SELECT DISTINCT FILE_NAME, LINE_NO,
  CASE WHEN CLAIM_ID IS NULL THEN 'ID_MISSING' WHEN N > 1 THEN 'KEY_REPEATED' WHEN HELD IS NULL THEN 'ORPHAN' ELSE 'SERVED' END,
  concat_ws(',', CASE WHEN CONTRAT_ID IS NOT NULL AND T_CONTRACT_ID IS NULL THEN 'CONTRAT_ID' END,
                 CASE WHEN DATE_OF_LOSS IS NOT NULL AND T_DATE_OF_LOSS IS NULL THEN 'DATE_OF_LOSS' END,
                 CASE WHEN AMOUNT IS NOT NULL AND T_AMOUNT IS NULL THEN 'AMOUNT' END,
                 CASE WHEN CREATION_DATE IS NOT NULL AND T_CREATION_DATE IS NULL THEN 'CREATION_DATE' END)
FROM keyed
"""

REFERENCE_SQL = {"delivery_receipts": DELIVERY_RECEIPTS}
