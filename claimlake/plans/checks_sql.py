"""Reference SQL (DuckDB dialect) for the data-quality checks in :mod:`claimlake.plans.checks`."""

from claimlake.plans.feeds_sql import TYPED_CLAIMS, TYPED_CONTRACTS, with_ctes

_FEEDS = with_ctes(TYPED_CLAIMS, TYPED_CONTRACTS)

KEY_UNIQUENESS_REPORT = """
WITH c AS (SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID, count(*) AS n
           FROM claim_feed GROUP BY ALL),
     k AS (SELECT SOURCE_SYSTEM, CONTRACT_ID, count(*) AS n FROM contract_feed GROUP BY ALL)
SELECT 'claim_feed' AS TABLE_NAME, CAST(coalesce(sum(n), 0) AS BIGINT) AS ROWS, count(*) AS DISTINCT_KEYS,
       count(*) FILTER (WHERE n > 1) AS REPEATED_KEYS, coalesce(sum(n), 0) = count(*) AS PASSED FROM c
UNION ALL
SELECT 'contract_feed', CAST(coalesce(sum(n), 0) AS BIGINT), count(*), count(*) FILTER (WHERE n > 1),
       coalesce(sum(n), 0) = count(*) FROM k
"""

CONTRACT_KEY_COLLISIONS = _FEEDS + """
SELECT T_CONTRACT_ID AS CONTRACT_ID,
       count(DISTINCT SOURCE_SYSTEM) + max(CASE WHEN SOURCE_SYSTEM IS NULL THEN 1 ELSE 0 END) AS N_SYSTEMS,
       count(DISTINCT CONTRACT_ID) + max(CASE WHEN CONTRACT_ID IS NULL THEN 1 ELSE 0 END) AS N_RAW_FORMS,
       count(*) AS N_ROWS
FROM tk WHERE T_CONTRACT_ID IS NOT NULL
GROUP BY T_CONTRACT_ID
HAVING N_SYSTEMS > 1 OR N_RAW_FORMS > 1
"""

ORPHAN_CLAIMS = _FEEDS + """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID, T_CONTRACT_ID AS CONTRACT_ID,
       FEED_FILE, RECEIVED_AT
FROM tc
WHERE T_CONTRACT_ID IS NULL
   OR T_CONTRACT_ID NOT IN (SELECT T_CONTRACT_ID FROM tk WHERE T_CONTRACT_ID IS NOT NULL)
"""

CONTRACTS_WITHOUT_CLAIMS = _FEEDS + """
SELECT DISTINCT SOURCE_SYSTEM, T_CONTRACT_ID AS CONTRACT_ID
FROM tk
WHERE T_CONTRACT_ID IS NOT NULL
  AND T_CONTRACT_ID NOT IN (SELECT T_CONTRACT_ID FROM tc WHERE T_CONTRACT_ID IS NOT NULL)
"""

CROSS_SYSTEM_MATCHES = _FEEDS + """
SELECT c.CLAIM_ID, c.T_CONTRACT_ID AS CONTRACT_ID,
       c.CONTRACT_SOURCE_SYSTEM AS CLAIM_CONTRACT_SYSTEM, k.SOURCE_SYSTEM AS CONTRACT_SYSTEM
FROM tc c JOIN tk k ON c.T_CONTRACT_ID = k.T_CONTRACT_ID
WHERE NOT coalesce(c.CONTRACT_SOURCE_SYSTEM = k.SOURCE_SYSTEM, false)
"""

COVERAGE_PERIOD_CHECK = _FEEDS + """
SELECT * FROM (
  SELECT c.CLAIM_ID, c.T_CONTRACT_ID AS CONTRACT_ID, c.T_DATE_OF_LOSS AS DATE_OF_LOSS,
         k.T_FROM AS INSURED_PERIOD_FROM, k.T_TO AS INSURED_PERIOD_TO,
         CASE WHEN c.T_DATE_OF_LOSS IS NULL OR k.T_FROM IS NULL OR k.T_TO IS NULL THEN 'UNKNOWN'
              WHEN c.T_DATE_OF_LOSS < k.T_FROM THEN 'BEFORE_COVER'
              WHEN c.T_DATE_OF_LOSS > k.T_TO THEN 'AFTER_COVER' END AS STATUS
  FROM tc c JOIN tk k ON c.T_CONTRACT_ID = k.T_CONTRACT_ID
) WHERE STATUS IS NOT NULL
"""

CONTRACT_PERIOD_CHECK = _FEEDS + """
SELECT * FROM (
  SELECT SOURCE_SYSTEM, CONTRACT_ID, T_FROM AS INSURED_PERIOD_FROM, T_TO AS INSURED_PERIOD_TO,
         CASE WHEN T_FROM IS NULL THEN 'MISSING_FROM' WHEN T_TO IS NULL THEN 'MISSING_TO'
              WHEN T_TO < T_FROM THEN 'ENDS_BEFORE_START' END AS PROBLEM,
         FEED_FILE
  FROM tk
) WHERE PROBLEM IS NOT NULL
"""

CLAIM_VALUE_CHECKS = with_ctes(TYPED_CLAIMS) + """
, totals AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE CLAIM_ID IS NULL) AS claim_id_missing,
    count(*) FILTER (WHERE CLAIM_TYPE IS NULL OR CLAIM_TYPE NOT IN ('1', '2')) AS claim_type_unknown,
    count(*) FILTER (WHERE T_DATE_OF_LOSS IS NULL) AS loss_date_invalid,
    count(*) FILTER (WHERE T_CREATION_DATE IS NULL) AS creation_invalid,
    count(*) FILTER (WHERE T_DATE_OF_LOSS > CAST(T_CREATION_DATE AS DATE)) AS loss_after_creation,
    count(*) FILTER (WHERE T_AMOUNT IS NULL) AS amount_invalid,
    count(*) FILTER (WHERE T_AMOUNT <= 0) AS amount_not_positive,
    count(*) FILTER (WHERE T_CONTRACT_ID IS NULL) AS contract_id_invalid
  FROM tc
)
SELECT CHECK_NAME, CAST(FAILING_ROWS AS BIGINT) AS FAILING_ROWS, CAST(total AS BIGINT) AS TOTAL_ROWS
FROM totals
UNPIVOT (FAILING_ROWS FOR CHECK_NAME IN (claim_id_missing, claim_type_unknown, loss_date_invalid,
  creation_invalid, loss_after_creation, amount_invalid, amount_not_positive, contract_id_invalid))
"""

CLAIM_ID_FORMAT_PROFILE = """
WITH s AS (
  SELECT CLAIM_ID,
         CASE WHEN CLAIM_ID IS NOT NULL THEN regexp_extract(CLAIM_ID, '^[A-Z_]*', 0) END AS PREFIX,
         CASE WHEN CLAIM_ID IS NOT NULL
              THEN regexp_full_match(regexp_replace(CLAIM_ID, '^[A-Z_]+', ''), '[0-9]+') END AS NUMERIC
  FROM claim_feed
)
SELECT PREFIX, NUMERIC, count(*) AS ROWS, count(DISTINCT CLAIM_ID) AS DISTINCT_IDS
FROM s GROUP BY PREFIX, NUMERIC
"""

CLAIM_NUMBER_OVERFLOW = """
WITH ids AS (SELECT DISTINCT CLAIM_ID, regexp_replace(CLAIM_ID, '^[A-Z_]+', '') AS CLAIM_NUMBER
             FROM claim_feed WHERE CLAIM_ID IS NOT NULL)
SELECT CLAIM_ID, CLAIM_NUMBER FROM ids
WHERE regexp_full_match(CLAIM_NUMBER, '[0-9]+')
  AND (length(ltrim(CLAIM_NUMBER, '0')) > 10
       OR (length(ltrim(CLAIM_NUMBER, '0')) = 10 AND ltrim(CLAIM_NUMBER, '0') > '2147483647'))
"""

DATE_TEXT_PROFILE = with_ctes(TYPED_CLAIMS, TYPED_CONTRACTS) + """
, entries AS (
  SELECT 'claim_feed' AS TABLE_NAME, 'DATE_OF_LOSS' AS COLUMN_NAME, DATE_OF_LOSS AS v, T_DATE_OF_LOSS IS NOT NULL AS ok FROM tc
  UNION ALL SELECT 'claim_feed', 'CREATION_DATE', CREATION_DATE, T_CREATION_DATE IS NOT NULL FROM tc
  UNION ALL SELECT 'contract_feed', 'INSURED_PERIOD_FROM', INSURED_PERIOD_FROM, T_FROM IS NOT NULL FROM tk
  UNION ALL SELECT 'contract_feed', 'INSURED_PERIOD_TO', INSURED_PERIOD_TO, T_TO IS NOT NULL FROM tk
  UNION ALL SELECT 'contract_feed', 'CREATION_DATE', CREATION_DATE, T_CREATION_DATE IS NOT NULL FROM tk
)
SELECT TABLE_NAME, COLUMN_NAME, regexp_replace(v, '[0-9]', '9', 'g') AS SHAPE,
       count(*) AS ROWS, count(*) FILTER (WHERE ok) AS CONVERTED
FROM entries GROUP BY 1, 2, 3
"""

CONVERSION_FAILURE_PROFILE = with_ctes(TYPED_CLAIMS, TYPED_CONTRACTS) + """
, entries AS (
  SELECT 'claim_feed' AS TABLE_NAME, 'CONTRAT_ID' AS COLUMN_NAME, CONTRAT_ID IS NULL AS missing,
         T_CONTRACT_ID IS NOT NULL AS ok FROM tc
  UNION ALL SELECT 'claim_feed', 'DATE_OF_LOSS', DATE_OF_LOSS IS NULL, T_DATE_OF_LOSS IS NOT NULL FROM tc
  UNION ALL SELECT 'claim_feed', 'AMOUNT', AMOUNT IS NULL, T_AMOUNT IS NOT NULL FROM tc
  UNION ALL SELECT 'claim_feed', 'CREATION_DATE', CREATION_DATE IS NULL, T_CREATION_DATE IS NOT NULL FROM tc
  UNION ALL SELECT 'contract_feed', 'CONTRACT_ID', CONTRACT_ID IS NULL, T_CONTRACT_ID IS NOT NULL FROM tk
  UNION ALL SELECT 'contract_feed', 'INSURED_PERIOD_FROM', INSURED_PERIOD_FROM IS NULL, T_FROM IS NOT NULL FROM tk
  UNION ALL SELECT 'contract_feed', 'INSURED_PERIOD_TO', INSURED_PERIOD_TO IS NULL, T_TO IS NOT NULL FROM tk
  UNION ALL SELECT 'contract_feed', 'CREATION_DATE', CREATION_DATE IS NULL, T_CREATION_DATE IS NOT NULL FROM tk
)
SELECT TABLE_NAME, COLUMN_NAME,
       count(*) FILTER (WHERE missing) AS MISSING,
       count(*) FILTER (WHERE ok) AS CONVERTED,
       count(*) FILTER (WHERE NOT missing AND NOT ok) AS FAILED
FROM entries GROUP BY 1, 2
"""

FEED_FILE_MANIFEST = """
WITH d AS (SELECT *, count(*) AS n FROM claim_feed GROUP BY ALL)
SELECT FEED_FILE, CAST(sum(n) AS BIGINT) AS ROWS, count(*) AS DISTINCT_ROWS,
       count(DISTINCT CLAIM_ID) AS DISTINCT_CLAIMS,
       min(RECEIVED_AT) AS FIRST_RECEIVED, max(RECEIVED_AT) AS LAST_RECEIVED
FROM d GROUP BY FEED_FILE
"""

REDELIVERED_ROWS = """
WITH c AS (SELECT *, count(*) AS n FROM claim_feed GROUP BY ALL),
     k AS (SELECT *, count(*) AS n FROM contract_feed GROUP BY ALL)
SELECT * FROM (
  SELECT 'claim_feed' AS TABLE_NAME, FEED_FILE, CAST(sum(n - 1) AS BIGINT) AS EXTRA_COPIES,
         count(*) FILTER (WHERE n > 1) AS ROWS_AFFECTED FROM c GROUP BY FEED_FILE
  UNION ALL
  SELECT 'contract_feed', FEED_FILE, CAST(sum(n - 1) AS BIGINT), count(*) FILTER (WHERE n > 1)
  FROM k GROUP BY FEED_FILE
) WHERE EXTRA_COPIES > 0
"""

LATE_ARRIVALS = with_ctes(TYPED_CLAIMS) + """
SELECT CLAIM_ID, FEED_FILE, T_CREATION_DATE AS CREATION_DATE, RECEIVED_AT,
       CAST(floor((epoch_us(RECEIVED_AT) - epoch_us(T_CREATION_DATE)) / 86400000000.0) AS BIGINT) AS LAG_DAYS
FROM tc
WHERE T_CREATION_DATE IS NOT NULL
  AND epoch_us(RECEIVED_AT) - epoch_us(T_CREATION_DATE) > 30 * 86400000000
"""


_RAW_CLAIM_NAMES = "['SOURCE_SYSTEM', 'CLAIM_ID', 'CONTRACT_SOURCE_SYSTEM', 'CONTRAT_ID', 'CLAIM_TYPE', 'DATE_OF_LOSS', 'AMOUNT', 'CREATION_DATE']"
_RAW_CONTRACT_NAMES = "['SOURCE_SYSTEM', 'CONTRACT_ID', 'CONTRACT_TYPE', 'INSURED_PERIOD_FROM', 'INSURED_PERIOD_TO', 'CREATION_DATE']"

CSV_SCHEMA_DRIFT = f"""
WITH heads AS (
  SELECT FILE_NAME, arg_min(LINE, LINE_NO) AS raw, {_RAW_CLAIM_NAMES} AS expected FROM claim_lines GROUP BY FILE_NAME
  UNION ALL
  SELECT FILE_NAME, arg_min(LINE, LINE_NO), {_RAW_CONTRACT_NAMES} FROM contract_lines GROUP BY FILE_NAME
),
named AS (
  SELECT FILE_NAME, expected,
    list_transform(
      string_split(regexp_replace(regexp_replace(raw, '^' || chr(65279), ''), '\\r+$', ''), ','),
      lambda n: regexp_replace(n, '^"(.*)"$', '\\1')) AS names
  FROM heads
)
SELECT FILE_NAME,
  array_to_string(names, ',') AS HEADER,
  array_to_string(list_filter(expected, lambda x: NOT list_contains(names, x)), ',') AS MISSING,
  array_to_string(list_filter(names, lambda x: NOT list_contains(expected, x)), ',') AS EXTRA,
  list_filter(names, lambda x: list_contains(expected, x))
    = list_filter(expected, lambda x: list_contains(names, x)) AS SAME_ORDER
FROM named
"""

REFERENCE_SQL = {
    "key_uniqueness_report": KEY_UNIQUENESS_REPORT,
    "contract_key_collisions": CONTRACT_KEY_COLLISIONS,
    "orphan_claims": ORPHAN_CLAIMS,
    "contracts_without_claims": CONTRACTS_WITHOUT_CLAIMS,
    "cross_system_matches": CROSS_SYSTEM_MATCHES,
    "coverage_period_check": COVERAGE_PERIOD_CHECK,
    "contract_period_check": CONTRACT_PERIOD_CHECK,
    "claim_value_checks": CLAIM_VALUE_CHECKS,
    "claim_id_format_profile": CLAIM_ID_FORMAT_PROFILE,
    "claim_number_overflow": CLAIM_NUMBER_OVERFLOW,
    "date_text_profile": DATE_TEXT_PROFILE,
    "conversion_failure_profile": CONVERSION_FAILURE_PROFILE,
    "feed_file_manifest": FEED_FILE_MANIFEST,
    "redelivered_rows": REDELIVERED_ROWS,
    "late_arrivals": LATE_ARRIVALS,
}
