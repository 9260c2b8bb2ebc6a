"""Reference SQL (DuckDB dialect) for :mod:`claimlake.plans.versions` and the clean jobs."""

from claimlake.plans.feeds_sql import TYPED_CLAIMS, TYPED_CONTRACTS, with_ctes

_CLAIM_ORDER = """RECEIVED_AT DESC NULLS LAST, FEED_FILE DESC NULLS LAST, CLAIM_TYPE DESC NULLS LAST,
  DATE_OF_LOSS DESC NULLS LAST, AMOUNT DESC NULLS LAST, CREATION_DATE DESC NULLS LAST"""
_CONTRACT_ORDER = """RECEIVED_AT DESC NULLS LAST, FEED_FILE DESC NULLS LAST, CONTRACT_TYPE DESC NULLS LAST,
  INSURED_PERIOD_FROM DESC NULLS LAST, INSURED_PERIOD_TO DESC NULLS LAST, CREATION_DATE DESC NULLS LAST"""

LATEST_CLAIM_VERSIONS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID
                               ORDER BY {_CLAIM_ORDER}) AS rn
  FROM claim_feed
) WHERE rn = 1
"""

LATEST_CONTRACT_VERSIONS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY {_CONTRACT_ORDER}) AS rn
  FROM contract_feed
) WHERE rn = 1
"""

CLAIM_CORRECTIONS = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID
                       ORDER BY {_CLAIM_ORDER}) AS last_rn,
    row_number() OVER (PARTITION BY SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID
                       ORDER BY {_CLAIM_ORDER.replace('DESC NULLS LAST', 'ASC NULLS FIRST')}) AS first_rn
  FROM claim_feed
),
versions AS (
  SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID,
         count(DISTINCT struct_pack(a := CLAIM_TYPE, b := DATE_OF_LOSS, c := AMOUNT, d := CREATION_DATE)) AS VERSIONS
  FROM claim_feed GROUP BY ALL
)
SELECT v.SOURCE_SYSTEM, v.CLAIM_ID, v.CONTRACT_SOURCE_SYSTEM, v.CONTRAT_ID, v.VERSIONS,
       f.AMOUNT AS FIRST_AMOUNT, l.AMOUNT AS LAST_AMOUNT,
       f.RECEIVED_AT AS FIRST_RECEIVED, l.RECEIVED_AT AS LAST_RECEIVED
FROM versions v
JOIN ranked f ON f.first_rn = 1
  AND f.SOURCE_SYSTEM IS NOT DISTINCT FROM v.SOURCE_SYSTEM AND f.CLAIM_ID IS NOT DISTINCT FROM v.CLAIM_ID
  AND f.CONTRACT_SOURCE_SYSTEM IS NOT DISTINCT FROM v.CONTRACT_SOURCE_SYSTEM
  AND f.CONTRAT_ID IS NOT DISTINCT FROM v.CONTRAT_ID
JOIN ranked l ON l.last_rn = 1
  AND l.SOURCE_SYSTEM IS NOT DISTINCT FROM v.SOURCE_SYSTEM AND l.CLAIM_ID IS NOT DISTINCT FROM v.CLAIM_ID
  AND l.CONTRACT_SOURCE_SYSTEM IS NOT DISTINCT FROM v.CONTRACT_SOURCE_SYSTEM
  AND l.CONTRAT_ID IS NOT DISTINCT FROM v.CONTRAT_ID
WHERE v.VERSIONS > 1
"""

_TYPED_ID = r"""CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract({c}, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END"""

# Contract version history as common table expressions ending in ``history``.
_HISTORY_CTES = f"""
ordered AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(struct_pack(a := CONTRACT_TYPE, b := INSURED_PERIOD_FROM, c := INSURED_PERIOD_TO, d := CREATION_DATE))
      OVER w AS prev,
    struct_pack(a := CONTRACT_TYPE, b := INSURED_PERIOD_FROM, c := INSURED_PERIOD_TO, d := CREATION_DATE) AS cur
  FROM contract_feed
  WINDOW w AS (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY {_CONTRACT_ORDER.replace('DESC NULLS LAST', 'ASC NULLS FIRST')})
),
flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev IS DISTINCT FROM cur THEN 1 ELSE 0 END)
              OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY pos) AS version
  FROM ordered
),
versions AS (
  SELECT SOURCE_SYSTEM, CONTRACT_ID, version,
         arg_min(CONTRACT_TYPE, pos) AS CONTRACT_TYPE,
         arg_min(INSURED_PERIOD_FROM, pos) AS INSURED_PERIOD_FROM,
         arg_min(INSURED_PERIOD_TO, pos) AS INSURED_PERIOD_TO,
         arg_min(CREATION_DATE, pos) AS CREATION_DATE,
         min(RECEIVED_AT) AS VALID_FROM
  FROM flagged GROUP BY SOURCE_SYSTEM, CONTRACT_ID, version
),
history AS (
  SELECT SOURCE_SYSTEM, CONTRACT_ID, CONTRACT_TYPE, INSURED_PERIOD_FROM, INSURED_PERIOD_TO, CREATION_DATE,
         VALID_FROM,
         lead(VALID_FROM) OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY version) AS VALID_TO,
         lead(VALID_FROM) OVER (PARTITION BY SOURCE_SYSTEM, CONTRACT_ID ORDER BY version) IS NULL AS IS_CURRENT
  FROM versions
)"""

CONTRACT_HISTORY = "WITH" + _HISTORY_CTES + "\nSELECT * FROM history\n"

CLAIM_CONTRACT_ASOF = "WITH" + _HISTORY_CTES + f""",
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID
                                 ORDER BY {_CLAIM_ORDER}) AS rn
    FROM claim_feed) WHERE rn = 1
),
claims AS (SELECT CLAIM_ID, RECEIVED_AT, CONTRACT_SOURCE_SYSTEM AS NAMED, {_TYPED_ID.format(c="CONTRAT_ID")} AS CID FROM latest),
typed_history AS (SELECT *, {_TYPED_ID.format(c="CONTRACT_ID")} AS VID FROM history)
SELECT c.CLAIM_ID, c.CID AS CONTRACT_ID, v.SOURCE_SYSTEM AS CONTRACT_SYSTEM, v.CONTRACT_TYPE, c.RECEIVED_AT
FROM claims c LEFT JOIN typed_history v
  ON v.VID = c.CID AND v.VALID_FROM <= c.RECEIVED_AT AND (v.VALID_TO IS NULL OR v.VALID_TO > c.RECEIVED_AT)
"""

CLAIM_CONTRACT_ASOF_SYSTEM_AWARE = CLAIM_CONTRACT_ASOF.replace("ON v.VID = c.CID", "ON v.VID = c.CID AND v.SOURCE_SYSTEM = c.NAMED")

CLEAN_CLAIMS = with_ctes(TYPED_CLAIMS) + """
SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, T_CONTRACT_ID AS CONTRACT_ID, CLAIM_TYPE,
       T_DATE_OF_LOSS AS DATE_OF_LOSS, T_AMOUNT AS AMOUNT, T_CREATION_DATE AS CREATION_DATE
FROM tc
"""

CLEAN_CONTRACTS = with_ctes(TYPED_CONTRACTS) + """
SELECT SOURCE_SYSTEM, T_CONTRACT_ID AS CONTRACT_ID, CONTRACT_TYPE, T_FROM AS INSURED_PERIOD_FROM,
       T_TO AS INSURED_PERIOD_TO, T_CREATION_DATE AS CREATION_DATE
FROM tk
"""

QUARANTINE_BAD_CLAIMS = with_ctes(TYPED_CLAIMS) + """
SELECT * FROM (
  SELECT SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID, CLAIM_TYPE, DATE_OF_LOSS, AMOUNT,
         CREATION_DATE, FEED_FILE, RECEIVED_AT,
         concat_ws(',',
           CASE WHEN CLAIM_ID IS NULL THEN 'CLAIM_ID' END,
           CASE WHEN CONTRAT_ID IS NOT NULL AND T_CONTRACT_ID IS NULL THEN 'CONTRAT_ID' END,
           CASE WHEN DATE_OF_LOSS IS NOT NULL AND T_DATE_OF_LOSS IS NULL THEN 'DATE_OF_LOSS' END,
           CASE WHEN AMOUNT IS NOT NULL AND T_AMOUNT IS NULL THEN 'AMOUNT' END,
           CASE WHEN CREATION_DATE IS NOT NULL AND T_CREATION_DATE IS NULL THEN 'CREATION_DATE' END
         ) AS REASONS
  FROM tc
) WHERE REASONS <> ''
"""

QUARANTINE_REASON_COUNTS = "WITH q AS (" + QUARANTINE_BAD_CLAIMS + """)
SELECT FEED_FILE, REASON, count(*) AS ROWS
FROM (SELECT FEED_FILE, unnest(string_split(REASONS, ',')) AS REASON FROM q)
GROUP BY FEED_FILE, REASON
"""

REFERENCE_SQL = {
    "latest_claim_versions": LATEST_CLAIM_VERSIONS,
    "latest_contract_versions": LATEST_CONTRACT_VERSIONS,
    "claim_corrections": CLAIM_CORRECTIONS,
    "contract_history": CONTRACT_HISTORY,
    "claim_contract_asof": CLAIM_CONTRACT_ASOF,
    "claim_contract_asof_system_aware": CLAIM_CONTRACT_ASOF_SYSTEM_AWARE,
    "clean_claims": CLEAN_CLAIMS,
    "clean_contracts": CLEAN_CONTRACTS,
    "quarantine_bad_claims": QUARANTINE_BAD_CLAIMS,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
}
