"""Reference SQL (DuckDB dialect) for :mod:`claimlake.plans.exposure`.

Loss development is restated year by year, and exposure day by day.
"""

from claimlake.plans.feeds_sql import typed_claims, typed_contracts, with_ctes
from claimlake.plans.versions_sql import LATEST_CLAIM_VERSIONS, LATEST_CONTRACT_VERSIONS

_KNOWN = """
years AS (SELECT unnest(range(min(year(RECEIVED_AT)), max(year(RECEIVED_AT)) + 1)) AS V FROM claim_feed),
known AS (
  SELECT * FROM years JOIN claim_feed ON year(RECEIVED_AT) <= V
  QUALIFY row_number() OVER (
    PARTITION BY V, SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID
    ORDER BY RECEIVED_AT DESC NULLS LAST, FEED_FILE DESC NULLS LAST, CLAIM_TYPE DESC NULLS LAST,
             DATE_OF_LOSS DESC NULLS LAST, AMOUNT DESC NULLS LAST, CREATION_DATE DESC NULLS LAST) = 1
)"""

LOSS_DEVELOPMENT = with_ctes(_KNOWN, typed_claims("known")) + """
SELECT year(T_DATE_OF_LOSS) AS LOSS_YEAR, V - year(T_DATE_OF_LOSS) AS DEV_YEAR, count(*) AS CLAIMS,
       sum(T_AMOUNT) AS INCURRED
FROM tc WHERE year(T_DATE_OF_LOSS) <= V GROUP BY ALL
"""

CONTRACT_EXPOSURE_BY_PERIOD = with_ctes(
    f"claims AS ({LATEST_CLAIM_VERSIONS})",
    f"contracts AS ({LATEST_CONTRACT_VERSIONS})",
    typed_claims("claims"),
    typed_contracts("contracts"),
    """
covers AS (
  SELECT SOURCE_SYSTEM, CONTRACT_ID, T_CONTRACT_ID, T_FROM,
         least(T_TO, (SELECT CAST(max(RECEIVED_AT) AS DATE) FROM claim_feed)) AS UPTO
  FROM tk WHERE T_FROM <= T_TO
)""",
    """
days AS (SELECT *, CAST(unnest(generate_series(T_FROM, UPTO, INTERVAL 1 DAY)) AS DATE) AS DAY FROM covers)""",
    """
losses AS (
  SELECT T_CONTRACT_ID AS ID, T_DATE_OF_LOSS AS DAY, count(*) AS N, coalesce(sum(T_AMOUNT), 0) AS AMOUNT
  FROM tc GROUP BY ALL
)""",
) + """
SELECT SOURCE_SYSTEM, CONTRACT_ID, year(d.DAY) AS COVER_YEAR, count(*) AS COVERED_DAYS,
       coalesce(sum(N), 0) AS CLAIMS, coalesce(sum(AMOUNT), 0) AS CLAIM_VALUE
FROM days d LEFT JOIN losses l ON l.ID = d.T_CONTRACT_ID AND l.DAY = d.DAY GROUP BY ALL
"""

REFERENCE_SQL = {
    "loss_development": LOSS_DEVELOPMENT,
    "contract_exposure_by_period": CONTRACT_EXPOSURE_BY_PERIOD,
}
