"""Reference SQL (DuckDB dialect) for :mod:`claimlake.plans.suggestions`: all pairs of numbers
of one length are compared digit by digit."""

from claimlake.plans.feeds_sql import typed_claims, typed_contracts, with_ctes
from claimlake.plans.versions_sql import LATEST_CLAIM_VERSIONS, LATEST_CONTRACT_VERSIONS

ORPHAN_CONTRACT_SUGGESTIONS = with_ctes(
    f"claims AS ({LATEST_CLAIM_VERSIONS})",
    f"contracts AS ({LATEST_CONTRACT_VERSIONS})",
    typed_claims("claims"),
    typed_contracts("contracts"),
    "held AS (SELECT DISTINCT T_CONTRACT_ID AS C, CAST(T_CONTRACT_ID AS VARCHAR) AS CT FROM tk WHERE T_CONTRACT_ID IS NOT NULL)",
    """
orphaned AS (
  SELECT T_CONTRACT_ID AS O, CAST(T_CONTRACT_ID AS VARCHAR) AS OT, count(*) AS CLAIMS FROM tc
  WHERE T_CONTRACT_ID IS NOT NULL AND T_CONTRACT_ID NOT IN (SELECT C FROM held) GROUP BY ALL
)""",
    """
compared AS (
  SELECT *, list_filter(range(1, length(OT) + 1), lambda i: OT[i] <> CT[i]) AS D
  FROM orphaned JOIN held ON length(OT) = length(CT) AND (O < 0) = (C < 0) AND hamming(OT, CT) <= 2
)""",
    """
pairs AS (
  SELECT O, C, CLAIMS FROM compared
  WHERE len(D) = 1 OR (len(D) = 2 AND D[2] = D[1] + 1 AND OT[D[1]] = CT[D[2]] AND OT[D[2]] = CT[D[1]])
)""",
) + """
SELECT O AS ORPHAN_ID, C AS CANDIDATE_ID, CLAIMS,
       (SELECT count(*) FROM tc WHERE T_CONTRACT_ID = O AND EXISTS (
          SELECT 1 FROM tk WHERE tk.T_CONTRACT_ID = C AND tc.T_DATE_OF_LOSS BETWEEN T_FROM AND T_TO)) AS COVERED_CLAIMS
FROM pairs
"""

REFERENCE_SQL = {"orphan_contract_suggestions": ORPHAN_CONTRACT_SUGGESTIONS}
