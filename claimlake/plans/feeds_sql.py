"""Reference SQL fragments (DuckDB dialect) that type the landed feeds.

The reference queries beside the query modules are written in plain SQL over the landed
tables, registered as views under their own names, and restate what each query returns
independently of the Spark plans.  These fragments type the feeds exactly as the clean
layer does: guarded by the same text shapes, so the SQL engine's more lenient casts never
apply.  The transactions fragment keeps the claim id as ``NSE_KEY`` in place of its digest:
counts and groupings over digests equal those over the ids they hash.
"""

_TYPED_CLAIMS = r"""
tc AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(CONTRAT_ID, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(CONTRAT_ID, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS T_CONTRACT_ID,
    CASE WHEN regexp_full_match(DATE_OF_LOSS, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         THEN CAST(TRY_STRPTIME(DATE_OF_LOSS, '%d.%m.%Y') AS DATE) END AS T_DATE_OF_LOSS,
    CASE WHEN regexp_full_match(AMOUNT, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN TRY_CAST(trim(AMOUNT) AS DECIMAL(16,5)) END AS T_AMOUNT,
    CASE WHEN regexp_full_match(CREATION_DATE, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(CREATION_DATE, '%d.%m.%Y %H:%M') END AS T_CREATION_DATE
  FROM {source} c
)"""

_TYPED_CONTRACTS = r"""
tk AS (
  SELECT k.*,
    CASE WHEN regexp_full_match(CONTRACT_ID, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(CONTRACT_ID, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS T_CONTRACT_ID,
    CASE WHEN regexp_full_match(INSURED_PERIOD_FROM, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         THEN CAST(TRY_STRPTIME(INSURED_PERIOD_FROM, '%d.%m.%Y') AS DATE) END AS T_FROM,
    CASE WHEN regexp_full_match(INSURED_PERIOD_TO, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         THEN CAST(TRY_STRPTIME(INSURED_PERIOD_TO, '%d.%m.%Y') AS DATE) END AS T_TO,
    CASE WHEN regexp_full_match(CREATION_DATE, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(CREATION_DATE, '%d.%m.%Y %H:%M') END AS T_CREATION_DATE
  FROM {source} k
)"""


def typed_claims(source: str = "claim_feed") -> str:
    """``tc``: claim rows of ``source`` with their typed columns (``T_*``)."""
    return _TYPED_CLAIMS.replace("{source}", source)


def typed_contracts(source: str = "contract_feed") -> str:
    """``tk``: contract rows of ``source`` with their typed columns (``T_*``)."""
    return _TYPED_CONTRACTS.replace("{source}", source)


TYPED_CLAIMS = typed_claims()
TYPED_CONTRACTS = typed_contracts()

TRANSACTIONS = r"""
tx AS (
  SELECT
    'Europe 3' AS CONTRACT_SOURCE_SYSTEM,
    k.T_CONTRACT_ID AS CONTRACT_SOURCE_SYSTEM_ID,
    CASE WHEN regexp_full_match(regexp_replace(c.CLAIM_ID, '^[A-Z_]+', ''), '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN TRY_CAST(regexp_extract(regexp_replace(c.CLAIM_ID, '^[A-Z_]+', ''), '^\s*([+-]?[0-9]+)', 1) AS INTEGER)
    END AS SOURCE_SYSTEM_ID,
    CASE WHEN c.CLAIM_TYPE = '1' THEN 'Private' WHEN c.CLAIM_TYPE = '2' THEN 'Corporate' ELSE 'Unknown' END
      AS TRANSACTION_TYPE,
    CASE WHEN starts_with(c.CLAIM_ID, 'CL') THEN 'COINSURANCE'
         WHEN starts_with(c.CLAIM_ID, 'RX') THEN 'REINSURANCE' END AS TRANSACTION_DIRECTION,
    c.T_AMOUNT AS CONFORMED_VALUE,
    c.T_DATE_OF_LOSS AS BUSINESS_DATE,
    c.T_CREATION_DATE AS CREATION_DATE,
    c.CLAIM_ID AS NSE_KEY
  FROM tc c
  LEFT JOIN (SELECT T_CONTRACT_ID FROM tk WHERE T_CONTRACT_ID IS NOT NULL) k
    ON c.T_CONTRACT_ID = k.T_CONTRACT_ID
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given fragments."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
