"""Reference SQL (DuckDB dialect) for the delivered-file queries in :mod:`claimlake.plans.delivery`.

Fields are taken as a run of quoted text or of text without commas and quotes, each ended
by a comma (one is appended to every line); that reading equals the comma-outside-quotes
split for lines whose unquoted fields hold no quote character.
"""

_FIELDS = r"""regexp_extract_all({text} || ',', '("[^"]*"|[^,"]*),', 1)"""
_UNQUOTE = r"""regexp_replace({v}, '^"(.*)"$', '\1')"""
_CLEAN = r"""regexp_replace(regexp_replace({line}, '^' || chr(65279), ''), '\r+$', '')"""

from claimlake.plans.feeds_sql import TRANSACTIONS, typed_claims, typed_contracts

RAW_CLAIM_COLUMNS = ["SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "CONTRAT_ID", "CLAIM_TYPE",
                     "DATE_OF_LOSS", "AMOUNT", "CREATION_DATE"]
RAW_CONTRACT_COLUMNS = ["SOURCE_SYSTEM", "CONTRACT_ID", "CONTRACT_TYPE", "INSURED_PERIOD_FROM",
                        "INSURED_PERIOD_TO", "CREATION_DATE"]


def _lines_ctes(table: str, alias_from: str, alias_to: str, p: str = "") -> str:
    """``cleaned``, ``heads``, ``named`` and ``data`` (suffixed ``p``) over delivered lines."""
    name = _UNQUOTE.format(v="n")
    return f"""cleaned{p} AS (
  SELECT FILE_NAME, LINE_NO, {_CLEAN.format(line="LINE")} AS text FROM {table}
),
heads{p} AS (
  SELECT FILE_NAME, arg_min(text, LINE_NO) AS header, min(LINE_NO) AS header_no FROM cleaned{p} GROUP BY FILE_NAME
),
named{p} AS (
  SELECT FILE_NAME, header, header_no,
    list_transform({_FIELDS.format(text="header")},
      lambda n: CASE WHEN {name} = '{alias_from}' THEN '{alias_to}' ELSE {name} END) AS names
  FROM heads{p}
),
data{p} AS (
  SELECT c.FILE_NAME, c.LINE_NO, n.names,
    list_transform({_FIELDS.format(text="c.text")}, lambda f: nullif({_UNQUOTE.format(v="f")}, '')) AS fields
  FROM cleaned{p} c JOIN named{p} n ON c.FILE_NAME = n.FILE_NAME
  WHERE c.LINE_NO > n.header_no AND c.text <> '' AND c.text <> n.header
)
"""


def _bound(columns: list[str]) -> str:
    return ",\n".join(f"  fields[nullif(list_position(names, '{c}'), 0)] AS {c}" for c in columns)


def _accepted(columns: list[str]) -> str:
    return "list_has_all(names, [" + ", ".join(f"'{c}'" for c in columns) + "])"


_CLAIMS = "WITH " + _lines_ctes("claim_lines", "CONTRACT_ID", "CONTRAT_ID")
_CONTRACTS = "WITH " + _lines_ctes("contract_lines", "INSUDRED_PERIOD_TO", "INSURED_PERIOD_TO")

CSV_INGEST = _CLAIMS + "SELECT FILE_NAME, LINE_NO,\n" + _bound(RAW_CLAIM_COLUMNS) + "\nFROM data\n"

# Every data line of accepted claim files, with its file and line number.
CLAIM_FILE_ROWS = (_CLAIMS + "SELECT FILE_NAME, LINE_NO,\n" + _bound(RAW_CLAIM_COLUMNS)
                   + "\nFROM data WHERE " + _accepted(RAW_CLAIM_COLUMNS) + "\n")

LAND_RAW_CLAIMS = (_CLAIMS + "SELECT\n" + _bound(RAW_CLAIM_COLUMNS)
                   + "\nFROM data WHERE " + _accepted(RAW_CLAIM_COLUMNS) + "\n")

LAND_RAW_CONTRACTS = (_CONTRACTS + "SELECT\n" + _bound(RAW_CONTRACT_COLUMNS)
                      + "\nFROM data WHERE " + _accepted(RAW_CONTRACT_COLUMNS) + "\n")


def _malformed(table: str) -> str:
    return f"""
  SELECT c.FILE_NAME, c.LINE_NO,
    CASE WHEN c.text = '' THEN 'BLANK' WHEN c.text = h.header THEN 'REPEATED_HEADER'
         WHEN len({_FIELDS.format(text="c.text")}) < len({_FIELDS.format(text="h.header")}) THEN 'SHORT'
         WHEN len({_FIELDS.format(text="c.text")}) > len({_FIELDS.format(text="h.header")}) THEN 'LONG' END AS KIND,
    CASE WHEN c.text <> '' AND c.text <> h.header
         THEN CAST(len({_FIELDS.format(text="c.text")}) AS INTEGER) END AS FIELDS,
    CAST(len({_FIELDS.format(text="h.header")}) AS INTEGER) AS EXPECTED
  FROM (SELECT FILE_NAME, LINE_NO, {_CLEAN.format(line="LINE")} AS text FROM {table}) c
  JOIN (SELECT FILE_NAME, arg_min({_CLEAN.format(line="LINE")}, LINE_NO) AS header, min(LINE_NO) AS header_no
        FROM {table} GROUP BY FILE_NAME) h
    ON c.FILE_NAME = h.FILE_NAME AND c.LINE_NO > h.header_no"""


CSV_MALFORMED_LINES = (
    "SELECT * FROM (" + _malformed("claim_lines") + "\n  UNION ALL" + _malformed("contract_lines")
    + "\n) WHERE KIND IS NOT NULL\n"
)


def _key_row(stage: int, name: str, source: str, keys: str, null_required: str = "0") -> str:
    return (f"SELECT {stage} AS ord, '{name}' AS TABLE_NAME, count(*) AS ROWS, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {source})) AS DISTINCT_KEYS, "
            f"CAST({null_required} AS BIGINT) AS NULL_REQUIRED FROM {source}")


# The five-stage refresh report: each stage's key counts, up to the first failing stage.
FULL_REFRESH = (
    "WITH "
    + _lines_ctes("claim_lines", "CONTRACT_ID", "CONTRAT_ID", "_c") + ",\n"
    + _lines_ctes("contract_lines", "INSUDRED_PERIOD_TO", "INSURED_PERIOD_TO", "_k") + ",\n"
    + "raw_claims AS (SELECT\n" + _bound(RAW_CLAIM_COLUMNS) + "\nFROM data_c WHERE "
    + _accepted(RAW_CLAIM_COLUMNS) + "),\n"
    + "raw_contracts AS (SELECT\n" + _bound(RAW_CONTRACT_COLUMNS) + "\nFROM data_k WHERE "
    + _accepted(RAW_CONTRACT_COLUMNS) + "),\n"
    + typed_claims("raw_claims").strip() + ",\n"
    + typed_contracts("raw_contracts").strip() + ",\n"
    + TRANSACTIONS.strip() + ",\n"
    + "report AS (\n"
    + _key_row(1, "raw_claims", "raw_claims", "SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, CONTRAT_ID")
    + "\nUNION ALL " + _key_row(2, "raw_contracts", "raw_contracts", "SOURCE_SYSTEM, CONTRACT_ID")
    + "\nUNION ALL " + _key_row(3, "clean_claims", "tc",
                                   "SOURCE_SYSTEM, CLAIM_ID, CONTRACT_SOURCE_SYSTEM, T_CONTRACT_ID")
    + "\nUNION ALL " + _key_row(4, "clean_contracts", "tk", "SOURCE_SYSTEM, T_CONTRACT_ID")
    + "\nUNION ALL " + _key_row(5, "transactions", "tx",
                                   "CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, NSE_KEY",
                                   "count(*) FILTER (WHERE NSE_KEY IS NULL)")
    + "\n),\nchecked AS (SELECT *, ROWS = DISTINCT_KEYS AND NULL_REQUIRED = 0 AS PASSED FROM report)\n"
    + "SELECT TABLE_NAME, ROWS, DISTINCT_KEYS, NULL_REQUIRED, PASSED FROM (\n"
    + "  SELECT *, coalesce(sum(CASE WHEN PASSED THEN 0 ELSE 1 END) OVER (ORDER BY ord ROWS BETWEEN "
    + "UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failed_before FROM checked\n) WHERE failed_before = 0\n"
)

REFERENCE_SQL = {
    "land_raw_claims": LAND_RAW_CLAIMS,
    "land_raw_contracts": LAND_RAW_CONTRACTS,
    "full_refresh": FULL_REFRESH,
}
