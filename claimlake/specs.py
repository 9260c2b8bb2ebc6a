"""Declared schemas of the five layer tables.

Key columns carry ``{"primary_key": True}`` in their field metadata; that flag is what the
key checks and the schema sidecar read.  Two serving columns are declared NOT NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

KEY = {"primary_key": True}


def _f(name: str, dtype: T.DataType, key: bool = False, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, dict(KEY) if key else {})


STRING = T.StringType()
MONEY = T.DecimalType(16, 5)
SUM_MONEY = T.DecimalType(38, 5)

RAW_CLAIMS = T.StructType([
    _f("SOURCE_SYSTEM", STRING, key=True),
    _f("CLAIM_ID", STRING, key=True),
    _f("CONTRACT_SOURCE_SYSTEM", STRING, key=True),
    _f("CONTRAT_ID", STRING, key=True),
    _f("CLAIM_TYPE", STRING),
    _f("DATE_OF_LOSS", STRING),
    _f("AMOUNT", STRING),
    _f("CREATION_DATE", STRING),
])

RAW_CONTRACTS = T.StructType([
    _f("SOURCE_SYSTEM", STRING, key=True),
    _f("CONTRACT_ID", STRING, key=True),
    _f("CONTRACT_TYPE", STRING),
    _f("INSURED_PERIOD_FROM", STRING),
    _f("INSURED_PERIOD_TO", STRING),
    _f("CREATION_DATE", STRING),
])

CLEAN_CLAIMS = T.StructType([
    _f("SOURCE_SYSTEM", STRING, key=True),
    _f("CLAIM_ID", STRING, key=True),
    _f("CONTRACT_SOURCE_SYSTEM", STRING, key=True),
    _f("CONTRACT_ID", T.LongType(), key=True),
    _f("CLAIM_TYPE", STRING),
    _f("DATE_OF_LOSS", T.DateType()),
    _f("AMOUNT", MONEY),
    _f("CREATION_DATE", T.TimestampType()),
])

CLEAN_CONTRACTS = T.StructType([
    _f("SOURCE_SYSTEM", STRING, key=True),
    _f("CONTRACT_ID", T.LongType(), key=True),
    _f("CONTRACT_TYPE", STRING),
    _f("INSURED_PERIOD_FROM", T.DateType()),
    _f("INSURED_PERIOD_TO", T.DateType()),
    _f("CREATION_DATE", T.TimestampType()),
])

TRANSACTIONS = T.StructType([
    _f("CONTRACT_SOURCE_SYSTEM", STRING, key=True),
    _f("CONTRACT_SOURCE_SYSTEM_ID", T.LongType(), key=True),
    _f("SOURCE_SYSTEM_ID", T.IntegerType()),
    _f("TRANSACTION_TYPE", STRING, nullable=False),
    _f("TRANSACTION_DIRECTION", STRING),
    _f("CONFORMED_VALUE", MONEY),
    _f("BUSINESS_DATE", T.DateType()),
    _f("CREATION_DATE", T.TimestampType()),
    _f("SYSTEM_TIMESTAMP", T.TimestampType()),
    _f("NSE_ID", STRING, key=True, nullable=False),
])

# Columns the landing zone adds to every delivered feed row.
FEED_COLUMNS = ["FEED_FILE", "RECEIVED_AT"]

# Source-system spellings that the clean layer repairs: claims deliver CONTRAT_ID,
# some contract files deliver INSUDRED_PERIOD_TO.
CLAIM_RENAMES = {"CONTRAT_ID": "CONTRACT_ID"}
CONTRACT_RENAMES = {"INSUDRED_PERIOD_TO": "INSURED_PERIOD_TO"}

# Header aliases accepted when delivered CSV files are bound to the raw schemas.
RAW_CLAIM_HEADER_ALIASES = {"CONTRACT_ID": "CONTRAT_ID"}
RAW_CONTRACT_HEADER_ALIASES = {"INSUDRED_PERIOD_TO": "INSURED_PERIOD_TO"}


def key_columns(schema: T.StructType) -> list[str]:
    """Names of the fields flagged as key, in schema order."""
    return [f.name for f in schema.fields if (f.metadata or {}).get("primary_key")]


def required_columns(schema: T.StructType) -> list[str]:
    """Names of the fields declared NOT NULL, in schema order."""
    return [f.name for f in schema.fields if not f.nullable]


@dataclass(frozen=True)
class TableSpec:
    """A layer table: its name in the store and its declared schema."""

    name: str
    schema: T.StructType
    renames: dict = field(default_factory=dict)
    stage: str = ""

    @property
    def keys(self) -> list[str]:
        return key_columns(self.schema)

    @property
    def required(self) -> list[str]:
        return required_columns(self.schema)


# Stored table names and the stage names that check reports use.
RAW_CLAIMS_TABLE = TableSpec("raw_CLAIM", RAW_CLAIMS, stage="raw_claims")
RAW_CONTRACTS_TABLE = TableSpec("raw_CONTRACT", RAW_CONTRACTS, stage="raw_contracts")
CLEAN_CLAIMS_TABLE = TableSpec("clean_CLAIM", CLEAN_CLAIMS, CLAIM_RENAMES, stage="clean_claims")
CLEAN_CONTRACTS_TABLE = TableSpec("clean_CONTRACT", CLEAN_CONTRACTS, CONTRACT_RENAMES, stage="clean_contracts")
TRANSACTIONS_TABLE = TableSpec("TRANSACTIONS", TRANSACTIONS, stage="transactions")

# Layer namespaces of the store.
RAW_LAYER = "10_raw"
CLEAN_LAYER = "20_clean"
SERVING_LAYER = "30_serving"
