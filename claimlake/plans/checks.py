"""Data-quality checks and profiles of the landed feeds.

Checks report; they never remove rows.  Each is an aggregation or a semi/anti join against
a de-duplicated key set, so the cost grows with the feed and not with its worst key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.mapping import strip_id_prefix
from claimlake.functions.typing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from claimlake.operators.joins import skew_join
from claimlake.operators.quality import key_report
from claimlake.plans.reports import utc_date
from claimlake.plans.transactions import (
    claim_feed_typed,
    contract_feed_typed,
    transactions_from_feeds,
)
from claimlake.sources import feeds
from claimlake.specs import RAW_CLAIMS, RAW_CONTRACTS, key_columns

INT_MAX = 2147483647


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- keys ---------------------------------------------------------------------------------


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the raw keys identify rows of each landed feed (NULL equal to NULL)."""
    frames = []
    for name, schema in ((feeds.CLAIM_FEED, RAW_CLAIMS), (feeds.CONTRACT_FEED, RAW_CONTRACTS)):
        df = feeds.read_table(spark, source_dir, name)
        rep = key_report(df, key_columns(schema), [], name)
        frames.append(
            rep.select(
                "TABLE_NAME",
                "ROWS",
                "DISTINCT_KEYS",
                "REPEATED_KEYS",
                (F.col("ROWS") == F.col("DISTINCT_KEYS")).alias("PASSED"),
            )
        )
    return _union_all(frames)


def contract_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed contract numbers held in several systems or delivered in several text forms."""
    contracts = feeds.contract_feed(spark, source_dir).select(
        "SOURCE_SYSTEM", F.col("CONTRACT_ID").alias("_raw"), parse_integer("CONTRACT_ID").alias("CONTRACT_ID")
    ).where(F.col("CONTRACT_ID").isNotNull())
    # Distinct (id, system) and (id, text) pairs first: both are partial aggregations.
    per_system = contracts.groupBy("CONTRACT_ID", "SOURCE_SYSTEM").agg(F.count(F.lit(1)).alias("_n"))
    systems = per_system.groupBy("CONTRACT_ID").agg(
        F.count(F.lit(1)).alias("N_SYSTEMS"), F.sum("_n").alias("N_ROWS")
    )
    forms = contracts.groupBy("CONTRACT_ID", "_raw").count().groupBy("CONTRACT_ID").agg(
        F.count(F.lit(1)).alias("N_RAW_FORMS")
    )
    both = systems.join(forms, "CONTRACT_ID")
    return both.where((F.col("N_SYSTEMS") > 1) | (F.col("N_RAW_FORMS") > 1)).select(
        "CONTRACT_ID",
        F.col("N_SYSTEMS").cast("long").alias("N_SYSTEMS"),
        F.col("N_RAW_FORMS").cast("long").alias("N_RAW_FORMS"),
        F.col("N_ROWS").cast("long").alias("N_ROWS"),
    )


def key_violations(tx: DataFrame) -> DataFrame:
    """Serving-key tuples that break the serving check, with the rows sharing each."""
    keys = ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "NSE_ID"]
    grouped = tx.groupBy(*keys).agg(F.count(F.lit(1)).alias("N_ROWS"))
    return grouped.where((F.col("N_ROWS") > 1) | F.col("NSE_ID").isNull())


def serving_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving-key violations of the transactions built from the landed feeds."""
    return key_violations(transactions_from_feeds(spark, source_dir))


# --- claims against contracts -----------------------------------------------------------


def _contract_ids(contracts: DataFrame) -> DataFrame:
    return (
        contracts.where(F.col("CONTRACT_ID").isNotNull())
        .select(F.col("CONTRACT_ID").alias("_kid"))
        .distinct()
    )


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rows whose typed contract id is NULL or names no landed contract."""
    raw = feeds.claim_feed(spark, source_dir)
    claims = raw.select(
        "SOURCE_SYSTEM",
        "CLAIM_ID",
        "CONTRACT_SOURCE_SYSTEM",
        "CONTRAT_ID",
        parse_integer("CONTRAT_ID").alias("CONTRACT_ID"),
        "FEED_FILE",
        "RECEIVED_AT",
    )
    ids = _contract_ids(contract_feed_typed(spark, source_dir))
    # A left join to the distinct id set, salted for frequent ids and with NULL ids spread,
    # keeps the claims that found no id; NULL ids never match and so stay orphans.
    joined = skew_join(claims, ids, ["CONTRACT_ID"], ["_kid"], "left")
    return joined.where(F.col("_kid").isNull()).drop("_kid")


def contracts_without_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (system, typed id) of contracts that no claim names."""
    contracts = contract_feed_typed(spark, source_dir).where(F.col("CONTRACT_ID").isNotNull())
    named = (
        claim_feed_typed(spark, source_dir)
        .where(F.col("CONTRACT_ID").isNotNull())
        .select(F.col("CONTRACT_ID").alias("_cid"))
        .distinct()
    )
    pairs = contracts.select("SOURCE_SYSTEM", "CONTRACT_ID").distinct()
    return pairs.join(named, pairs["CONTRACT_ID"] == named["_cid"], "left_anti")


def _matched_pairs(spark: SparkSession, source_dir: str, claim_cols: list, contract_cols: list) -> DataFrame:
    """Claim rows joined to every contract row with an equal typed id (systems ignored)."""
    claims = claim_feed_typed(spark, source_dir).where(F.col("CONTRACT_ID").isNotNull())
    contracts = contract_feed_typed(spark, source_dir).where(F.col("CONTRACT_ID").isNotNull())
    left = claims.select(F.col("CONTRACT_ID").alias("_cid"), *claim_cols)
    right = contracts.select(F.col("CONTRACT_ID").alias("_kid"), *contract_cols)
    return skew_join(left, right, ["_cid"], ["_kid"], "inner")


def cross_system_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched claim/contract pairs whose system texts differ (NULL counts as different)."""
    pairs = _matched_pairs(
        spark,
        source_dir,
        ["CLAIM_ID", F.col("CONTRACT_SOURCE_SYSTEM").alias("CLAIM_CONTRACT_SYSTEM")],
        [F.col("SOURCE_SYSTEM").alias("CONTRACT_SYSTEM")],
    )
    same = F.col("CLAIM_CONTRACT_SYSTEM") == F.col("CONTRACT_SYSTEM")
    return pairs.where(F.coalesce(same, F.lit(False)) == F.lit(False)).select(
        "CLAIM_ID",
        F.col("_cid").alias("CONTRACT_ID"),
        "CLAIM_CONTRACT_SYSTEM",
        "CONTRACT_SYSTEM",
    )


def coverage_period_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched pairs whose loss date lies outside the insured period or cannot be compared."""
    pairs = _matched_pairs(
        spark,
        source_dir,
        ["CLAIM_ID", "DATE_OF_LOSS"],
        ["INSURED_PERIOD_FROM", "INSURED_PERIOD_TO"],
    )
    loss, start, end = F.col("DATE_OF_LOSS"), F.col("INSURED_PERIOD_FROM"), F.col("INSURED_PERIOD_TO")
    status = (
        F.when(loss.isNull() | start.isNull() | end.isNull(), "UNKNOWN")
        .when(loss < start, "BEFORE_COVER")
        .when(loss > end, "AFTER_COVER")
    )
    return pairs.select(
        "CLAIM_ID",
        F.col("_cid").alias("CONTRACT_ID"),
        "DATE_OF_LOSS",
        "INSURED_PERIOD_FROM",
        "INSURED_PERIOD_TO",
        status.alias("STATUS"),
    ).where(F.col("STATUS").isNotNull())


# --- single-table checks ------------------------------------------------------------------


def contract_period_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract rows whose insured period is missing or ends before it starts."""
    raw = feeds.contract_feed(spark, source_dir)
    start = parse_date("INSURED_PERIOD_FROM")
    end = parse_date(
        "INSUDRED_PERIOD_TO" if "INSUDRED_PERIOD_TO" in raw.columns else "INSURED_PERIOD_TO"
    )
    typed = raw.select(
        "SOURCE_SYSTEM", "CONTRACT_ID", start.alias("INSURED_PERIOD_FROM"),
        end.alias("INSURED_PERIOD_TO"), "FEED_FILE",
    )
    problem = (
        F.when(F.col("INSURED_PERIOD_FROM").isNull(), "MISSING_FROM")
        .when(F.col("INSURED_PERIOD_TO").isNull(), "MISSING_TO")
        .when(F.col("INSURED_PERIOD_TO") < F.col("INSURED_PERIOD_FROM"), "ENDS_BEFORE_START")
    )
    return typed.select(
        "SOURCE_SYSTEM", "CONTRACT_ID", "INSURED_PERIOD_FROM", "INSURED_PERIOD_TO",
        problem.alias("PROBLEM"), "FEED_FILE",
    ).where(F.col("PROBLEM").isNotNull())


# Domain and range checks on landed claims, in report order.
CLAIM_CHECKS = [
    "claim_id_missing",
    "claim_type_unknown",
    "loss_date_invalid",
    "creation_invalid",
    "loss_after_creation",
    "amount_invalid",
    "amount_not_positive",
    "contract_id_invalid",
]


def claim_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing-row counts per domain and range check of the landed claims (one pass)."""
    t = claim_feed_typed(spark, source_dir)
    conds = {
        "claim_id_missing": F.col("CLAIM_ID").isNull(),
        "claim_type_unknown": ~F.coalesce(F.col("CLAIM_TYPE").isin("1", "2"), F.lit(False)),
        "loss_date_invalid": F.col("DATE_OF_LOSS").isNull(),
        "creation_invalid": F.col("CREATION_DATE").isNull(),
        "loss_after_creation": F.coalesce(
            F.col("DATE_OF_LOSS") > utc_date("CREATION_DATE"), F.lit(False)
        ),
        "amount_invalid": F.col("AMOUNT").isNull(),
        "amount_not_positive": F.coalesce(F.col("AMOUNT") <= 0, F.lit(False)),
        "contract_id_invalid": F.col("CONTRACT_ID").isNull(),
    }
    counts = t.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(conds[name]).alias(name) for name in CLAIM_CHECKS],
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in CLAIM_CHECKS)
    return counts.selectExpr(
        f"stack({len(CLAIM_CHECKS)}, {stacked}) AS (CHECK_NAME, FAILING_ROWS)",
        "_total AS TOTAL_ROWS",
    ).select("CHECK_NAME", F.col("FAILING_ROWS").cast("long"), F.col("TOTAL_ROWS").cast("long"))


def claim_id_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim id shapes: the stripped prefix and whether a plain number remains."""
    ids = feeds.claim_feed(spark, source_dir).select("CLAIM_ID")
    prefix = F.regexp_extract("CLAIM_ID", r"^[A-Z_]*", 0)
    rest = strip_id_prefix("CLAIM_ID")
    shaped = ids.select(
        F.when(F.col("CLAIM_ID").isNotNull(), prefix).alias("PREFIX"),
        F.when(F.col("CLAIM_ID").isNotNull(), rest.rlike(r"^[0-9]+\z")).alias("NUMERIC"),
        "CLAIM_ID",
    )
    return shaped.groupBy("PREFIX", "NUMERIC").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct("CLAIM_ID").alias("DISTINCT_IDS"),
    )


def claim_number_overflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct claim ids whose number is valid digits but above the int range."""
    ids = feeds.claim_feed(spark, source_dir).select("CLAIM_ID").where(
        F.col("CLAIM_ID").isNotNull()
    ).distinct()
    number = strip_id_prefix("CLAIM_ID")
    significant = F.regexp_replace(number, r"^0+", "")
    too_big = (F.length(significant) > 10) | (
        (F.length(significant) == 10) & (significant > F.lit(str(INT_MAX)))
    )
    return ids.select("CLAIM_ID", number.alias("CLAIM_NUMBER")).where(
        F.col("CLAIM_NUMBER").rlike(r"^[0-9]+\z") & too_big
    )


def date_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text shapes of every date and time column and how many of each convert."""
    specs = [
        (feeds.CLAIM_FEED, "DATE_OF_LOSS", parse_date),
        (feeds.CLAIM_FEED, "CREATION_DATE", parse_timestamp),
        (feeds.CONTRACT_FEED, "INSURED_PERIOD_FROM", parse_date),
        (feeds.CONTRACT_FEED, "INSURED_PERIOD_TO", parse_date),
        (feeds.CONTRACT_FEED, "CREATION_DATE", parse_timestamp),
    ]
    frames = []
    for table in (feeds.CLAIM_FEED, feeds.CONTRACT_FEED):
        raw = feeds.read_table(spark, source_dir, table)
        cols = [(c, fn) for t, c, fn in specs if t == table]
        # One scan per table: each row is unpivoted into (column, shape, converted).
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("COLUMN_NAME"),
                    F.regexp_replace(F.col(c), "[0-9]", "9").alias("SHAPE"),
                    fn(c).isNotNull().alias("_ok"),
                )
                for c, fn in cols
            ]
        )
        exploded = raw.select(F.explode(entries).alias("e")).select("e.*")
        frames.append(
            exploded.groupBy("COLUMN_NAME", "SHAPE").agg(
                F.count(F.lit(1)).alias("ROWS"),
                F.count_if("_ok").alias("CONVERTED"),
            ).select(F.lit(table).alias("TABLE_NAME"), "COLUMN_NAME", "SHAPE", "ROWS", "CONVERTED")
        )
    return _union_all(frames)


def conversion_failure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed column: delivered NULLs, converted values and failed conversions."""
    specs = {
        feeds.CLAIM_FEED: [
            ("CONTRAT_ID", parse_integer),
            ("DATE_OF_LOSS", parse_date),
            ("AMOUNT", parse_decimal),
            ("CREATION_DATE", parse_timestamp),
        ],
        feeds.CONTRACT_FEED: [
            ("CONTRACT_ID", parse_integer),
            ("INSURED_PERIOD_FROM", parse_date),
            ("INSURED_PERIOD_TO", parse_date),
            ("CREATION_DATE", parse_timestamp),
        ],
    }
    frames = []
    for table, cols in specs.items():
        raw = feeds.read_table(spark, source_dir, table)
        aggs = []
        for c, fn in cols:
            typed = fn(c)
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__m"),
                F.count_if(typed.isNotNull()).alias(f"{c}__c"),
                F.count_if(F.col(c).isNotNull() & typed.isNull()).alias(f"{c}__f"),
            ]
        counts = raw.agg(*aggs)
        stacked = ", ".join(f"'{c}', `{c}__m`, `{c}__c`, `{c}__f`" for c, _ in cols)
        frames.append(
            counts.selectExpr(
                f"stack({len(cols)}, {stacked}) AS (COLUMN_NAME, MISSING, CONVERTED, FAILED)"
            ).select(
                F.lit(table).alias("TABLE_NAME"),
                "COLUMN_NAME",
                F.col("MISSING").cast("long"),
                F.col("CONVERTED").cast("long"),
                F.col("FAILED").cast("long"),
            )
        )
    return _union_all(frames)


# --- delivery -----------------------------------------------------------------------------


def feed_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered claim file: rows, distinct rows, distinct claims, landing range."""
    raw = feeds.claim_feed(spark, source_dir)
    cols = raw.columns
    # Collapse identical rows first (partial aggregation), then summarise per file.
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_file = distinct_rows.groupBy("FEED_FILE").agg(
        F.sum("_n").cast("long").alias("ROWS"),
        F.count(F.lit(1)).cast("long").alias("DISTINCT_ROWS"),
        F.min("RECEIVED_AT").alias("FIRST_RECEIVED"),
        F.max("RECEIVED_AT").alias("LAST_RECEIVED"),
    )
    claims = raw.where(F.col("CLAIM_ID").isNotNull()).select("FEED_FILE", "CLAIM_ID").distinct()
    claim_counts = claims.groupBy(F.col("FEED_FILE").alias("_file")).agg(
        F.count(F.lit(1)).cast("long").alias("DISTINCT_CLAIMS")
    )
    joined = per_file.join(claim_counts, per_file["FEED_FILE"] == claim_counts["_file"], "left")
    return joined.select(
        "FEED_FILE",
        "ROWS",
        "DISTINCT_ROWS",
        F.coalesce("DISTINCT_CLAIMS", F.lit(0)).cast("long").alias("DISTINCT_CLAIMS"),
        "FIRST_RECEIVED",
        "LAST_RECEIVED",
    )


def redelivered_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed table and delivered file: extra copies of identical rows."""
    frames = []
    for table in (feeds.CLAIM_FEED, feeds.CONTRACT_FEED):
        raw = feeds.read_table(spark, source_dir, table)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = copies.groupBy("FEED_FILE").agg(
            F.sum(F.col("_n") - 1).cast("long").alias("EXTRA_COPIES"),
            F.count_if(F.col("_n") > 1).cast("long").alias("ROWS_AFFECTED"),
        )
        frames.append(
            per_file.where(F.col("EXTRA_COPIES") > 0).select(
                F.lit(table).alias("TABLE_NAME"), "FEED_FILE", "EXTRA_COPIES", "ROWS_AFFECTED"
            )
        )
    return _union_all(frames)


def late_arrivals(spark: SparkSession, source_dir: str, late_days: int = 30) -> DataFrame:
    """Claim rows received more than ``late_days`` days after their creation time."""
    raw = feeds.claim_feed(spark, source_dir)
    created = parse_timestamp("CREATION_DATE")
    lag_micros = F.unix_micros(F.col("RECEIVED_AT")) - F.unix_micros(F.col("CREATION_DATE"))
    day_micros = 86400 * 1_000_000
    typed = raw.select("CLAIM_ID", "FEED_FILE", created.alias("CREATION_DATE"), "RECEIVED_AT")
    return typed.where(
        F.col("CREATION_DATE").isNotNull() & (lag_micros > late_days * day_micros)
    ).select(
        "CLAIM_ID",
        "FEED_FILE",
        "CREATION_DATE",
        "RECEIVED_AT",
        F.floor(lag_micros / day_micros).cast("long").alias("LAG_DAYS"),
    )
