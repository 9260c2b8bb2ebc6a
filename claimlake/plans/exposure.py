"""How losses developed over the years, and how claims compare with the time covered.

Both reports turn what lasts (a claim version, an insured period) into a few rows per calendar
year and sum those, so no version or day is ever joined with a table of years.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.operators.joins import skew_join
from claimlake.plans.reports import utc_date
from claimlake.plans.transactions import typed_claims, typed_contracts
from claimlake.plans.versions import CLAIM_KEY, CONTRACT_KEY, latest_versions
from claimlake.sources import feeds
from claimlake.specs import SUM_MONEY

OPEN_END = _dt.date(2099, 1, 1)


def development(claim_rows: DataFrame) -> DataFrame:
    """Claims and amounts of each loss year as known at the end of each later year.

    The last version that a claim has in a year holds until the next year in which one lands.
    It is added in the first of these years and taken off in the year after the last; the
    running sum of these changes gives every year's figures in one pass over the claims.
    """
    received = F.year(utc_date("RECEIVED_AT")).alias("_year")
    by_year = latest_versions(claim_rows.select("*", received), [*CLAIM_KEY, "_year"])
    last_year = claim_rows.agg(F.max(received)).first()[0]
    typed = typed_claims(by_year.select("*", F.col("CONTRAT_ID").alias("_raw_id")), keep=["_year", "_raw_id"])
    versions = Window.partitionBy("SOURCE_SYSTEM", "CLAIM_ID", "CONTRACT_SOURCE_SYSTEM", "_raw_id").orderBy("_year")
    held = typed.withColumn("_until", F.lead("_year").over(versions)).select(
        F.year("DATE_OF_LOSS").alias("LOSS_YEAR"),
        F.greatest("_year", F.year("DATE_OF_LOSS")).alias("_from"),
        "_until",
        "AMOUNT",
    ).where("LOSS_YEAR is not null and (_until is null or _until > _from)")
    changes = held.select(
        "LOSS_YEAR",
        "AMOUNT",
        F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("sign")),
                          F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign")))).alias("_change"),
    ).where(F.col("_change.at") <= F.lit(last_year))
    sign = F.col("_change.sign")
    yearly = changes.groupBy("LOSS_YEAR", F.col("_change.at").alias("_at")).agg(
        F.sum(sign).alias("_claims"),
        F.sum(F.when(F.col("AMOUNT").isNotNull(), sign)).alias("_amounts"),
        F.sum(F.when(sign > 0, F.col("AMOUNT")).otherwise(-F.col("AMOUNT"))).cast(SUM_MONEY).alias("_sum"),
    )
    in_order = Window.partitionBy("LOSS_YEAR").orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = yearly.select(
        "LOSS_YEAR",
        "_at",
        F.coalesce(F.lead("_at").over(in_order) - 1, F.lit(last_year)).alias("_to"),
        F.sum("_claims").over(so_far).alias("CLAIMS"),
        F.sum("_amounts").over(so_far).alias("_amounts"),
        F.sum("_sum").over(so_far).cast(SUM_MONEY).alias("_sum"),
    ).withColumn("_year", F.explode(F.sequence("_at", "_to")))
    return state.where("CLAIMS > 0").select(
        "LOSS_YEAR",
        (F.col("_year") - F.col("LOSS_YEAR")).alias("DEV_YEAR"),
        "CLAIMS",
        F.when(F.col("_amounts") > 0, F.col("_sum")).alias("INCURRED"),
    )


def loss_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """How claim counts and amounts of each loss year grew as claims came in and were corrected."""
    return development(feeds.claim_feed(spark, source_dir))


def exposure(claims: DataFrame, contracts: DataFrame, as_of: _dt.date | None) -> DataFrame:
    """Days of cover, claims and claim value of each contract in each calendar year.

    ``claims`` and ``contracts`` are the latest versions as delivered.  Cover counts up to the
    end of ``as_of``.  Claims are first summed per contract number and loss date, so a contract
    with very many claims brings at most one row a day to the join.
    """
    end = F.when(F.col("INSURED_PERIOD_TO") == F.lit(OPEN_END), F.lit(as_of)).otherwise(F.least("INSURED_PERIOD_TO", F.lit(as_of)))
    covers = typed_contracts(contracts.select("*", F.col("CONTRACT_ID").alias("_raw_id")), keep=["_raw_id"])
    covers = covers.where("INSURED_PERIOD_FROM <= INSURED_PERIOD_TO").select(
        "SOURCE_SYSTEM", "_raw_id", F.col("CONTRACT_ID").alias("_number"), F.col("INSURED_PERIOD_FROM").alias("_from"), end.alias("_end")
    ).where(F.lit(as_of is not None) & (F.col("_from") <= F.col("_end")))
    none = F.lit(0).cast(SUM_MONEY)
    years = covers.withColumn("COVER_YEAR", F.explode(F.sequence(F.year("_from"), F.year("_end"))))
    first, last = F.make_date("COVER_YEAR", F.lit(1), F.lit(1)), F.make_date("COVER_YEAR", F.lit(12), F.lit(31))
    covered = years.select(
        "SOURCE_SYSTEM", "_raw_id", "COVER_YEAR",
        (F.datediff(F.least("_end", last), F.greatest("_from", first)) + 1).alias("_days"),
        F.lit(0).cast("long").alias("_claims"), none.alias("_value"),
    )
    daily = typed_claims(claims).where("CONTRACT_ID is not null and DATE_OF_LOSS is not null").groupBy("CONTRACT_ID", "DATE_OF_LOSS").agg(
        F.count(F.lit(1)).alias("_claims"), F.coalesce(F.sum("AMOUNT").cast(SUM_MONEY), none).alias("_value")
    )
    within = lambda day, cover: day["DATE_OF_LOSS"].between(cover["_from"], cover["_end"])
    lost = skew_join(daily, covers, ["CONTRACT_ID"], ["_number"], "inner", extra=within).select(
        "SOURCE_SYSTEM", "_raw_id", F.year("DATE_OF_LOSS").alias("COVER_YEAR"), F.lit(0).alias("_days"), "_claims", "_value"
    )
    return covered.unionByName(lost).groupBy("SOURCE_SYSTEM", F.col("_raw_id").alias("CONTRACT_ID"), "COVER_YEAR").agg(
        F.sum("_days").cast("int").alias("COVERED_DAYS"),
        F.sum("_claims").alias("CLAIMS"),
        F.sum("_value").cast(SUM_MONEY).alias("CLAIM_VALUE"),
    )


def contract_exposure_by_period(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Each contract's claims and value beside its days of cover, per calendar year up to
    ``as_of`` (by default the day on which the last claim landed)."""
    claims = feeds.claim_feed(spark, source_dir)
    as_of = as_of or claims.agg(utc_date(F.max("RECEIVED_AT"))).first()[0]
    contracts = latest_versions(feeds.contract_feed(spark, source_dir), CONTRACT_KEY)
    return exposure(latest_versions(claims, CLAIM_KEY), contracts, as_of)
