"""Contracts that a claim may have meant when it names a number that no contract holds.

A typing slip changes one digit or swaps two neighbouring ones.  Every contract number is listed
under itself and under each of its texts with one digit blanked out; an orphaned number looks
for its own blanked texts and for its swaps.  So candidates come from one equi-join on short
texts, of which each stands for at most ten numbers, and never from comparing all numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.plans.transactions import typed_claims, typed_contracts
from claimlake.plans.versions import latest_claim_versions, latest_contract_versions

_BLANK = "_"


def _digits_at(number: Column) -> Column:
    """Positions of the digits in the text of a number."""
    return F.sequence(F.when(number.startswith("-"), 2).otherwise(1), F.length(number))


def _blanked(number: Column) -> Column:
    """The text with each digit blanked out in turn."""
    return F.transform(_digits_at(number), lambda i: F.concat(number.substr(F.lit(1), i - 1), F.lit(_BLANK), number.substr(i + 1, F.length(number))))


def _swapped(number: Column) -> Column:
    """The text with each digit swapped with the next (the last stays where it is)."""
    return F.transform(
        _digits_at(number),
        lambda i: F.concat(number.substr(F.lit(1), i - 1), number.substr(i + 1, F.lit(1)), number.substr(i, F.lit(1)), number.substr(i + 2, F.length(number))),
    )


def suggest_contracts(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Orphaned contract numbers of typed claims with the numbers of typed contracts that are
    one slip away.

    ``CLAIMS`` counts the claims that name the orphaned number, ``COVERED_CLAIMS`` those whose
    date of loss lies in an insured period of the candidate, bounds included.  Claims are
    counted by number and day before any join, so a number that very many claims name is small.
    Every number has one row with its days or periods, which the join on texts carries along.
    The sizes of the joined sides are taken from the landed files, which say little about the
    many texts of each number, so Spark is told to sort them instead of collecting one side.
    """
    held = contracts.where("CONTRACT_ID is not null").groupBy(F.col("CONTRACT_ID").alias("CANDIDATE_ID")).agg(
        F.collect_set(F.struct("INSURED_PERIOD_FROM", "INSURED_PERIOD_TO")).alias("_periods")
    )
    by_day = claims.where("CONTRACT_ID is not null").groupBy(F.col("CONTRACT_ID").alias("ORPHAN_ID"), "DATE_OF_LOSS").agg(F.count(F.lit(1)).alias("_n"))
    named = by_day.groupBy("ORPHAN_ID").agg(F.sum("_n").alias("CLAIMS"), F.collect_list(F.struct("DATE_OF_LOSS", "_n")).alias("_days"))
    orphaned = named.join(held.hint("merge"), F.col("ORPHAN_ID") == F.col("CANDIDATE_ID"), "left").where("_periods is null").select(*named.columns)

    wrong, right = F.col("ORPHAN_ID").cast("string"), F.col("CANDIDATE_ID").cast("string")
    wanted = orphaned.select("*", F.explode(F.array_distinct(F.concat(_blanked(wrong), _swapped(wrong)))).alias("_text"))
    listed = held.select("*", F.explode(F.concat(_blanked(right), F.array(right))).alias("_text"))

    def covered(day: Column) -> Column:
        return F.exists("_periods", lambda p: day["DATE_OF_LOSS"].between(p["INSURED_PERIOD_FROM"], p["INSURED_PERIOD_TO"]))

    covered_claims = F.aggregate(F.filter("_days", covered), F.lit(0).cast("long"), lambda n, day: n + day["_n"])
    return wanted.join(listed.hint("merge"), "_text").select("ORPHAN_ID", "CANDIDATE_ID", "CLAIMS", covered_claims.alias("COVERED_CLAIMS"))


def orphan_contract_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing contracts for the numbers that the latest claims name and no contract holds."""
    return suggest_contracts(typed_claims(latest_claim_versions(spark, source_dir)), typed_contracts(latest_contract_versions(spark, source_dir)))
