"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  Whole epochs of a source come first; what is left of
the budget is filled with documents in the order of Efraimidis-Spirakis keys: an exponential
draw divided by the document's quality weight, smallest first, which samples without
replacement in proportion to the weights.

The order is needed only where a budget ends.  Keys are therefore cut into slices, a source's
slices are summed first, and only the slice in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.tables import stored

#: Slices of a source's documents by their keys.
SLICES = 1 << 14


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each row of ``sizes``.

    Sources in order of their names' code points, NULL last, take ``weights`` in turn and
    share ``total`` times all words.  A target stops at ``most`` times its source's size and
    the excess goes to the others by weight.  The stops are found in one pass: sources reach
    theirs in the order of stop per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ranked = sizes.withColumn("_weight", weight).withColumn("_stop", F.col("source_size") * most)
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_stop") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    onward = earlier.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # What a unit of weight gets if all earlier sources stop and no later one does.
    share = (F.sum("source_size").over(everything) * total - F.coalesce(F.sum("_stop").over(before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(onward)
    shared = ranked.withColumn("_share", share)
    level = F.max(F.when(F.col("_share") * F.col("_weight") <= F.col("_stop"), F.col("_share"))).over(everything)
    target = F.least(F.col("_stop"), F.coalesce(level * F.col("_weight"), F.col("_stop")))
    return shared.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    quality: str | None = None,
    seed: int = 17,
    slices: int = SLICES,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for every document.

    ``size`` is the document's number of words and ``taken`` how many words of it the mix
    takes, repeats counted: the whole document once for each epoch, once more if it is drawn,
    and a part of it where the source's budget ends.  ``quality`` names a column of positive
    sampling weights; NULL counts as 1.

    Draws depend on ``seed``, ``doc_id`` and the text alone, so reruns agree.  Documents
    without words take 0; documents without a source are a source of their own.  Rows that
    repeat a document are documents of their own.  An empty table gives an empty result.
    """
    luck = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit((1 << 53) - 1)).cast("double")
    uniform = (luck + 1) / float(1 << 53)
    preference = F.greatest(F.coalesce(F.col(quality).cast("double"), F.lit(1.0)), F.lit(1e-6)) if quality else F.lit(1.0)
    key = -F.log(uniform) / preference
    # Even steps of the key's logarithm, so that no weight puts all documents into one slice.
    step = F.floor((F.log(key) + 20) / 40 * slices)
    keyed = documents.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        key.alias("_key"),
        F.greatest(F.lit(0), F.least(F.lit(slices - 1), step)).cast("int").alias("_slice"),
    )
    keyed = stored(keyed, "sampling-keys")  # weights may be costly and are needed several times
    by_slice = keyed.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    targets = source_targets(
        by_slice.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, total, most
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    along = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    budgets = (
        by_slice.withColumn("_before", F.coalesce(F.sum("_words").over(along), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("_epochs", epochs.cast("long"))
        .withColumn("_left", F.round(F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long") - F.col("_before"))
        .select(
            F.col("source").alias("_of"), F.col("_slice").alias("_at"), "source_size", "target", "_epochs", "_left", "_words"
        )
    )
    placed = keyed.join(budgets, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")))
    columns = ["doc_id", "size", "source_size", "target"]
    ends_here = (F.col("_left") > 0) & (F.col("_left") < F.col("_words"))
    whole = placed.where(~ends_here).select(
        *columns, (F.col("size") * (F.col("_epochs") + F.when(F.col("_left") > 0, 1).otherwise(0))).alias("taken")
    )
    order = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_left") - F.coalesce(F.sum("size").over(order), F.lit(0))
    last = placed.where(ends_here).select(
        *columns, (F.col("size") * F.col("_epochs") + F.greatest(F.lit(0), F.least(F.col("size"), left))).alias("taken")
    )
    return whole.unionByName(last)
