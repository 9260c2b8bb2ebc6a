"""Quality rules as a ledger: measured once, judged as often as policies change.

Every rule is evaluated once for every document.  The ledger keeps the measurements and one
bit for each rule that failed.  A policy is a set of rules; applying one, or comparing what
each of its rules costs, reads the bits and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"

#: Rules in the order of their bits; new ones go to the end.  Each holds where a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: The rules of each version of the policy.  A version never changes once it was used.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more.

    Windows are sorted with their places, so equal ones are neighbours; each repeated window
    then adds the words that the one before it didn't cover.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i")
        ),
    )

    def places(ordered: Column) -> Column:
        same = lambda a, b: F.get(ordered, a)["h"] == F.get(ordered, b)["h"]
        repeated = F.filter(
            ordered, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
        )
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    covered = F.aggregate(
        F.transform(F.array(F.sort_array(windows)), places)[0],
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    distinct = F.size(F.array_distinct(F.transform(windows, lambda w: w["h"])))
    return F.when((F.size(words) < 4) | (distinct == F.size(words) - 2), 0).otherwise(covered)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements that the rules use, for every row of ``documents``."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    count = lambda column: column.cast("long")
    return split.select(
        "doc_id",
        count(F.size("words")).alias("n_words"),
        count(F.length(F.regexp_replace("text", _SPACE, ""))).alias("word_chars"),
        count(F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).alias("n_symbols"),
        count(F.size("lines")).alias("n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(_repeated_words(F.col("words"))).alias("n_repeat_words"),
    )


def ledger(documents: DataFrame) -> DataFrame:
    """The measurements of every row of ``documents``, and ``failures``, a bit for each rule.

    ``documents`` needs ``doc_id`` and a string ``text``; other columns are ignored.  NULL
    and empty texts measure 0 throughout.  Repeated rows are measured alike, and an empty
    table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(documents).withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail it alone.

    The second number is how many documents would return if the rule were dropped.
    """
    mask = policy_mask(policy)
    failed = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    names = list(RULES)
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]
    )
    return (
        failed.withColumn("_rule", F.explode(rules))
        .groupBy(F.col("_rule.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.expr("failed & _rule.bit") != 0, F.col("n")).otherwise(0)).alias("fails"),
            F.sum(F.when(F.expr("failed = _rule.bit"), F.col("n")).otherwise(0)).alias("fails_alone"),
        )
    )
