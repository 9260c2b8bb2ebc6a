"""Judging URLs by a weighted vocabulary and by rules for hosts and paths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these words is enough to block a URL.
STRICT = "adult casino porn porno xxx sex nude escort viagra cialis malware phishing warez spam gambling".split()
#: Several different ones of these are needed.
SOFT = "ads ad track tracker bet bets free cheap pills pill win winner loan loans deal deals bonus click promo farm slots poker".split()
SOFT_LIMIT = 2


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host, and the path up to a query or fragment; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, capitals, small), F.lit("")), F.coalesce(path, F.lit(""))


def vocabulary_blocks(strict: Sequence[str], soft: Sequence[str], soft_limit: int):
    """A column function: whether a text has a strict word or enough different soft ones.

    An Aho-Corasick automaton finds all words in one pass; a word counts only where no
    letter or digit touches it, so ``essex`` has no ``sex``.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word in soft:
            automaton.add_word(word, (word, False))
        for word in strict:
            automaton.add_word(word, (word, True))
        automaton.make_automaton()

        def blocked(text: str) -> bool:
            seen = set()
            for end, (word, is_strict) in automaton.iter(text):
                start = end - len(word)
                if (start >= 0 and text[start].isalnum()) or text[end + 1 : end + 2].isalnum():
                    continue
                seen.add(word)
                if is_strict or len(seen) >= soft_limit:
                    return True
            return False

        for texts in batches:
            yield texts.map(blocked).astype(bool)

    return F.pandas_udf(run, "boolean")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    strict: Sequence[str] = STRICT,
    soft: Sequence[str] = SOFT,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` are pairs of a verdict and a host with a path, such as ``("block", "example.org/es/")``.
    A rule fits its host and the host's subdomains where the URL's path starts with the
    rule's; the longest fitting rule decides, and its text is ``rule``.  Without one, ``rule``
    is NULL and the vocabulary decides over host and path.

    A NULL URL, or one without ``://``, has an empty host and path and is allowed.  Columns of
    ``pages`` named like a result column are replaced; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    word = F.lower(F.concat("host", "path"))
    fitting_rule, fitting_verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # the longest is asked first
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((F.col("host") == rule_host) | F.col("host").endswith(f".{rule_host}")) & F.col("path").startswith(
            slash + rule_path
        )
        fitting_rule = F.when(fits, F.lit(rule)).otherwise(fitting_rule)
        fitting_verdict = F.when(fits, F.lit(verdict)).otherwise(fitting_verdict)
    by_vocabulary = F.when(vocabulary_blocks(strict, soft, soft_limit)(word), "block").otherwise("allow")
    return pages.withColumns({"rule": fitting_rule, "verdict": F.coalesce(fitting_verdict, by_vocabulary)})
