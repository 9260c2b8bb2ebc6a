"""Linking documents whose sets of word shingles overlap almost wholly.

Two documents link when the Jaccard similarity of their shingle sets reaches a percentage.
The join is exact, apart from equal 64-bit hashes of different shingles:

1. Documents with equal sets are one class from the start.
2. Sets of linked documents differ in few shingles.  A set is dealt into more parts than
   that number by its shingles' hashes, so linked sets agree in a whole part.  Sets that
   agree in a part meet at the smallest of them, so a group's size never squares.
3. Every set has a sketch: how many of its shingles fall into each of some buckets.  Two
   sketches never differ by more than their sets, so sets that are unlike all others at a
   meeting place leave it before any text is moved.
4. Where sets still meet, a T-occurrence search finds the links: the inverted lists of a set's
   shingles are merged, all but the longest ones, and the documents found often enough are
   looked up in the long lists by binary search (DivideSkip).
5. A meeting place with very many sets is split into blocks, and every pair of blocks is
   searched in a task of its own.
6. Links are reduced to one for each document and meeting place; connected components of
   those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.bitsets import bit_set, split_by_set
from claimlake.llm.components import components
from claimlake.llm.tables import groups, stored
from claimlake.llm.words import Words, mix, window_hashes, words_of

#: Shingles of all sets in one block of a meeting place.
BLOCK_SHINGLES = 2_000_000
#: How much dearer a binary search is than a step of the merge, in DivideSkip's estimate.
_PROBE_COST = 1.0
_EMPTY_PART = np.uint64(0)


def _sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each document's distinct shingles, as sorted hashes; one shingle if it is short."""
    hashes = words.hashes()
    shingles = window_hashes(hashes, size)
    for lo, hi in zip(words.offsets[:-1], words.offsets[1:]):
        if hi - lo >= size:
            yield np.unique(shingles[lo : hi - size + 1])
        else:
            yield window_hashes(hashes[lo:hi], hi - lo) if hi > lo else hashes[:0]


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a whole set, as two signed numbers."""
    pair = np.array([np.add.reduce(mix(shingles)), np.add.reduce(mix(~shingles))], np.uint64)
    return tuple(mix(pair + np.uint64(len(shingles))).view(np.int64).tolist())


def _size_classes(percent: int, most: int) -> np.ndarray:
    """The smallest size of each class; linked sets lie in one class or neighbouring ones."""
    lows = [1]
    while lows[-1] <= most:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


def _most_differing(size: int, percent: int) -> int:
    """How many shingles at most are in only one of two linked sets, one of which has ``size``."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def _signatures(shingles: np.ndarray, percent: int, lows: np.ndarray) -> np.ndarray:
    """One value for each part of the set, under its size class's dealing and the one below."""
    own = int(np.searchsorted(lows, len(shingles), side="right")) - 1
    own_differing = _most_differing(len(shingles), percent)
    out = []
    for size_class in {own, max(0, own - 1)}:
        differing = _most_differing(int(lows[size_class + 1]) - 1, percent)
        if not differing:
            continue  # such sets link only when they are equal
        # The parts to spare make up for those that get no shingle.
        parts = differing + 2 + differing // 10
        part = (mix(shingles + np.uint64(size_class)) >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        there, begins = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(mix(shingles[order]), begins)
        label = np.uint64(size_class << 32)
        out.append(mix(sums + mix(there + label)))
        if len(there) <= own_differing:
            # Every part with shingles may differ, so that linked sets agree in empty ones only.
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), there)
            out.append(mix(_EMPTY_PART + mix(empty + label)))
    return np.concatenate(out) if out else shingles[:0]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each bucket, about eight on average; there are 2 ** n buckets."""
    buckets = 1 << max(4, (len(shingles) // 8).bit_length() - 1)
    return np.bincount((mix(shingles) & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint16)


def _folded(sketch: np.ndarray, buckets: int) -> np.ndarray:
    """A sketch as it would be with fewer buckets."""
    return sketch.reshape(-1, buckets).sum(axis=0, dtype=np.int32)


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), *_fingerprint(s), _sketch(s).tobytes())
                for w in words_of(batch.column(1), lower=True)
                for s in _sets(w, size)
            ]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "high", "low", "sketch"])

    return run


def _signature_rows(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lows = _size_classes(percent, 1 << 40)
        seen = set()  # copies within a task send their signatures once
        for batch in batches:
            for words in words_of(batch.column(0), lower=True):
                found, owners = [], []
                for shingles in _sets(words, size):
                    owner = _fingerprint(shingles)[0]
                    if len(shingles) and owner not in seen:
                        seen.add(owner)
                        found.append(_signatures(shingles, percent, lows))
                        owners.append(np.full(len(found[-1]), owner))
                if found:
                    columns = [np.concatenate(found).view(np.int64), np.concatenate(owners)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "high"])

    return run


def _plausible(percent: int):
    """The members of each meeting place whose sketch is near enough to another one's there."""

    def near_another(sizes: np.ndarray, sketches: list[np.ndarray]) -> np.ndarray:
        order = np.argsort(sizes, kind="stable")
        found = np.zeros(len(sizes), dtype=bool)
        sorted_sizes = sizes[order]
        for buckets in {len(x) for x in sketches}:
            # Sets with this many buckets against those as large or larger; others are folded.
            own = np.flatnonzero([len(sketches[i]) == buckets for i in order])
            last = int(np.searchsorted(sorted_sizes, sorted_sizes[own[-1]] * 100 // percent, side="right"))
            table = np.array([_folded(sketches[i], buckets) for i in order[own[0] : last]])
            for at in own:
                end = int(np.searchsorted(sorted_sizes, sorted_sizes[at] * 100 // percent, side="right"))
                if end == at + 1:
                    continue
                apart = np.abs(table[at + 1 - own[0] : end - own[0]] - table[at - own[0]]).sum(axis=1)
                near = apart * (100 + percent) <= (sorted_sizes[at] + sorted_sizes[at + 1 : end]) * (100 - percent)
                if near.any():
                    found[order[at]] = True
                    found[order[at + 1 : end][near]] = True
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["leader", "row", "column"]):
            if len(table) > 1:
                sketches = [np.frombuffer(x, np.uint16) for x in table["sketch"].to_pylist()]
                keep = near_another(table["n_shingles"].to_numpy(), sketches)
                yield from table.select(["doc_id", "leader", "row", "column"]).filter(pa.array(keep)).to_batches()

    return run


def t_occurrence_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier sets that it links with; sets hold sorted distinct hashes."""
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owners = np.repeat(np.arange(len(sets)), sizes)[order]
    distinct, begins = np.unique(tokens[order], return_index=True)
    ends = np.r_[begins[1:], len(tokens)]
    for number, own in enumerate(sets):
        if not number or not len(own):
            continue
        lists = np.searchsorted(distinct, own)
        lo, hi = begins[lists], ends[lists]
        lengths = hi - lo
        # Fewer shared shingles than this can't make a link, whatever the other set's size.
        least = -(-percent * len(own) // 100)
        if np.count_nonzero(lengths > 1) < least:
            continue
        by_length = np.argsort(lengths, kind="stable")
        long = min(least - 1, int(least / (_PROBE_COST * log2(lengths.max() + 1) + 1)))
        short, long_ones = by_length[: len(own) - long], by_length[len(own) - long :]
        merged = np.concatenate([owners[lo[i] : hi[i]] for i in short])
        counts = np.bincount(merged, minlength=number)[:number]
        found = np.flatnonzero(counts >= max(1, least - long))
        counts = counts[found]
        for i in long_ones:
            members = owners[lo[i] : hi[i]]
            place = np.searchsorted(members, found)
            place[place == len(members)] = 0
            counts += members[place] == found
        linked = counts * (100 + percent) >= percent * (len(own) + sizes[found])
        if linked.any():
            yield number, found[linked]


def _search(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["leader", "row", "column"]):
            if len(table) < 2:
                continue
            ids = table["doc_id"].to_numpy()
            sets = [s for words in words_of(table["text"], lower=True) for s in _sets(words, size)]
            root = np.arange(len(ids))

            def find(x: int) -> int:
                while root[x] != x:
                    root[x] = root[root[x]]
                    x = root[x]
                return x

            for number, linked in t_occurrence_links(sets, percent):
                for other in linked:
                    a, b = find(number), find(other)
                    root[max(a, b)] = min(a, b)
            top = np.array([find(x) for x in range(len(ids))])
            tied = np.flatnonzero(top != np.arange(len(ids)))
            if len(tied):
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[top[tied]])], ["a", "b"])

    return run


def link_similar(
    documents: DataFrame, shingle: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    ``documents`` needs a long ``doc_id`` and a string ``text``; other columns are ignored.
    Words are compared with A-Z lower-cased.  A document's set holds its distinct runs of
    ``shingle`` words, or its whole text where it has fewer words.  Two documents link when
    their sets' Jaccard similarity is ``percent`` / 100 or more; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included.

    NULL and empty texts have empty sets and link with nothing.  Rows that repeat a
    ``doc_id`` each get a row.  A row without a ``doc_id`` has no ``component_id``, and no
    links lead through it.  An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    profiles = stored(
        documents.mapInArrow(_profiles(shingle), "doc_id long, n_shingles long, high long, low long, sketch binary"), "profiles"
    )
    classes = stored(
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "equal-sets",
    )
    signatures = documents.where("doc_id is not null").select("text").mapInArrow(
        _signature_rows(shingle, percent), "signature long, high long"
    )
    alike = Window.partitionBy("signature").orderBy("high")
    followers = signatures.withColumn("leader", F.first("high").over(alike)).where("leader <> high")
    met = stored(
        followers.select("leader", F.explode(F.array("leader", "high")).alias("high")).distinct(), "meetings"
    )
    members = met.join(classes, "high").select("leader", F.col("first").alias("doc_id"), "n_shingles", "sketch")
    blocks = members.groupBy("leader").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = stored(
        members.join(blocks, "leader")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"row": F.least("own", "other"), "column": F.greatest("own", "other")})
        .select("doc_id", "leader", "row", "column", "n_shingles", "sketch")
        .repartition("leader", "row", "column")
        .sortWithinPartitions("leader", "row", "column")
        .mapInArrow(_plausible(percent), "doc_id long, leader long, row int, column int"),
        "search-cells",
    )
    # Texts take less room than their sets, so those are made again where they are searched.
    # Texts that aren't searched stay where they are.
    number = F.xxhash64("doc_id")
    searched = split_by_set(documents, number, bit_set(cells.select(number))).where("_held").drop("_held")
    links = (
        cells.join(searched, "doc_id")
        .repartition("leader", "row", "column")
        .sortWithinPartitions("leader", "row", "column", "doc_id")
        .mapInArrow(_search(shingle, percent), "a long, b long")
    )
    roots = components(links)
    named = classes.join(roots, F.col("first") == F.col("node"), "left").select(
        "high", "low", F.coalesce("root", "first").alias("component_id")
    )
    return profiles.join(named, ["high", "low"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
