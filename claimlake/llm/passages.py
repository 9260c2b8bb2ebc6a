"""Removing passages that repeat across documents, to the word.

A window is 13 consecutive words of one document.  A word goes when a window that covers it
also starts in a document with a smaller id.  Comparing every window with every other would
move each text thirteen times, so windows are found in steps:

1. Every window names its *anchor*: the run of four words in it with the smallest hash.
   Equal windows name equal anchors, and neighbouring windows mostly share theirs.  An
   aggregation finds the anchors that occur in several documents, with the smallest of
   those documents, the anchor's *leader*, and the part of the leader that it lies in.
2. Neighbouring windows whose anchors have one leader and part form a *passage*.  Equal
   windows have equal anchors, so they lie in passages of the same part.  Equal passages are
   collapsed before they are moved, however many documents hold them.
3. The passages are dealt out by the parts of leaders, so edited copies of one document,
   however many, are spread over its parts.  Each task confirms the windows that recur among
   its passages, compiles them into an Aho-Corasick automaton over words and streams its
   passages through it, which locates every occurrence of every confirmed window.
   A phrase that many documents have in different surroundings leads to more passages than
   a task can hold.  The windows of such a part are dealt out one by one, by their hashes.
4. The located words go back to their documents, which are cut.

Hashes decide what is looked at, and the automaton compares the words themselves; windows
dealt out one by one are equal when 128 bits of their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake.llm.bitsets import as_array, bit_set, held, split_by_set
from claimlake.llm.tables import groups, stored
from claimlake.llm.words import Words, mix, window_hashes, words_of

WINDOW = 13
_ANCHOR = 4
#: Words of passages that one automaton is compiled for; parts with more are dealt out by window.
SHARD_WORDS = 200_000
#: Words of a leader in one part.
PART_WORDS = 32


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows start, the word at which each one's anchor starts, all anchors' hashes."""
    size = min(_ANCHOR, window)
    grams = window_hashes(words.hashes(), size)
    starts = np.arange(max(0, len(words.starts) - window + 1))
    if not len(starts):
        return starts, starts, grams
    best = np.lib.stride_tricks.sliding_window_view(grams, window - size + 1).argmin(axis=1)
    whole = starts + window <= words.document_ends()[: len(starts)]
    return starts[whole], (starts + best)[whole], grams


def _anchor_rows(window: int, wanted: Broadcast | None = None):
    """Each document's anchors; with ``wanted``, only those that this set may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(1)):
                _, anchors, grams = _anchors(words, window)
                anchors = np.unique(anchors)
                if wanted is not None:
                    anchors = anchors[held(wanted.value, grams[anchors])]
                document = np.searchsorted(words.offsets, anchors, side="right") - 1
                at = (anchors - words.offsets[document]).astype(np.int32)
                columns = [grams[anchors].view(np.int64), ids[words.first + document], at]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc_id", "at"])

    return run


def _passages(window: int):
    """Runs of windows whose anchors have one leader and part, as text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            at, leaders, parts = batch.column(2), batch.column(3), batch.column(4)
            rows: list[tuple] = []
            for words in words_of(batch.column(1)):
                starts, anchors, _ = _anchors(words, window)
                bounds = np.searchsorted(starts, words.offsets)
                for i in range(words.last - words.first):
                    lo, hi, base = bounds[i], bounds[i + 1], words.offsets[i]
                    known = at[words.first + i].values.to_numpy()
                    order = np.argsort(known, kind="stable")
                    known = known[order]
                    leader = leaders[words.first + i].values.to_numpy()[order]
                    part = parts[words.first + i].values.to_numpy()[order]
                    place = np.searchsorted(known, anchors[lo:hi] - base)
                    place[place == len(known)] = 0
                    hit = known[place] == anchors[lo:hi] - base
                    own, within = leader[place], part[place]
                    # Windows of one document start at consecutive words.
                    changes = (hit[1:] != hit[:-1]) | (own[1:] != own[:-1]) | (within[1:] != within[:-1])
                    cut = np.flatnonzero(changes) + 1
                    for a, b in zip(np.r_[0, cut], np.r_[cut, hi - lo]):
                        if b > a and hit[a]:
                            first = int(starts[lo + a])
                            end = int(starts[lo + b - 1]) + window
                            text = words.data[words.starts[first] : words.ends[end - 1]].tobytes()
                            key = b" ".join(text.split())
                            digest = blake2b(key, digest_size=16).digest()
                            place_in_text = ids[words.first + i], int(first - base), end - first
                            rows.append((int(own[a]), int(within[a]), digest, key, *place_in_text))
            names = ["leader", "part", "passage", "words", "doc_id", "at", "length"]
            types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _locate(passages: list[np.ndarray], first: np.ndarray, window: int) -> list[np.ndarray]:
    """For each passage, a flag for each window: it occurs in a passage of a smaller ``first``."""
    counts = np.array([max(0, len(p) - window + 1) for p in passages])
    base = np.r_[0, np.cumsum(counts)]
    owner = np.repeat(first, counts)
    hashes = np.concatenate([window_hashes(mix(p.astype(np.uint64)), window) for p in passages])
    distinct, group = np.unique(hashes, return_inverse=True)
    low, high = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(low, group, owner)
    np.maximum.at(high, group, owner)
    pending = np.flatnonzero((low < high)[group])
    repeated = np.zeros(len(hashes), dtype=bool)
    while len(pending):
        # One window of each hash; should two windows share a hash, the next turn has the other.
        chosen = pending[np.unique(hashes[pending], return_index=True)[1]]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        which = np.searchsorted(base, chosen, side="right") - 1
        for number, (p, i) in enumerate(zip(which, chosen - base[which])):
            automaton.add_word(tuple(passages[p][i : i + window].tolist()), number)
        automaton.make_automaton()
        places, numbers = [], []
        for p in np.unique(np.searchsorted(base, pending, side="right") - 1):
            for end, number in automaton.iter(tuple(passages[p].tolist())):
                places.append(base[p] + end - window + 1)
                numbers.append(number)
        places, numbers = np.array(places), np.array(numbers)
        smallest = np.full(len(chosen), np.iinfo(np.int64).max)
        np.minimum.at(smallest, numbers, owner[places])
        repeated[places] = smallest[numbers] < owner[places]
        pending = np.setdiff1d(pending, places)
    return [repeated[base[i] : base[i + 1]] for i in range(len(passages))]


def _covered(flags: np.ndarray, window: int) -> list[list[int]]:
    """Spans of words, [from, to), covered by the flagged windows."""
    at = np.flatnonzero(flags)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > window) + 1
    return [[int(x[0]), int(x[-1]) + window] for x in np.split(at, cut)]


def _confirm(window: int, shard_words: int):
    def shard(held: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(held)
        numbers: dict[bytes, int] = {}
        passages = [
            np.array([numbers.setdefault(w, len(numbers) + 1) for w in text.split(b" ")], np.int64)
            for text in table["words"].to_pylist()
        ]
        flags = _locate(passages, table["first"].to_numpy(), window)
        spans = pa.array([_covered(f, window) for f in flags], pa.list_(pa.list_(pa.int32())))
        columns = [table[c].combine_chunks() for c in ("leader", "part", "passage", "first")]
        return pa.RecordBatch.from_arrays([*columns, spans], ["leader", "part", "passage", "first", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in groups(batches, ["leader", "part"]):
            held.append(table)
            size += pa.compute.sum(table["length"]).as_py()
            if size >= shard_words:
                yield shard(held)
                held, size = [], 0
        if held:
            yield shard(held)

    return run


def _window_rows(window: int):
    """Every window of the passages, by two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(4)):
                hashes = words.hashes()
                starts = np.arange(max(0, len(hashes) - window + 1))
                starts = starts[starts + window <= words.document_ends()[: len(starts)]]
                passage = np.searchsorted(words.offsets, starts, side="right") - 1
                at = (starts - words.offsets[passage]).astype(np.int32)
                both = [window_hashes(h, window)[starts].view(np.int64) for h in (hashes, mix(~hashes))]
                own = [batch.column(i).take(pa.array(words.first + passage)) for i in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, both), *own, pa.array(at)], ["high", "low", "leader", "part", "passage", "first", "at"]
                )

    return run


def crowded_parts(passages: DataFrame, shard_words: int) -> DataFrame:
    """``leader`` and ``part`` of those with more than ``shard_words`` words of passages."""
    return passages.groupBy("leader", "part").agg(F.sum("length").alias("_size")).where(F.col("_size") > shard_words).drop("_size")


def _confirm_by_window(passages: DataFrame, window: int) -> DataFrame:
    """What ``_confirm`` finds, with no more than single windows brought together."""
    keys = ["leader", "part", "passage"]
    windows = passages.select(*keys, "first", "words").mapInArrow(
        _window_rows(window), "high long, low long, leader long, part int, passage binary, first long, at int"
    )
    repeated = (
        windows.groupBy("high", "low")
        .agg(F.min("first").alias("_first"), F.max("first").alias("_last"))
        .where("_first < _last")
        .drop("_last")
    )
    at = F.col("_at")
    starts = F.filter(at, lambda x, i: F.coalesce(F.get(at, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(at, lambda x, i: F.coalesce(F.get(at, i + 1) != x + 1, F.lit(True)))
    located = (
        windows.join(repeated, ["high", "low"])
        .where("first > _first")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("at")).alias("_at"))
        .select(*keys, F.zip_with(starts, ends, lambda a, b: F.array(a, b + window)).alias("spans"))
    )
    nothing = F.array().cast("array<array<int>>")
    return passages.select(*keys, "first").join(located, keys, "left").withColumn("spans", F.coalesce("spans", nothing))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2)
        totals, removed, kept = [], [], []
        for words in words_of(batch.column(1)):
            for i in range(words.last - words.first):
                lo, hi = words.offsets[i], words.offsets[i + 1]
                gone = np.zeros(hi - lo + 1, np.int32)
                own = spans[words.first + i].as_py()
                for a, b in own or ():
                    gone[a] += 1
                    gone[b] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                totals.append(int(hi - lo))
                removed.append(int(gone.sum()))
                text = batch.column(1)[words.first + i].as_py()
                if removed[-1]:
                    # A removed word goes with the white space after it.
                    starts = np.r_[words.starts[lo:hi], words.bounds[i + 1]]
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                    parts, at = [], words.bounds[i]
                    for a, b in edges:
                        parts.append(words.data[at : starts[a]].tobytes())
                        at = starts[b]
                    text = b"".join([*parts, words.data[at : words.bounds[i + 1]].tobytes()]).decode()
                kept.append(text)
        columns = [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        names = ["doc_id", "n_words", "n_removed", "kept_text", "carried"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(3)], names)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS, carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``documents``.

    ``documents`` needs a long ``doc_id`` and a string ``text``; other columns are ignored,
    but for those in ``carry``, which come back as the fields of ``carried``.
    Kept text is as it was, with the removed words and the white space after each cut out.

    NULL and empty texts have no words and stay as they are.  Rows that repeat a
    ``doc_id`` count as one document: they lose what a smaller id also holds, not what they
    share.  Rows without a ``doc_id`` are kept whole and remove nothing.  An empty table
    gives an empty result.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("int")
    documents = documents.select("doc_id", "text", carried.alias("carried"))
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    anchor_columns = "anchor long, doc_id long, at int"
    anchors = known.mapInArrow(_anchor_rows(window), anchor_columns)
    recurring = stored(
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("leader"), F.min_by("at", "doc_id").alias("_at"), F.max("doc_id").alias("_last"))
        .where("leader < _last")
        .select("anchor", "leader", F.floor(F.col("_at") / PART_WORDS).cast("int").alias("part")),
        "recurring-anchors",
    )
    # Most anchors occur once; they are told by their bits and not moved again.
    wanted = documents.sparkSession.sparkContext.broadcast(as_array(bit_set(recurring.select("anchor"))))
    found = stored(
        known.mapInArrow(_anchor_rows(window, wanted), anchor_columns)
        .join(recurring, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "leader", "part")).alias("_found"))
        .select("doc_id", *[F.col(f"_found.{c}").alias(c) for c in ("at", "leader", "part")]),
        "anchored-documents",
    )
    passages = stored(
        known.join(found, "doc_id").mapInArrow(
            _passages(window), "leader long, part int, passage binary, words binary, doc_id long, at int, length int"
        ),
        "passages",
    )
    distinct = stored(
        passages.groupBy("leader", "part", "passage").agg(
            F.min("doc_id").alias("first"), F.first("words").alias("words"), F.first("length").alias("length")
        ),
        "distinct-passages",
    )
    crowded = stored(crowded_parts(distinct, shard_words), "crowded-parts")
    confirmed = stored(
        distinct.join(crowded, ["leader", "part"], "left_anti")
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part")
        .mapInArrow(_confirm(window, shard_words), "leader long, part int, passage binary, first long, spans array<array<int>>")
        .unionByName(_confirm_by_window(distinct.join(crowded, ["leader", "part"], "left_semi"), window)),
        "confirmed-passages",
    )
    # The first document of a passage loses the located windows, any later one all of it.
    whole = F.array(F.array(F.lit(0), F.col("length")))
    shifted = F.transform(
        F.when(F.col("doc_id") == F.col("first"), F.col("spans")).otherwise(whole),
        lambda span: F.array(span[0] + F.col("at"), span[1] + F.col("at")),
    )
    removed = (
        passages.drop("words")
        .join(confirmed, ["leader", "part", "passage"])
        .select("doc_id", shifted.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    removed = stored(removed, "removed-words")
    number = F.xxhash64("doc_id")
    split = split_by_set(documents, number, bit_set(removed.select(number)))
    whole = split.where("not _held").withColumn("spans", F.lit(None).cast("array<array<int>>"))
    columns = ["doc_id", "text", "spans", "carried"]
    added = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    cut = split.where("_held").join(removed, "doc_id", "left").select(*columns).unionByName(whole.select(*columns)).mapInArrow(
        _cut, T.StructType([*added.fields, documents.schema["carried"]])
    )
    return cut if carry else cut.drop("carried")
