"""The tree of conversation beginnings, for sharing what equal beginnings cost.

Every distinct sequence of first turns is a node.  Turns are laid out in columns by position,
and one ``ROLLUP`` over these columns aggregates all beginnings of all conversations at once;
``grouping_id`` tells how many turns a group stands for.  Only so many turns fit the columns:
longer conversations go on in a further block of columns, grouped below the node that the block
before ended at.

A node is identified by the exclusive or of two 64-bit hashes of each of its turns with its
position, so a node's parent and the nodes of later blocks are known without a search.  Sums
over a subtree need no walk through the tree either: each node's figures are credited to its
smallest member, a second rollup adds up what a node's members hold, and what the smallest
member holds further up is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.tables import stored
from claimlake.operators.joins import skew_join

#: Turns in a block of columns.
BLOCK_TURNS = 4
#: Ids of conversations that end at one node are first joined within ranges of this size.
ID_RANGE = 4096

_ID = ["a", "b"]


def _turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its position, its hashes, those of the beginning that it ends, and the
    length of its conversation; the texts stay behind before anything is shuffled."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    by_place = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = slim.withColumn("place", F.row_number().over(order)).select(
        "conv_id", "place", "words", F.xxhash64("place", "x", "y").alias("x"), F.xxhash64("y", "x", "place").alias("y")
    )
    return placed.withColumns({
        "a": F.bit_xor("x").over(by_place),
        "b": F.bit_xor("y").over(by_place),
        "n_turns": F.max("place").over(whole),
    })


def _blocks(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Conversations in blocks of ``BLOCK_TURNS`` columns, below the node ``above_a``,
    ``above_b``; a conversation without turns has one empty block."""
    at = (F.col("place") - 1) % BLOCK_TURNS
    above = F.struct((F.col("a").bitwiseXOR(F.col("x"))).alias("a"), (F.col("b").bitwiseXOR(F.col("y"))).alias("b"))
    blocks = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.min_by(above, "place").alias("above"),
        F.max("n_turns").alias("n_turns"),
        *(F.max(F.when(at == i, F.struct("x", "y", "words"))).alias(f"t{i + 1}") for i in range(BLOCK_TURNS)),
    )
    filled = blocks.select("conv_id", "block", F.col("above.a").alias("above_a"), F.col("above.b").alias("above_b"),
                           "n_turns", *(f"t{i + 1}" for i in range(BLOCK_TURNS)))
    silent = conv_ids.join(turns.select("conv_id"), "conv_id", "left_anti")
    return filled.unionByName(
        silent.select("conv_id", F.lit(0).cast("long").alias("block"), *(F.lit(0).cast("long").alias(c) for c in ("above_a", "above_b")),
                      F.lit(0).alias("n_turns")),
        allowMissingColumns=True,
    )


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the members of every node, with the node's and its parent's hashes,
    ``depth`` and ``words`` of the last turn."""
    columns = [f"t{i + 1}" for i in range(BLOCK_TURNS)]
    groups = blocks.sparkSession.sql(
        f"""SELECT block, above_a, above_b, {', '.join(columns)}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level, {aggregates}
        FROM {{blocks}} GROUP BY block, above_a, above_b, ROLLUP ({', '.join(columns)})""",
        blocks=blocks,
    )
    last = F.get(F.array(*columns), F.col("level") - 1)
    # A group without its last turn stands for conversations that are over by then.
    nodes = groups.withColumn("last", last).where("last is not null or (level = 0 and block = 0)")

    def path(above: str, part: str) -> Column:
        out = F.col(above)
        for c in columns:
            out = out.bitwiseXOR(F.coalesce(F.col(f"{c}.{part}"), F.lit(0)))
        return out

    nodes = nodes.withColumns({
        "a": path("above_a", "x"),
        "b": path("above_b", "y"),
        "depth": F.col("block") * BLOCK_TURNS + F.col("level"),
        "words": F.coalesce("last.words", F.lit(0)),
    })
    return nodes.withColumns({
        "parent_a": F.col("a").bitwiseXOR(F.coalesce("last.x", F.lit(0))),
        "parent_b": F.col("b").bitwiseXOR(F.coalesce("last.y", F.lit(0))),
    }).drop("block", "above_a", "above_b", "level", "last", *columns)


def _digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ascending ids of the conversations that end there.

    Ids are joined within ranges first, so the task that reads a node's ids in order gets few
    rows and holds one at a time, however many conversations end at one node.
    """
    pieces = ends.groupBy(*_ID, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*_ID, "ids"))):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=[*_ID, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=[*_ID, "ends_sha256"])

    in_order = pieces.repartition(*_ID).sortWithinPartitions(*_ID, "range")
    return in_order.select(*_ID, "ids").mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conv_ids`` may name
    further conversations that have no turns.  Columns: ``conv_id``, the smallest conversation
    that begins so; ``depth``, the number of turns; ``parent_conv_id``, that of the beginning
    one turn shorter; ``n_convs``, ``n_children`` and ``n_leaves``; ``saved_tokens``, the words
    that needn't be read again below and at this node; ``ends_sha256``, a digest of the ids of
    the conversations that are over here.

    Turns are ordered by ``turn``, NULL first; turns of equal number by a hash of their
    content.  NULL roles and texts count as empty, repeated rows as further turns.  Rows without
    a ``conv_id`` belong to no conversation.  Without conversations there are no nodes.  Other
    columns play no part.
    """
    turns = stored(_turns(conversations), "turns")
    ids = turns.select("conv_id") if conv_ids is None else conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long"))
    ids = ids.distinct()
    blocks = stored(_blocks(turns, ids), "turn-blocks")
    nodes = stored(
        _rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest"), "prefixes"
    )

    # The nodes whose smallest member is one conversation follow each other down to its end.
    saved, leaf = (F.col("n_convs") - 1) * F.col("words"), (F.col("longest") == F.col("depth")).cast("long")
    credited = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves"))
    below = _rolled_up(blocks.join(credited, "conv_id"), "sum(saved) AS saved, sum(leaves) AS leaves").select(*_ID, "saved", "leaves")
    further_up = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("above", F.coalesce(F.sum(saved).over(further_up), F.lit(0)))

    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = turns.where("place = n_turns").select(*_ID, "conv_id").unionByName(
        blocks.where("n_turns = 0").select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id")
    )
    joined = nodes.join(below, _ID).join(children, _ID, "left").join(_digests(ends), _ID, "left")
    figures = joined.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_a")).alias("parent_a"),
        F.when(F.col("depth") > 0, F.col("parent_b")).alias("parent_b"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    parents = nodes.select(F.col("a").alias("at_a"), F.col("b").alias("at_b"), F.col("conv_id").alias("parent_conv_id"))
    found = skew_join(figures, parents, ["parent_a", "parent_b"], ["at_a", "at_b"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256",
    )
