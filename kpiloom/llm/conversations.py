"""Prefix trie of conversations: which ones begin alike, how far, and what sharing saves.

A node is a distinct sequence of first turns. Every turn gets a digest of the conversation up
to it, and conversations are cut into blocks of BLOCK turns:

1. Conversations are grouped by the digests before and after each block. Equal blocks are one
   from here on, however many conversations hold them.
2. A block without siblings has no branches: its turns are nodes as they stand. Only blocks with
   siblings are refined, by grouping their turns to find where they part.
3. Every node belongs to its smallest conversation, and the nodes of one conversation are the
   end of its path. A subtree is thus a part of its top's own path and whole paths of other
   conversations that pass the top. Their sums are added at each node they pass, in one pass
   over the distinct conversations however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.links import stored

BLOCK = 4  # turns
IDS = 12  # bits; conversations whose ids differ only in these are listed in one string

NODE = ["a", "b"]  # a node's digest, in two halves


def conversation_blocks(turns: DataFrame) -> DataFrame:
    """Per conversation and block the digests before it (a0, b0) and of each of its turns.

    A digest combines a hash of every turn and its position, so it stands for the whole way to
    that turn. Only hashes and sizes of texts are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit("second"), text, role).alias("y"), F.octet_length(text).cast("long").alias("size"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    placed = hashed.select("conv_id", "size", F.row_number().over(in_order).cast("long").alias("depth"), "x", "y")
    digests = placed.select(
        "conv_id", "depth", "size", F.bit_xor(F.xxhash64("depth", "x")).over(by_depth).alias("a"), F.bit_xor(F.xxhash64("y", "depth")).over(by_depth).alias("b"))
    before = [F.coalesce(F.lag(c).over(by_depth), F.lit(0)).alias(f"{c}0") for c in NODE]
    steps = digests.select("conv_id", F.struct("depth", "a", "b", *before, "size").alias("step"), F.lead("depth").over(by_depth).isNull().alias("last"))
    blocks = steps.groupBy("conv_id", F.floor((F.col("step.depth") - 1) / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list("step")).alias("steps"), F.max("last").alias("last"))
    end = F.element_at("steps", -1)
    return blocks.select("conv_id", "steps", "last", F.col("steps")[0]["a0"].alias("a0"), F.col("steps")[0]["b0"].alias("b0"), end["a"].alias("a"), end["b"].alias("b"))


def _nodes(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """All nodes but the root, with their smallest conversation and number of conversations."""
    distinct = stored(spark, blocks.groupBy("a0", "b0", *NODE, "steps").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "blocks")
    alone = distinct.groupBy("a0", "b0").agg(F.count("*").alias("siblings"), *(F.min(c).alias(c) for c in NODE)).where("siblings = 1")
    marked = distinct.select(*NODE, "conv_id", "n_convs", "steps").join(alone.select(*NODE, "siblings"), NODE, "left")
    steps = marked.select("siblings", "conv_id", "n_convs", F.inline("steps"))
    place = [*NODE, "a0", "b0", "depth", "size"]
    plain = steps.where("siblings is not null").select(*place, "conv_id", "n_convs")
    refined = steps.where("siblings is null").groupBy(*place).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return plain.unionByName(refined)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node at which conversations of ``ends(a, b, conv_id)`` end.

    Ids are joined into strings by ranges of ids first; a node's strings are then hashed one by
    one in order, so that no task holds all ids of a node.
    """
    near = ends.groupBy(*NODE, F.shiftright("conv_id", IDS).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if last == (a, b):
                    sha.update(b"," + ids.encode())
                else:
                    if last:
                        done.append((*last, sha.hexdigest()))
                    last, sha = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if last:
            yield rows([(*last, sha.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])

    return near.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per distinct sequence of first turns of ``turns(conv_id, turn, role, text, ...)``.

    Turns are ordered by ``turn``, NULL first; ties are broken by a hash of role and text, so
    reruns agree. NULL roles and texts are empty ones. Rows without conv_id are left out.
    ``conversations(conv_id)`` adds conversations that may have no turns. With no conversation
    at all there is no node, not even the root.

    conv_id, depth      the node's smallest conversation, and its number of turns
    parent_conv_id      that of the node one turn shorter; NULL for the root
    n_convs, n_children conversations that begin so, and nodes one turn longer
    n_leaves            nodes without children in the subtree, itself included
    saved_tokens        summed over the subtree: bytes of a node's last text times the
                        conversations but one that share it
    ends_sha256         digest of the comma-joined ids of the conversations that end here
    """
    blocks = stored(spark, conversation_blocks(turns), "conversations")
    ids = blocks.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))).distinct()
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in NODE), F.lit(None).cast("long").alias("a0"), F.lit(None).cast("long").alias("b0"), zero.alias("depth"), zero.alias("size"), "conv_id", "n_convs")
    found = stored(spark, _nodes(spark, blocks).unionByName(root), "nodes")
    parents = found.select(F.col("a").alias("a0"), F.col("b").alias("b0"), F.col("conv_id").alias("parent_conv_id"))
    children = found.where("depth > 0").groupBy(F.col("a0").alias("a"), F.col("b0").alias("b")).agg(F.count("*").alias("n_children"))
    leaf, saved = F.col("n_children").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    nodes = stored(spark, found.join(children, NODE, "left").select("*", leaf, saved).join(parents, ["a0", "b0"], "left"), "nodes")

    paths = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).where("top > 0")
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    passed = blocks.select("conv_id", "steps").join(paths, "conv_id").where(F.col("steps")[0]["depth"] < F.col("top")).select(
        "top", "leaves", "saved", F.inline("steps")).where("depth < top").groupBy(*NODE).agg(*sums)
    passed = passed.unionByName(paths.groupBy(*(zero.alias(c) for c in NODE)).agg(*sums))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    own = nodes.select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), F.sum("leaf").over(below).alias("own_leaves"), F.sum("saved").over(below).alias("own_saved"))

    without = ids.join(blocks.select("conv_id"), "conv_id", "left_anti").select(*(zero.alias(c) for c in NODE), "conv_id")
    ends = _digests_of_ends(blocks.where("last").select(*NODE, "conv_id").unionByName(without))
    return own.join(passed, NODE, "left").join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("own_leaves") + F.coalesce("leaves", zero)).alias("n_leaves"), (F.col("own_saved") + F.coalesce("saved", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
