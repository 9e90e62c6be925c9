"""Documents assigned to shards by a weighted hash tree of regions, racks and shards.

A document descends the tree. On each level every child draws a number from a hash of the
document's id and the child's name, scaled by the child's weight, and the least draw wins. A
subtree receives documents in proportion to its weight, and a change of weights moves documents
only between it and its siblings. A shard that is added comes as a region of its own: it takes
its part from all others, and no document moves between the shards there were before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.links import stored
from kpiloom.tables import load

Tree = dict[str, dict[str, dict[int, float]]]

SLICE = 20_000  # documents numbered together


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Shards 0, 1, ... of weight 1, ``shards`` to a rack and ``racks`` to a region."""
    number = iter(range(regions * racks * shards))
    return {f"region{r}": {f"rack{k}": {next(number): 1.0 for _ in range(shards)} for k in range(racks)} for r in range(regions)}


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return tree | {f"added{shard}": {"rack0": {shard: weight}}}


def _draw(key: Column, weights: dict[str, float]) -> Column:
    """Place of the child with the least draw, among children with these names and weights."""
    draws = []
    for i, (name, weight) in enumerate(weights.items()):
        chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
        draws.append(F.struct((-F.log(chance) / F.lit(weight)).alias("draw"), F.lit(i).alias("child")))
    return F.array_min(F.array(*draws))["child"] if len(draws) > 1 else F.lit(0)


def shard_of(docs: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """``docs`` with column ``name``: the shard that ``key`` descends to. NULL is a key too."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    tree = {r: {k: s for k, w in racks.items() if (s := {n: x for n, x in w.items() if x > 0})} for r, racks in tree.items()}
    tree = {r: racks for r, racks in tree.items() if racks}
    weight = {r: sum(sum(s.values()) for s in racks.values()) for r, racks in tree.items()}
    out = docs.withColumn("_region", _draw(text, weight))
    rack, shard = F.lit(None), F.lit(None)
    for i, (region, racks) in enumerate(tree.items()):
        here = F.col("_region") == i
        rack = F.when(here, _draw(text, {f"{region}/{k}": sum(s.values()) for k, s in racks.items()})).otherwise(rack)
        for j, (k, shards) in enumerate(racks.items()):
            drawn = _draw(text, {f"{region}/{k}/{s}": w for s, w in shards.items()})
            shard = F.when(here & (F.col("_rack") == j), F.element_at(F.array(*map(F.lit, shards)), drawn + 1)).otherwise(shard)
    return out.withColumn("_rack", rack).withColumn(name, shard.cast("int")).drop("_region", "_rack")


def assign(spark: SparkSession, docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` of every row of
    ``docs(doc_id, text, ...)``.

    ``size`` is the text's UTF-8 bytes (NULL: none) plus 8 for the id. Slots number each
    shard's documents from 0 without gaps; rows that repeat an id lie in one shard, each in a
    slot of its own. ``grown_shard`` is the shard under the tree ``grown``, if one is given.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + F.lit(8)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    rows = shard_of(rows, "doc_id", tree, "shard")
    rows = shard_of(rows, "doc_id", grown, "grown_shard") if grown else rows.withColumn("grown_shard", F.lit(None).cast("int"))
    rows = stored(spark, rows, "shards")
    slices = max(16, rows.count() // SLICE)
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(slices)))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n")).select("shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.join(starts, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + place).cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of two regions, and where they would be with one shard more."""
    tree = even_tree(regions=2, racks=3, shards=4)
    placed = assign(spark, load(spark, base, "documents"), tree, with_shard(tree, 24))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
