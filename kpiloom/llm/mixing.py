"""Sources mixed to target weights by weighted fair queueing, in DataFrame operations only.

Each source's documents queue in a random but repeatable order, twice over, as a document may
be taken up to twice. A document's virtual finish time is the number of words its source has
sent by then, divided by the source's target. Taking documents by finish time until the total
budget is spent gives every source its target, to within a document.

No queue is ever sorted in one task: finish times come from sums per slice of a queue, the
budget's place from sums per slice of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.links import stored
from kpiloom.tables import load

WEIGHTS = (5, 2, 1)  # repeated over the sources in order of name
SHARE = 1.5  # of all words, so documents repeat
MOST = 2  # times that a source, and any of its documents, may be taken
SLICE = 5_000  # documents


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and ASCII tab to carriage return."""
    blank = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    marks = F.translate(F.regexp_replace(blank, "[^ ]+", "x"), " ", "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``target`` of each source of ``sizes(source, source_size)``; one small row per source.

    The budget, ``share`` of all words, is split by weight. No source gets more than ``most``
    times its size; what it cannot take goes to the others by weight. Taken in order of the
    level at which they fill up, a source is full if the budget still covers its level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    every = Window.partitionBy(F.lit(0))
    by_level = every.orderBy("level", F.col("source").asc_nulls_last())
    upto, after = by_level.rowsBetween(Window.unboundedPreceding, 0), by_level.rowsBetween(1, Window.unboundedFollowing)
    most_words = F.col("source_size") * F.lit(float(most))
    full = F.col("cap_sum") + F.col("level") * F.col("open_weight") <= F.col("budget")
    return (
        sizes.withColumn("weight", weight)
        .withColumns({"cap": most_words, "level": most_words / F.col("weight"), "budget": F.sum("source_size").over(every) * F.lit(float(min(share, most)))})
        .withColumns({"cap_sum": F.sum("cap").over(upto), "open_weight": F.coalesce(F.sum("weight").over(after), F.lit(0.0))})
        .withColumn("full", full)
        .withColumns({"spent": F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0)), "sharing": F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)})
        .select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise((F.col("budget") - F.col("spent")) * F.col("weight") / F.col("sharing")).alias("target"))
    )


def _running(df: DataFrame, keys: list[str], slice_: str, order: list[Column | str], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows of the same keys.

    Slices are numbered in the wanted order; sums of whole slices are added up first.
    """
    sums = df.groupBy(*keys, slice_).agg(F.sum(value).alias("slice_sum"))
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(k).alias(f"_{k}") for k in [*keys, slice_]), F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("slice_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, slice_]]
    within = Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(starts, same).select(*df.columns, (F.col("slice_start") + F.coalesce(F.sum(value).over(within), F.lit(0))).alias("before"))


def mix(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``(item, doc_id, source, text_hash, size, source_size, target, taken, copies)`` of every row
    of ``docs(doc_id, text, source, ...)``.

    ``taken`` is the number of words that the mix takes of a document, ``copies`` how often it
    occurs in the mix: once or twice where taken, and never where the text is NULL or empty,
    has no words, or does not fit the budget. A NULL source is a source of its own, last in
    order. Repeated rows are queued each on their own. Ties are broken by id, so reruns agree.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("item"))
    rows = stored(spark, rows, "sizes")
    sources = stored(spark, targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    slices = max(64, rows.count() // SLICE)
    shuffled = F.xxhash64("doc_id", "text_hash", F.lit("queue"))
    queue = rows.withColumns({"turn": shuffled, "slice": F.pmod(F.shiftrightunsigned(shuffled, 16), F.lit(slices))})
    placed = _running(queue, ["source"], "slice", ["turn", "item"], "size")
    known = sources.select(F.col("source").alias("_source"), "source_size", "target")
    placed = stored(spark, placed.join(known, F.col("source").eqNullSafe(F.col("_source"))).select("item", "doc_id", "source", "text_hash", "turn", "size", "before", "source_size", "target"), "queues")
    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
    finish = (F.col("round") * F.col("source_size") + F.col("before") + F.col("size")) / F.col("target")
    sent = placed.where("size > 0 and target > 0").select("*", rounds).withColumn("finish", finish)
    # Everything a source sends up to its target finishes by time 1; the budget ends near there.
    sent = sent.withColumn("moment", F.floor(F.least(F.col("finish"), F.lit(4.0)) * slices))
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    chosen = _running(sent.select("item", "turn", "round", "size", "finish", "moment"), [], "moment", ["finish", "turn", "item", "round"], "size").where(
        F.col("before") + F.col("size") <= F.lit(budget))
    copies = chosen.groupBy("item").agg(F.count("*").alias("copies"))
    return placed.join(copies, "item", "left").select(
        "item", "doc_id", "source", "text_hash", "size", "source_size", "target", (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"), F.coalesce("copies", F.lit(0)).alias("copies"))


def mixed(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, whether or not its doc_id
    is set or repeated. Rows equal in id, source and text share what the mix takes of them."""
    def key(text_hash: Column) -> Column:
        known = [F.coalesce(c, F.lit(0).cast(docs.schema[c].dataType)).alias(c) for c in ("doc_id", "source")]
        return F.struct(*known, F.isnull("doc_id").alias("no_id"), F.isnull("source").alias("no_source"), text_hash.alias("text")).alias("_key")

    rows = docs.select("*", key(F.xxhash64("text")))
    taken = mix(spark, docs, weights, share, most).groupBy(key(F.col("text_hash"))).agg(
        F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0")
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    times = F.floor(F.col("_copies") / F.col("_rows")) + (nth <= F.col("_copies") % F.col("_rows")).cast("long")
    return rows.join(taken, "_key").withColumn("_times", times).where("_times > 0").select(
        *docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))).alias("_copy")).select(*docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    return mix(spark, load(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")
