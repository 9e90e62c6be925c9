"""Evaluate many metric definitions over fact rows in one grouped scan.

Each metric belongs to one source and carries a Spark SQL aggregate expression.
Instead of one query per metric, the fact rows are grouped once by source and the
caller's grouping columns, and every distinct expression is computed as an
aggregate of that single ``groupBy``. Catalyst deduplicates the underlying
aggregate functions (``SUM(revenue)`` is computed once however many metrics use
it). The small metric table is then joined back on the source to pick each metric's
value.

The groups of one source are dealt out to ``PARTS_OF_SOURCE`` parts, and the metric table
is repeated for each part. Rows are so shuffled once, for grouping and join together, and a
hot source does not overload one task. The number of tasks follows the number of metrics, so
that the groups one task holds in memory do not grow with the tables.

When there are many distinct expressions they are evaluated in chunks, and the chunks
are unioned.

All expressions of a chunk run for all of its sources, so none may end the job: division
by zero, a bad cast or an overflow gives NULL for that metric and group alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_EXPRESSIONS_PER_SCAN = 64
PARTS_OF_SOURCE = 16
METRICS_PER_TASK = 4_000


@contextmanager
def errors_as_null(spark: SparkSession) -> Iterator[None]:
    """Expressions resolved inside give NULL where they would otherwise fail."""
    name = "spark.sql.ansi.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def evaluate_metrics(
    facts: DataFrame,
    metrics: DataFrame,
    by: Sequence[str] = (),
    *,
    expression_col: str = "expression",
    source_col: str = "source_id",
    chunk_size: int = MAX_EXPRESSIONS_PER_SCAN,
) -> DataFrame:
    """Value of each metric per group of its source's fact rows.

    ``metrics`` has one row per metric with ``source_col`` and ``expression_col``;
    its other columns are carried through. The result has the metric columns, the
    ``by`` columns and ``value`` (double), one row per metric and group that has
    rows. A NULL result is kept as NULL; callers drop it when they need to.
    """
    spark = facts.sparkSession
    uses = {r[0]: r[1] for r in metrics.groupBy(expression_col).count().collect() if r[0] is not None}
    texts = sorted(uses)
    out_cols = [c for c in metrics.columns if c != expression_col]
    if not texts:
        schema = metrics.select(*out_cols).schema
        for c in by:
            schema = schema.add(facts.schema[c])
        return spark.createDataFrame([], schema.add("value", "double"))
    index = spark.createDataFrame(list(enumerate(texts)), "calc_idx int, expr_text string")
    indexed = metrics.join(F.broadcast(index), F.col(expression_col) == F.col("expr_text")).drop("expr_text")
    # Without grouping columns a source is one group, whose rows Spark combines before the shuffle.
    spread = [source_col, "_part"] if by else [source_col]
    if by:
        tasks = max(spark.sparkContext.defaultParallelism, -(-sum(uses.values()) // METRICS_PER_TASK))
        facts = facts.withColumn("_part", F.pmod(F.hash(*by), F.lit(PARTS_OF_SOURCE))).repartition(tasks, *spread)
        indexed = indexed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS_OF_SOURCE - 1))))
    parts = []
    for start in range(0, len(texts), chunk_size):
        chunk = texts[start : start + chunk_size]
        chunk_metrics = indexed.where(F.col("calc_idx").between(start, start + len(chunk) - 1))
        values = F.array(*[F.expr(t).cast("double") for t in chunk]).alias("_values")
        with errors_as_null(spark):
            grouped = facts.groupBy(*spread, *by).agg(values)
        parts.append(
            grouped.join(chunk_metrics.hint("shuffle_hash"), spread)
            .withColumn("value", F.element_at("_values", F.col("calc_idx") - start + 1))
            .select(*out_cols, *by, "value")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
