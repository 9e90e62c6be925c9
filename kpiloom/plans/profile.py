"""Onboarding a fact table: column profile, date-column checks, metric proposals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.catalog import fact_fed_sources
from ..rules import COLUMN_AGGREGATES, DATE_AUDIT, DATE_EXACT_NAMES, DATE_PREFERRED
from ..session import scratch_path
from ..sources import sinks
from ..tables import load
from .narrative import business_category

DIMENSION_EXCLUDES = ("date", "time", "amount", "value", "total")
TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def type_name(dtype: T.DataType) -> str:
    name = dtype.simpleString().lower()
    return "timestamp" if name == "timestamp_ntz" else name


def role_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return "numeric"
    if isinstance(dtype, TEMPORAL):
        return "temporal"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return "categorical"


def profile_columns(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per column (and value of ``keys``): position, type, role, dimension flag and row,
    non-null and exact distinct counts.

    Every column is counted on its own, so each scan reads little and values are combined
    before they are shuffled."""
    parts = []
    for i, f in enumerate(df.schema.fields):
        is_dim = isinstance(f.dataType, T.StringType) and not any(w in f.name.lower() for w in DIMENSION_EXCLUDES)
        groups = [F.col(k).alias(f"_key_{k}") for k in keys]
        values = df.groupBy(*groups, F.col(f.name).alias("_v")).agg(F.count("*").alias("_n"))
        known = F.col("_v").isNotNull()
        parts.append(values.groupBy(*(f"_key_{k}" for k in keys)).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(known, F.col("_n"))), F.lit(0)).alias("non_null"), F.count("_v").alias("n_distinct"),
        ).select(
            *(F.col(f"_key_{k}").alias(k) for k in keys),
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"),
            F.lit(role_of(f.dataType)).alias("role"), F.lit(is_dim).alias("is_dimension"), "n_rows", "non_null", "n_distinct"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every fact-table column."""
    return profile_columns(load(spark, base, "daily_facts"))


def date_candidates(df: DataFrame) -> list[tuple[int, str]]:
    return [(i + 1, f.name) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, TEMPORAL)]


def date_profiles(df: DataFrame, keys=("source_id",)) -> DataFrame:
    """Rows, non-null rows, range and validity (>= 90% non-null) of each temporal column."""
    cands = date_candidates(df)
    aggs = [F.count("*").alias("n_rows")]
    for _, c in cands:
        aggs += [F.count(c).alias(f"{c}__nn"), F.min(F.col(c).cast("timestamp_ntz")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("timestamp_ntz")).alias(f"{c}__max")]
    stats = df.groupBy(*keys).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(c).alias("column_name"), F.col(f"{c}__nn").alias("non_null"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for pos, c in cands
    ])
    out = stats.select(*keys, "n_rows", F.explode(entries).alias("_e")).select(*keys, "n_rows", "_e.*")
    return out.withColumn("valid", (F.col("n_rows") > 0) & (F.col("non_null") >= 0.9 * F.col("n_rows")))


def date_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Completeness and range of each candidate date column per fact source."""
    return date_profiles(load(spark, base, "daily_facts")).select(
        "source_id", "column_name", "n_rows", "non_null", "min_value", "max_value", "valid"
    )


def date_rank(name: F.Column) -> F.Column:
    """Preference group of a date column name (lower is better)."""
    n = F.lower(name)
    expr = F.when(name == DATE_EXACT_NAMES[0], F.lit(0))
    for i, exact in enumerate(DATE_EXACT_NAMES[1:], start=1):
        expr = expr.when(name == exact, F.lit(i))
    base = len(DATE_EXACT_NAMES)
    expr = expr.when(F.exists(F.array(*[F.lit(p) for p in DATE_PREFERRED]), lambda p: F.instr(n, p) > 0), F.lit(base))
    expr = expr.when(F.exists(F.array(*[F.lit(p) for p in DATE_AUDIT]), lambda p: F.instr(n, p) > 0), F.lit(base + 2))
    return expr.otherwise(F.lit(base + 1))


def choose_date_column(profiles: DataFrame, keys=("source_id",)) -> DataFrame:
    keys = list(keys)
    valid = profiles.where("valid").withColumn("_rank", date_rank(F.col("column_name")))
    w = Window.partitionBy(*keys).orderBy("_rank", "position")
    best = valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*keys, F.col("column_name").alias("date_column"))
    return profiles.select(*keys).distinct().join(best, keys, "left")


def detect_date_column(spark: SparkSession, base: str) -> DataFrame:
    """Chosen date column per fact source among its valid candidates."""
    return choose_date_column(date_profiles(load(spark, base, "daily_facts")))


def proposals(df: DataFrame) -> list[tuple[str, str, str]]:
    """(column, aggregate, calculation) for every numeric column named by the rules."""
    out = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.NumericType):
            continue
        low = f.name.lower()
        agg = next((a for word, a in COLUMN_AGGREGATES if word in low), None)
        if agg:
            out.append((f.name, agg, f"{agg}({f.name})"))
    return out


def _agg(agg: str, col: str) -> F.Column:
    c = F.col(col)
    return {"SUM": F.sum(c), "AVG": F.avg(c), "COUNT": F.count(c)}[agg].cast("double")


def evaluate_proposals(df: DataFrame, keys=()) -> DataFrame:
    props = proposals(df)
    if not props:
        schema = T.StructType([df.schema[k] for k in keys] + [
            T.StructField("metric", T.StringType()), T.StructField("calculation", T.StringType()),
            T.StructField("value", T.DoubleType())])
        return df.sparkSession.createDataFrame([], schema)
    stats = (df.groupBy(*keys) if keys else df).agg(*[_agg(a, c).alias(f"p{i}") for i, (c, a, _) in enumerate(props)])
    entries = F.array(*[F.struct(F.lit(c).alias("metric"), F.lit(calc).alias("calculation"), F.col(f"p{i}").alias("value"))
                        for i, (c, _, calc) in enumerate(props)])
    return stats.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e.*")


def discover_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based metric proposals for the fact table and the line-item table,
    evaluated over all rows."""
    parts = [
        evaluate_proposals(load(spark, base, t)).select(F.lit(t).alias("table_name"), "*")
        for t in ("daily_facts", "lineitem")
    ]
    return parts[0].unionByName(parts[1])


def proposed_catalog(accepted: DataFrame) -> DataFrame:
    """Proposals as active catalog metrics. Ids derive from source and column, so onboarding a
    source again gives the same metrics."""
    return accepted.select(
        F.xxhash64(F.lit("column rule"), "source_id", "metric").alias("metric_id"), F.col("source_id").alias("connection_id"), F.col("metric").alias("name"),
        business_category(F.col("metric")).alias("category"), "calculation", F.array("metric").alias("data_dependencies"), F.lit("daily").alias("aggregation_period"),
        F.lit("line").alias("visualization_type"), F.lit(None).cast("string").alias("business_context"), F.lit(None).cast("double").alias("confidence_score"),
        F.lit(True).alias("is_active"), F.localtimestamp().alias("created_at"))


def onboard_sources(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per SQL source with rows: its date column and whether it is complete enough,
    and every rule-based metric proposal evaluated over the source's rows.

    Writes to ``out``: the ``metric_catalog`` with the proposals added that have a value and a
    valid date column; the ``profile`` of every column of each source; and the ``problems``,
    sources without rows or without a valid date column."""
    out = out or scratch_path(spark, "onboarding")
    facts = load(spark, base, "daily_facts")
    temporal = [c for _, c in date_candidates(facts)]
    srcs = fact_fed_sources(load(spark, base, "data_sources")).select("source_id", "date_column")
    chosen = F.when(F.col("date_column").isin(*temporal), F.col("date_column")).otherwise(F.lit("date"))
    srcs = srcs.withColumn("date_column", chosen)
    props = evaluate_proposals(facts, keys=["source_id"])
    prof = date_profiles(facts).select("source_id", F.col("column_name").alias("date_column"), F.col("valid").alias("date_valid"))
    checked = srcs.join(prof, ["source_id", "date_column"], "left")
    found = sinks.write_snapshot(spark, checked.where("date_valid is not null").join(props, "source_id").select(
        "source_id", "date_column", "date_valid", "metric", "calculation", "value"), f"{out}/proposals")
    accepted = proposed_catalog(found.where("date_valid and value is not null"))
    sinks.write_snapshot(spark, sinks.upsert(load(spark, base, "metric_catalog"), accepted, ["metric_id"]), f"{out}/metric_catalog")
    # Joined before (as Spark also moves a semi join), the rows of a source would be counted in one task.
    profile = profile_columns(facts, ["source_id"]).join(srcs.select("source_id").distinct(), "source_id")
    sinks.write_snapshot(spark, profile, f"{out}/profile")
    problem = F.when(F.col("date_valid").isNull(), "no rows").when(~F.col("date_valid"), "date column is not complete enough")
    sinks.write_snapshot(spark, checked.select("source_id", "date_column", problem.alias("problem")).where("problem is not null"), f"{out}/problems")
    return found


def sample_rows(spark: SparkSession, base: str, n: int = 5, salt_buckets: int = 64) -> DataFrame:
    """Up to ``n`` actual rows per source, the same rows on every run.

    Rows are ordered by a hash of their values; the top ``n`` are taken first within
    hash buckets of each source (splitting a large source over many tasks), then
    among those few candidates."""
    facts = load(spark, base, "daily_facts")
    cols = [F.col(c) for c in facts.columns]
    h = facts.withColumn("_h", F.xxhash64(*cols))
    order = [F.col("_h"), *cols]
    w1 = Window.partitionBy("source_id", F.pmod("_h", F.lit(salt_buckets))).orderBy(*order)
    cand = h.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy("source_id").orderBy(*order)
    picked = cand.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= n)
    return picked.select(*[F.col(c).alias(c.lower()) for c in ["source_id", "date", "department", "product", "location", "revenue"]])
