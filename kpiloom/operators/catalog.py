"""Metric definitions: checking calculation strings and selecting usable metrics.

A calculation is an SQL aggregate over a fact table. It is accepted when it is a
single expression (no statement separator, no FROM, no write keyword, no
reflection call) that Spark's analyzer resolves against the fact table. An
accepted expression without an aggregate is wrapped in ``AVG``. It must also survive a
trial over the table: all new calculations are tried in one job, and only when that fails is
the set halved to find the culprits. Verdicts are remembered per table and text, so every
report of a session leaves out the same metrics.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import normalize_metric_name
from ..tables import SQL_SOURCE_TYPES

WRITE_WORDS = re.compile(r"\b(INSERT|UPDATE|DELETE|DROP|ALTER|CREATE|TRUNCATE|MERGE)\b", re.IGNORECASE)
FROM_WORD = re.compile(r"\bFROM\b", re.IGNORECASE)
REFLECTION = re.compile(r"\b(reflect|java_method|try_reflect)\s*\(", re.IGNORECASE)
DOUBLE_QUOTED = re.compile(r'"([^"]*)"')

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("calculation", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("final_calculation", T.StringType()),
        T.StructField("expression", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def to_spark_dialect(text: str) -> str:
    """Standard SQL quotes identifiers with double quotes; Spark uses backticks."""
    return DOUBLE_QUOTED.sub(lambda m: "`" + m.group(1).replace("`", "``") + "`", text)


def _analyzes(df: DataFrame, expr: str, aggregate: bool) -> tuple[bool, str | None, T.DataType | None]:
    try:
        col = F.expr(expr)
        schema = (df.agg(col) if aggregate else df.select(col)).schema
        return True, None, schema.fields[0].dataType
    except (PySparkException, ValueError) as exc:
        return False, str(exc).split("\n")[0], None


def check_calculation(facts: DataFrame, text: str | None) -> tuple:
    """(calculation, accepted, final_calculation, spark expression, reason)."""
    if text is None or not text.strip():
        return (text, False, None, None, "empty calculation")
    if ";" in text:
        return (text, False, None, None, "more than one statement")
    if FROM_WORD.search(text):
        return (text, False, None, None, "FROM clause")
    if WRITE_WORDS.search(text):
        return (text, False, None, None, "write statement")
    if REFLECTION.search(text):
        return (text, False, None, None, "reflection call")
    expr = to_spark_dialect(text)
    ok, err, dtype = _analyzes(facts, expr, aggregate=True)
    final_text, final_expr = text, expr
    if not ok:
        plain, err2, _ = _analyzes(facts, expr, aggregate=False)
        if not plain:
            return (text, False, None, None, err2 or err)
        final_text, final_expr = f"AVG({text})", f"AVG({expr})"
        ok, err, dtype = _analyzes(facts, final_expr, aggregate=True)
        if not ok:
            return (text, False, None, None, err)
    if not isinstance(dtype, (T.NumericType, T.BooleanType)):
        return (text, False, None, None, f"result is {dtype.simpleString()}, not a number")
    return (text, True, final_text, final_expr, None)


_VERDICTS: dict[tuple[str, str | None], tuple] = {}


def cached_check(facts: DataFrame, text: str | None) -> tuple:
    """:func:`check_calculation`, remembered per fact schema and text (the verdict
    depends on nothing else)."""
    key = (facts.schema.json(), text)
    if key not in _VERDICTS:
        _VERDICTS[key] = check_calculation(facts, text)
    return _VERDICTS[key]


def runtime_failures(facts: DataFrame, expressions: list[str]) -> dict[str, str]:
    """Reason by expression, for those aggregates that fail over ``facts`` as a whole."""
    if not expressions:
        return {}
    try:
        facts.agg(*[F.expr(e) for e in expressions]).collect()
        return {}
    except PySparkException as exc:
        if len(expressions) == 1:
            return {expressions[0]: str(exc).split("\n")[0]}
    half = len(expressions) // 2
    return runtime_failures(facts, expressions[:half]) | runtime_failures(facts, expressions[half:])


_TRIALS: dict[tuple[int, str], str | None] = {}


def failed_trials(facts: DataFrame, expressions: list[str]) -> dict[str, str]:
    """:func:`runtime_failures`, remembered per table and expression."""
    table = facts.semanticHash()
    new = [e for e in expressions if (table, e) not in _TRIALS]
    failed = runtime_failures(facts, new)
    _TRIALS.update({(table, e): failed.get(e) for e in new})
    return {e: reason for e in expressions if (reason := _TRIALS[table, e])}


def check_calculations(facts: DataFrame, calculations: DataFrame, column: str = "calculation") -> DataFrame:
    """One row per distinct calculation text of ``calculations`` with the verdict.

    Only the distinct texts reach the driver; the result is a small frame that
    callers join back onto the catalog."""
    texts = [r[0] for r in calculations.select(column).distinct().collect()]
    rows = [cached_check(facts, t) for t in sorted(texts, key=lambda s: (s is None, s or ""))]
    failed = failed_trials(facts, sorted({r[3] for r in rows if r[1]}))
    rows = [(r[0], False, None, None, failed[r[3]]) if r[3] in failed else r for r in rows]
    return facts.sparkSession.createDataFrame(rows, CHECK_SCHEMA)


def fact_fed_sources(sources: DataFrame) -> DataFrame:
    """Sources whose trimmed, lower-cased type is a SQL database feeding daily facts."""
    return sources.where(F.lower(F.trim("source_type")).isin(*SQL_SOURCE_TYPES))


def validated_catalog(catalog: DataFrame, sources: DataFrame, facts: DataFrame) -> DataFrame:
    """Catalog rows of fact-fed sources with the verdict on their calculation.

    Adds ``source_id``, ``organization_id``, ``metric`` (normalized name),
    ``accepted``, ``final_calculation``, ``expression`` and ``reason``."""
    fed = fact_fed_sources(sources).select(
        F.col("source_id").alias("connection_id"), "organization_id", F.col("name").alias("source_name")
    )
    rows = catalog.join(fed, "connection_id")
    verdicts = check_calculations(facts, rows)
    return (
        rows.join(verdicts, "calculation", "left")
        .withColumn("source_id", F.col("connection_id"))
        .withColumn("metric", normalize_metric_name("name"))
    )


def usable_metrics(catalog: DataFrame, sources: DataFrame, facts: DataFrame) -> DataFrame:
    """Active, accepted metrics of fact-fed sources: the metrics every report evaluates."""
    return validated_catalog(catalog, sources, facts).where(F.col("is_active") & F.col("accepted"))
