"""Narrative layer: KPI traits, chart and format choices, digests for writers,
links between stored articles and metrics, follow-up questions and the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import changes
from ..functions.formatting import display_value, fixed, plain_decimals
from ..functions.names import display_name, normalize_metric_name
from ..rules import (BUSINESS_CATEGORIES, GENERAL_QUESTIONS, NAME_TRAITS, SIMPLE_CHART_NAMES, contains_any,
                     first_match, token_flag)
from ..session import scratch_path
from ..sources import sinks
from ..tables import load
from . import metrics as M

TRAIT_FLAGS = list(NAME_TRAITS)


def _in(c: Column, lo: float, hi: float) -> Column:
    return (c >= lo) & (c <= hi)


def traits(kpis: DataFrame) -> DataFrame:
    """Value and name traits of KPI rows (current_value, previous_value, change_pct, metric)."""
    c, p, pct = F.col("current_value"), F.col("previous_value"), F.col("change_pct")
    name = F.lower(F.col("metric"))
    return kpis.select(
        "*",
        (_in(c, 0, 100) & _in(p, 0, 100)).alias("is_percentage"),
        (_in(c, 0, 1) & _in(p, 0, 1)).alias("is_ratio"),
        ((c > 1000) | (p > 1000)).alias("is_large"),
        (F.abs(pct) > 10).alias("significant"),
        (F.abs(pct) < 1).alias("minimal"),
        ((c == 0) & (p == 0)).alias("is_zero"),
        F.greatest(F.abs(c), F.abs(p)).alias("value_range"),
        plain_decimals(c).alias("decimals"),
        *[token_flag(name, words).alias(flag) for flag, words in NAME_TRAITS.items()],
    )


def chart_choice(t: DataFrame) -> DataFrame:
    """Chart type, stacking, points, labels, axis label and number format from traits."""
    n = F.lower(F.col("metric"))
    vr = F.col("value_range")
    base = (
        F.when(F.col("financial") | contains_any(n, ["salary", "revenue", "cost", "price", "budget"]), "bar")
        .when(F.col("percentage_based") | contains_any(n, ["ratio", "rate", "share", "distribution"]),
              F.when(vr <= 100, "pie").otherwise("donut"))
        .when(contains_any(n, ["satisfaction", "rating", "score", "performance"]),
              F.when(vr <= 5, "gauge").otherwise("radar"))
        .when(F.col("time") | contains_any(n, ["duration", "period", "time"]), "area")
        .when(F.col("count") | F.col("is_large"), "column")
        .when(contains_any(n, ["growth", "trend", "progress", "change"]), "line")
        .when(F.col("significant"), "bar")
        .otherwise("line")
    )
    chart = F.when(F.col("is_zero"), "bar").when(F.col("minimal"), "area").otherwise(base)
    ct = F.col("chart_type")
    axis = (
        F.when(F.col("financial"), "Amount ($)").when(F.col("percentage_based"), "Percentage (%)")
        .when(F.col("count"), "Count").when(F.col("satisfaction"), "Rating").when(F.col("time"), "Duration")
        .when(F.col("performance"), "Performance").otherwise("Value")
    )
    fmt = (
        F.when(F.col("financial"), "currency").when(F.col("percentage_based"), "percentage")
        .when(F.col("satisfaction"), "decimal").otherwise("number")
    )
    return t.withColumn("chart_type", chart).select(
        "*",
        F.when(F.col("percentage_based") & ct.isin("bar", "column", "area"), F.lit("normal")).alias("stack_type"),
        ct.isin("line", "area").alias("show_points"),
        ct.isin("bar", "column", "pie", "donut", "gauge").alias("show_labels"),
        axis.alias("axis_label"),
        fmt.alias("format_type"),
    )


def simple_chart(kpis: DataFrame) -> DataFrame:
    """The simpler chart rule: big moves as bars, flat as pie, then by name, then by value."""
    n = F.lower(F.col("metric"))
    c, p = F.col("current_value"), F.col("previous_value")
    by_name = first_match(n, SIMPLE_CHART_NAMES, default=F.lit(None).cast("string"))
    by_value = (
        F.when((F.abs(c - p) < 1) & _in(c, 0, 10), "line").when((c > 1000) | (p > 1000), "bar")
        .when(_in(c, 0, 100) & _in(p, 0, 100), "pie").otherwise("line")
    )
    chart = F.when(F.abs("change_pct") > 50, "bar").when(c == p, "pie").otherwise(F.coalesce(by_name, by_value))
    return kpis.withColumn("chart_type", chart)


def metric_traits(spark: SparkSession, base: str) -> DataFrame:
    """Value and name traits of each KPI."""
    t = traits(M.kpi_snapshot(spark, base))
    return t.select("metric_id", "is_percentage", "is_ratio", "is_large", "significant", "minimal", "is_zero",
                    "value_range", "decimals", *TRAIT_FLAGS)


def chart_spec(spark: SparkSession, base: str) -> DataFrame:
    """Chart specification of each KPI."""
    spec = chart_choice(traits(M.kpi_snapshot(spark, base)))
    return spec.select("metric_id", "chart_type", "stack_type", "show_points", "show_labels", "axis_label",
                       "format_type")


def chart_type_simple(spark: SparkSession, base: str) -> DataFrame:
    """The simpler, independent chart choice for each KPI."""
    return simple_chart(M.kpi_snapshot(spark, base)).select("metric_id", "chart_type")


def business_category(name: Column) -> Column:
    return first_match(F.lower(name), BUSINESS_CATEGORIES, default="Other")


def metric_category(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Business category of every catalog metric by the first matching name rule. The
    metric names per category and organisation are written to ``names``."""
    out = out or scratch_path(spark, "metric_categories")
    sinks.write_snapshot(spark, metrics_per_category(spark, base), f"{out}/names")
    return load(spark, base, "metric_catalog").select(
        "metric_id", business_category(F.col("name")).alias("business_category")
    )


def metrics_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Metric names per business category and organisation."""
    catalog = load(spark, base, "metric_catalog")
    orgs = load(spark, base, "data_sources").select(F.col("source_id").alias("connection_id"), "organization_id")
    return (
        catalog.join(orgs, "connection_id")
        .groupBy("organization_id", business_category(F.col("name")).alias("business_category"))
        .agg(F.array_sort(F.collect_set(normalize_metric_name("name"))).alias("metrics"))
    )


def format_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Display name and display value of each KPI."""
    k = M.kpi_snapshot(spark, base)
    return k.select("metric_id", display_name("metric").alias("display_name"),
                    display_value(F.col("metric"), F.col("current_value")).alias("display_value"))


def category_digest(spark: SparkSession, base: str) -> DataFrame:
    """One text block per source and stored category with a line per KPI."""
    k = M.kpi_snapshot(spark, base)
    cats = load(spark, base, "metric_catalog").select("metric_id", "category")
    pct = F.col("change_pct")
    trend = F.when(pct > 0, "increased").when(pct < 0, "decreased").otherwise("remained stable")
    line = F.concat(
        F.col("metric"), F.lit(": "), F.format_number("current_value", 2), F.lit(" ("), trend, F.lit(" by "),
        F.regexp_replace(F.format_number(F.abs(pct), 1), ",", ""), F.lit("% from previous period)"),
    )
    rows = k.join(cats, "metric_id").withColumn("_l", F.struct("metric", "metric_id", line.alias("line")))
    return rows.groupBy("source_id", "category").agg(F.array_sort(F.collect_list("_l")).alias("_ls")).select(
        "source_id", "category",
        F.concat(F.col("category"), F.lit(":\n"), F.array_join(F.transform("_ls", lambda x: x["line"]), "\n")).alias("digest"),
    )


def source_digest(spark: SparkSession, base: str) -> DataFrame:
    """Per organisation and merged metric, a summary line and, with several sources,
    a breakdown line per source."""
    from .merge import merge_sources_sum

    merged = merge_sources_sum(spark, base)
    names = load(spark, base, "data_sources").select("source_id", F.col("name").alias("source_name"))
    head = F.concat(display_name("metric"), F.lit(": "), display_value(F.col("metric"), F.col("current_value")),
                    F.lit(" (Change from previous month: "), fixed(F.col("change_pct"), 1), F.lit("%)"))
    entries = merged.select("organization_id", "metric", F.posexplode("by_source").alias("_i", "_e")).join(
        names, F.col("_e.source_id") == names.source_id, "left"
    )
    entry_pct = changes.zero_base(F.col("_e.current_value"), F.col("_e.previous_value"))
    entry_line = F.concat(F.lit("  - "), F.coalesce("source_name", F.col("_e.source_id")), F.lit(": "),
                          display_value(F.col("metric"), F.col("_e.current_value")),
                          F.lit(" (Change: "), fixed(entry_pct, 1), F.lit("%)"))
    lines = entries.groupBy("organization_id", "metric").agg(
        F.array_sort(F.collect_list(F.struct("_i", entry_line.alias("l")))).alias("_ls")
    )
    out = merged.join(lines, ["organization_id", "metric"], "left")
    breakdown = F.concat(F.lit("\nSource Breakdown:\n"), F.array_join(F.transform("_ls", lambda x: x["l"]), "\n"))
    return out.select(
        "organization_id", "metric",
        F.concat(head, F.when(F.col("n_sources") > 1, breakdown).otherwise(F.lit(""))).alias("lines"),
    )


GRAPH_SCHEMA = "map<string, struct<current: double, previous: double, change: double, change_percentage: double>>"
NUMBER = r"-?[0-9]+(\.[0-9]+)?"


def mentioned(text: Column, name: Column, current: Column, previous: Column, pct: Column) -> tuple[Column, Column]:
    """(by_token, by_number): whether a lower-cased text holds a part of a metric's name, and
    whether it holds one of its figures, rounded as articles write them."""
    tokens = F.filter(F.split(F.lower(name), "_"), lambda s: F.length(s) > 0)
    nums = F.transform(F.regexp_extract_all(text, F.lit(NUMBER), 0), lambda s: s.try_cast("double"))
    targets = [F.round(current, 2), F.round(previous, 2), F.round(pct, 1)]
    by_number = F.exists(nums, lambda x: (x == targets[0]) | (x == targets[1]) | (x == targets[2]))
    return F.coalesce(F.exists(tokens, lambda s: F.instr(text, s) > 0), F.lit(False)), F.coalesce(by_number, F.lit(False))


def mentions(articles: DataFrame) -> DataFrame:
    """Per article and graph-data metric: linked by a name token or by a value."""
    a = articles.select(
        "article_id", "organization_id",
        F.concat(F.lower("title"), F.lit(" "), F.lower("content")).alias("_t"),
        F.posexplode(F.from_json("graph_data", GRAPH_SCHEMA)).alias("_pos", "metric", "_g"),
    )
    by_token, by_number = mentioned(F.col("_t"), F.col("metric"), F.col("_g.current"), F.col("_g.previous"), F.col("_g.change_percentage"))
    return a.select(
        "article_id", "organization_id", "_pos", "metric", "_g", by_token.alias("by_token"), by_number.alias("by_number"),
    ).withColumn("linked", F.col("by_token") | F.col("by_number"))


def link_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles linked to the chart-data metrics their text mentions."""
    return mentions(load(spark, base, "articles")).select("article_id", "metric", "by_token", "by_number", "linked")


def attribute_sources(linked: DataFrame, sources: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sources of the article's organisation with an active metric named like a linked metric."""
    owned = catalog.where("is_active").join(
        sources.select(F.col("source_id").alias("connection_id"), "organization_id"), "connection_id"
    ).select("organization_id", F.col("connection_id").alias("source_id"), normalize_metric_name("name").alias("_n"))
    links = linked.where("linked").select("article_id", "organization_id", normalize_metric_name("metric").alias("_n"))
    return (
        links.join(owned, ["organization_id", "_n"])
        .groupBy("article_id", "source_id")
        .agg(F.array_sort(F.collect_set("_n")).alias("metrics"))
    )


def source_attribution(spark: SparkSession, base: str) -> DataFrame:
    """For each stored article, the sources behind its linked metrics."""
    return attribute_sources(
        mentions(load(spark, base, "articles")), load(spark, base, "data_sources"), load(spark, base, "metric_catalog")
    )


def generated_questions(articles: DataFrame) -> DataFrame:
    """Rule-based follow-up questions of articles: moving metrics, period, category."""
    m = mentions(articles).where(F.col("linked") & (F.abs(F.col("_g.change_percentage")) > 10))
    direction = F.when(F.col("_g.change_percentage") > 0, "increase").otherwise("decrease")
    q = F.concat(F.lit("What drove the "), direction, F.lit(" in "), display_name("metric"), F.lit("?"))
    per_metric = m.groupBy("article_id").agg(F.array_sort(F.collect_list(F.struct("_pos", q.alias("q")))).alias("_mq"))
    period = F.lower(F.trim("time_period"))
    cat = F.lower("category")
    period_q = F.when(period.isin("weekly", "monthly"),
                      F.concat(F.lit("How does this "), F.regexp_replace(period, "ly$", ""), F.lit(" compare with the one before?")))
    cat_q = (
        F.when(cat == "financial", "Which costs or revenue streams moved the most?")
        .when(cat == "customer", "What is changing in customer behaviour?")
        .when(cat == "performance", "Which teams or products drive this performance?")
    )
    tail = F.filter(F.array(period_q, cat_q), lambda x: x.isNotNull())
    return articles.join(per_metric, "article_id", "left").select(
        "*", F.slice(F.array_distinct(F.concat(
            F.coalesce(F.transform("_mq", lambda x: x["q"]), F.array().cast("array<string>")), tail
        )), 1, 5).alias("_generated")
    )


def with_questions(articles: DataFrame) -> DataFrame:
    """Articles with their ``questions``: stored ones, else generated, else general.
    ``has_stored`` tells the first case."""
    general = F.array(*[F.lit(q) for q in GENERAL_QUESTIONS])
    g = generated_questions(articles).withColumn("has_stored", F.coalesce(F.size("suggested_questions"), F.lit(0)) > 0)
    questions = F.when(F.col("has_stored"), F.col("suggested_questions")).when(
        F.size("_generated") > 0, F.col("_generated")).otherwise(general)
    return g.withColumn("questions", questions).drop("_generated")


def suggest_questions(spark: SparkSession, base: str) -> DataFrame:
    """Follow-up questions per stored article."""
    return with_questions(load(spark, base, "articles")).select(
        "article_id", F.when(F.col("has_stored"), "stored").otherwise("generated").alias("origin"),
        F.size("questions").cast("int").alias("n"), "questions",
    )


def align_periods(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current-against-previous month pairs. The written table also holds the chart
    specification of each pair's metric."""
    out = out or scratch_path(spark, "aligned_periods")
    pairs = M.align_periods(spark, base)
    charted = pairs.join(chart_spec(spark, base), "metric_id", "left")
    return sinks.write_snapshot(spark, charted, f"{out}/pairs").select(*pairs.columns)
