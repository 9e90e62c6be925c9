"""The news feed: articles for due, unserved feed requests.

Requests are deduplicated, checked for being due on the run date and for stored
articles; every remaining request compares its organisation's metrics over the
request period with the period before, in one range join of the fact rows to the
request windows, and becomes one article per metric moving more than 10%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import changes
from ..functions.names import display_name
from ..operators.evaluate import evaluate_metrics
from ..session import scratch_path
from ..sources import sinks
from ..tables import load
from . import metrics as M
from .calendar import clean_period, dedupe_requests, due_windows, period_label
from .narrative import business_category, chart_choice, traits, with_questions

MOVE_THRESHOLD = 10.0


def open_requests(spark: SparkSession, base: str, today: dt.date) -> DataFrame:
    """Deduplicated requests that are due and have no stored articles."""
    reqs = due_windows(dedupe_requests(load(spark, base, "feed_requests")), today).where("due")
    stored = load(spark, base, "articles").select(
        "organization_id", F.col("date").alias("target_date"), clean_period("time_period").alias("period")
    ).distinct()
    return reqs.join(stored, ["organization_id", "target_date", "period"], "left_anti")


def feed_articles(spark: SparkSession, base: str, today: dt.date = M.AS_OF) -> DataFrame:
    """One article per open request and metric moving more than 10%, or a placeholder."""
    reqs = open_requests(spark, base, today)
    days = F.datediff("end_date", "start_date") + 1
    windows = reqs.select(
        "request_id", "organization_id", "period", "target_date", "start_date", "end_date",
        F.date_sub("start_date", days).alias("prev_start"), F.date_sub("start_date", 1).alias("prev_end"),
    )
    # Requests often share a window, which is then evaluated once for its organisation.
    spans = windows.select(F.col("organization_id").alias("_org"), F.inline(F.array(
        F.struct(F.col("start_date").alias("w_start"), F.col("end_date").alias("w_end")),
        F.struct(F.col("prev_start").alias("w_start"), F.col("prev_end").alias("w_end")),
    ))).distinct()
    metrics, facts = M.usable(spark, base)
    # Windows belong to an organisation's registered sources, whatever their rows say.
    owned = metrics.select(F.col("organization_id").alias("_org"), F.col("source_id").alias("_source")).distinct()
    first, last = spans.agg(F.min("w_start"), F.max("w_end")).first()
    spans = spans.join(owned, "_org")
    tagged = facts.where(F.col("date").between(F.lit(first), F.lit(last))).join(
        spans, (facts.source_id == spans._source) & (F.col("date") >= F.col("w_start")) & (F.col("date") <= F.col("w_end"))
    )
    values = evaluate_metrics(tagged, metrics.select("source_id", "metric_id", "expression"), by=["w_start", "w_end"])
    current = values.select("metric_id", F.col("w_start").alias("start_date"), F.col("w_end").alias("end_date"), F.col("value").alias("_c"))
    previous = values.select("metric_id", F.col("w_start").alias("prev_start"), F.col("w_end").alias("prev_end"), F.col("value").alias("_p"))
    per_metric = (
        windows.join(metrics.select("organization_id", "source_id", "metric_id", "metric"), "organization_id")
        .join(current, ["metric_id", "start_date", "end_date"], "left")
        .join(previous, ["metric_id", "prev_start", "prev_end"], "left")
    )
    summed = per_metric.groupBy("request_id", "metric").agg(
        F.sum(F.coalesce("_c", F.lit(0.0))).alias("current_value"),
        F.sum(F.coalesce("_p", F.lit(0.0))).alias("previous_value"),
        F.array_sort(F.collect_set("source_id")).alias("sources"),
    ).withColumn("change_pct", changes.zero_base("current_value", "previous_value"))
    moves = summed.where(F.abs("change_pct") > MOVE_THRESHOLD)
    with_moves = windows.join(moves, "request_id", "left")
    context = F.coalesce(*[F.when(F.col("period") == p, period_label(F.col("target_date"), p)[1]) for p in ("daily", "weekly", "monthly")])
    direction = F.when(F.col("change_pct") > 0, "up").otherwise("down")
    pct_text = F.format_number(F.abs("change_pct"), 1)
    title = F.when(F.col("metric").isNull(), F.lit("No significant changes")).otherwise(
        F.concat(display_name("metric"), F.lit(" "), direction, F.lit(" "), pct_text, F.lit("%"))
    )
    content = F.when(F.col("metric").isNull(), F.lit("No metric moved more than 10% against the previous period.")).otherwise(
        F.concat(display_name("metric"), F.lit(" moved from "), F.format_number("previous_value", 2), F.lit(" to "),
                 F.format_number("current_value", 2), F.lit(" ("), direction, F.lit(" "), pct_text,
                 F.lit("%) against the previous period."))
    )
    article_id = F.sha2(F.concat_ws("|", F.col("organization_id").cast("string"), F.col("target_date").cast("string"),
                                    "period", F.coalesce("metric", F.lit(""))), 256)
    return with_moves.select(
        "request_id", "organization_id", "period", "metric", "current_value", "previous_value", "change_pct",
        context.alias("context"), article_id.alias("article_id"), title.alias("title"), content.alias("content"),
        F.when(F.col("metric").isNull(), F.lit("General")).otherwise(business_category(F.col("metric"))).alias("category"),
        "target_date", "sources",
    )


def store_rows(feed: DataFrame) -> DataFrame:
    """Feed articles as rows of the article store: the first per request, title and
    category, with chart data and follow-up questions."""
    w = Window.partitionBy("request_id", "title", "category").orderBy(F.col("metric").asc_nulls_last())
    first = feed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    figures = F.struct(
        F.col("current_value").alias("current"), F.col("previous_value").alias("previous"),
        (F.col("current_value") - F.col("previous_value")).alias("change"),
        F.round("change_pct", 2).alias("change_percentage"), F.col("chart_type").alias("visualization"),
    )
    graph = F.when(F.col("metric").isNull(), F.lit("{}")).otherwise(
        F.to_json(F.create_map(F.coalesce("metric", F.lit("")), figures)))
    rows = chart_choice(traits(first)).select(
        "article_id", "organization_id", F.col("target_date").alias("date"), "title", "content", "category", "context",
        F.col("period").alias("time_period"), graph.alias("graph_data"),
        F.lit(None).cast("array<string>").alias("suggested_questions"),
    )
    return with_questions(rows).withColumn("suggested_questions", F.col("questions")).select(*rows.columns)


def publish(spark: SparkSession, feed: DataFrame, stored: DataFrame, out: str) -> DataFrame:
    """Upsert the feed's articles into ``stored`` and write the new article store to
    ``<out>/articles``, and each article's metric and sources to ``<out>/article_links``.
    Article ids are stable, so publishing again replaces rather than duplicates."""
    incoming = store_rows(feed)
    links = feed.join(incoming.select("article_id"), "article_id", "left_semi").where("metric IS NOT NULL")
    sinks.write_snapshot(spark, links.select("article_id", "metric", F.explode("sources").alias("source_id")),
                         f"{out}/article_links")
    return sinks.write_snapshot(spark, sinks.upsert(stored, incoming, ["article_id"]), f"{out}/articles")


def narrative_feed(spark: SparkSession, base: str, today: dt.date = M.AS_OF, out: str | None = None) -> DataFrame:
    """The feed's articles: one per open request and big move, or a placeholder.

    They are written to ``out`` (a new folder under the shared one unless given) together
    with the article store that now holds them and their links."""
    out = out or scratch_path(spark, "news-feed")
    feed = sinks.write_snapshot(spark, feed_articles(spark, base, today), f"{out}/feed")
    publish(spark, feed, load(spark, base, "articles"), out)
    return feed.drop("target_date", "sources")
