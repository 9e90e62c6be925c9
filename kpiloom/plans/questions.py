"""Routing user questions to metrics and answering them from the metric grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..rules import QUESTION_WORDS
from ..tables import load
from . import metrics as M

FALLBACK_METRICS = 5
GRAM = 4  # characters by which phrases are looked up


def match_phrases(candidates: DataFrame) -> DataFrame:
    """(organization_id, metric_id, phrase, rank): the lower-cased texts whose presence
    in a question selects a metric; rank 1 name, 2 dependency, 3 category word."""
    name = candidates.select("organization_id", "metric_id", F.lower("name").alias("phrase"), F.lit(1).alias("rank"))
    deps = candidates.select(
        "organization_id", "metric_id",
        F.explode(F.coalesce("data_dependencies", F.array().cast("array<string>"))).alias("phrase"),
    ).select("organization_id", "metric_id", F.lower("phrase").alias("phrase"), F.lit(2).alias("rank"))
    words = F.create_map(*[x for cat, ws in QUESTION_WORDS.items() for x in (F.lit(cat), F.array(*[F.lit(w) for w in ws]))])
    cats = candidates.select("organization_id", "metric_id", F.explode(words[F.col("category")]).alias("phrase"),
                             F.lit(3).alias("rank"))
    return name.unionByName(deps).unionByName(cats).where(F.col("phrase").isNotNull() & (F.length("phrase") > 0))


def _stretches(text: Column, size: int) -> Column:
    """The ``size`` characters from each place of a text on; fewer near its end."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.substr(text, i, F.lit(size)))


def phrase_index(phrases: DataFrame) -> DataFrame:
    """(organization_id, gram, phrase): each distinct phrase under the one of its stretches
    of ``GRAM`` characters that the fewest phrases of its organisation hold. Shorter phrases
    stand under their whole text."""
    whole = F.least(F.length("phrase"), F.lit(GRAM))
    grams = phrases.select("organization_id", "phrase").distinct().select(
        "organization_id", "phrase",
        F.explode(F.array_distinct(F.filter(_stretches(F.col("phrase"), GRAM), lambda g: F.length(g) == whole))).alias("gram"))
    common = grams.groupBy("organization_id", "gram").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", "gram"))
    return (
        grams.join(common.hint("merge"), ["organization_id", "gram"]).groupBy("organization_id", "phrase")
        .agg(rarest.alias("_rarest")).select("organization_id", F.col("_rarest.gram").alias("gram"), "phrase")
    )


def mentioned(questions: DataFrame, phrases: DataFrame) -> DataFrame:
    """(interaction_id, organization_id, phrase): phrases of its organisation that a question
    contains, also inside words. Only phrases that share their index entry with the question
    are compared with its text.

    A text gives hundreds of stretches, which Spark's size estimates leave out. The joins
    therefore sort and merge, so that no side is gathered on the driver to be broadcast."""
    asked = questions.select("interaction_id", "organization_id", F.lower("question").alias("_q"))
    grams = F.array_distinct(F.flatten(F.array(*[_stretches(F.col("_q"), n) for n in range(1, GRAM + 1)])))
    likely = (
        asked.select("interaction_id", "organization_id", F.explode(grams).alias("gram"))
        .join(phrase_index(phrases).hint("merge"), ["organization_id", "gram"])
        .select(F.col("interaction_id").alias("_id"), F.col("organization_id").alias("_organization"), "phrase").distinct()
    )
    same = F.col("interaction_id").eqNullSafe(F.col("_id")) & (F.col("organization_id") == F.col("_organization"))
    return asked.join(likely.hint("merge"), same).where(F.instr("_q", F.col("phrase")) > 0).select("interaction_id", "organization_id", "phrase")


def route(questions: DataFrame, candidates: DataFrame, fallback: int = FALLBACK_METRICS) -> DataFrame:
    """Match each question to the candidate metrics of its organisation it mentions.

    ``candidates`` has organization_id, metric_id, name, category and
    data_dependencies. The match is by name, then dependency, then category word;
    questions without a match get the organisation's first ``fallback`` candidates.

    The phrases that a question contains are found through an index and joined to the
    metrics they stand for."""
    phrases = match_phrases(candidates)
    hits = mentioned(questions, phrases)
    reasons = F.create_map(F.lit(1), F.lit("name"), F.lit(2), F.lit("dependency"), F.lit(3), F.lit("category"))
    matched = (
        hits.join(phrases.hint("merge"), ["organization_id", "phrase"])
        .groupBy("interaction_id", "metric_id")
        .agg(F.min("rank").alias("_rank"))
        .select("interaction_id", "metric_id", reasons[F.col("_rank")].alias("reason"))
    )
    first = candidates.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("organization_id").orderBy("metric_id"))
    ).where(F.col("_rn") <= fallback).select("organization_id", "metric_id")
    unmatched = questions.join(matched.select("interaction_id").distinct().hint("merge"), "interaction_id", "left_anti")
    fallback_rows = unmatched.join(first, "organization_id").select(
        "interaction_id", "metric_id", F.lit("fallback").alias("reason")
    )
    return matched.unionByName(fallback_rows)


def route_questions(spark: SparkSession, base: str) -> DataFrame:
    """Each user question matched to the organisation's active metrics it mentions."""
    questions = load(spark, base, "interactions")
    sources = load(spark, base, "data_sources").select(
        F.col("source_id").alias("connection_id"), "organization_id"
    )
    candidates = load(spark, base, "metric_catalog").where("is_active").join(sources, "connection_id")
    return route(questions, candidates)


def answer_questions(spark: SparkSession, base: str, as_of: dt.date = M.AS_OF, days: int = 30) -> DataFrame:
    """For each question, the metrics it mentions summarised over the grid of the
    last 30 days: total, mean and extremes of the cells."""
    metrics, facts = M.usable(spark, base)
    questions = load(spark, base, "interactions")
    routed = route(questions, metrics)
    rows = facts.where(F.col("date") >= as_of - dt.timedelta(days=days))
    from ..operators.evaluate import evaluate_metrics

    cells = evaluate_metrics(rows, M._metric_keys(metrics), by=["date", "department", "product", "location"])
    stats = M.grid_stats(cells, keys=("metric_id",))
    names = metrics.select("metric_id", "metric")
    return routed.join(names, "metric_id").join(stats, "metric_id", "left").select(
        "interaction_id", "metric_id", "metric", "total", "mean", "min_value", "max_value"
    )
