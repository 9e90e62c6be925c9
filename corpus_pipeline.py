"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base) and returns the documents it keeps; the last one returns
the sequences. Every stage's result is written to the shared folder before the next one reads
it, so a lost executor never sends the work back further than one stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm import language, mixing, near_documents, packing, repeats
from kpiloom.llm.links import stored
from kpiloom.tables import load


def known_language(
    spark: SparkSession, docs: DataFrame, base: str, languages: Sequence[str] | None = None, least_score: float = 0.5
) -> DataFrame:
    """Documents predicted to be in one of ``languages`` with at least ``least_score``.

    By default every language that occurs in the labels is wanted, so that only texts without
    letters and texts that no language explains better than the others together go. If no
    document is labelled with its language, none is learned, and all texts with letters stay.
    """
    model = language.train(spark, docs)
    if not model.languages:
        return docs.where(language.has_letters("text"))
    found = language.predict(spark, docs.withColumnsRenamed({"lang_pred": "_lang_pred", "score": "_score"}), model)
    wanted = found.where(F.col("lang_pred").isin(*(languages or model.languages)) & (F.col("score") >= least_score))
    return wanted.drop("lang_pred", "score").withColumnsRenamed({"_lang_pred": "lang_pred", "_score": "score"}).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_documents.keep_one_of_each(spark, docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold; those left empty go.

    Earlier means a smaller doc_id. Rows whose doc_id is missing or repeated are documents of
    their own, which come after all others in an order of their own.
    """
    repeated = stored(spark, docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id"), "repeated-ids")
    late = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    own = F.when(F.col("doc_id").isNull() | F.col("_id").isNotNull(), late).otherwise(F.col("doc_id"))
    rows = docs.join(repeated, F.col("doc_id") == F.col("_id"), "left").select(
        *(F.col(c) for c in docs.columns if c != "doc_id"), F.col("doc_id").alias("_given_id"), own.alias("doc_id"))
    kept = repeats.without_repeats(spark, rows).where("n_removed < n_words").drop("doc_id").withColumnRenamed("_given_id", "doc_id")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(spark, docs)


def sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in token sequences."""
    return packing.packed_documents(spark, docs, with_ids=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mix", weighted_sources),
    ("packing", sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of folder ``base``."""
    docs = load(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base), name.replace(" ", "-"))
    return docs
