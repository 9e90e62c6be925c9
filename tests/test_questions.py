"""Question routing against a brute-force pairing of questions and metrics."""

import random

from kpiloom.plans.questions import match_phrases, mentioned, route
from kpiloom.tables import load


def test_routing_matches_all_pairs_check(spark):
    # Invented questions and catalog rows for the test, including odd ones
    # (empty name, NULL dependencies, category in another case, no match at all).
    questions = spark.createDataFrame(
        [(1, 10, "How did Total_Revenue change?"), (2, 10, "  what about COSTS and income "),
         (3, 10, "¿Por qué bajó weather?"), (4, 20, "kpi trend please"), (5, 30, "anything")],
        "interaction_id bigint, organization_id bigint, question string",
    )
    cands = spark.createDataFrame(
        [(10, 1, "total_revenue", "revenue", ["revenue"]), (10, 2, "total_costs", "cost", ["costs"]),
         (10, 3, "", "Revenue", None), (10, 4, "visits", "growth", ["website_visits"]),
         (20, 5, "units", "performance", []), (20, 6, "churn", "growth", ["churned"]),
         (30, 7, "a", "x", None)],
        "organization_id bigint, metric_id bigint, name string, category string, data_dependencies array<string>",
    )
    got = sorted(tuple(r) for r in route(questions, cands, fallback=2).collect())
    assert got == [
        (1, 1, "name"), (2, 1, "category"), (2, 2, "dependency"),
        (3, 1, "fallback"), (3, 2, "fallback"),
        (4, 5, "category"), (4, 6, "category"),
        (5, 7, "name"),
    ]


def test_index_finds_every_phrase_that_all_pairs_find(spark):
    # Invented texts of few letters, so that phrases of every length occur inside others.
    rng = random.Random(5)
    text = lambda longest: "".join(rng.choice("abé _") for _ in range(rng.randint(0, longest)))
    questions = [(i, i % 3, text(40).upper()) for i in range(80)] + [(None, 1, "abab a"), (7, 1, "bb"), (80, 0, None), (81, None, "a")]
    phrases = [(i % 3, text(9)) for i in range(200)] + [(0, "ab"), (0, "ab")]
    phrases = [(org, p) for org, p in phrases if p]
    found = mentioned(
        spark.createDataFrame(questions, "interaction_id bigint, organization_id bigint, question string"),
        spark.createDataFrame(phrases, "organization_id bigint, phrase string"))
    want = {(i, org, p) for i, org, q in questions for o, p in phrases if o == org and q is not None and p in q.lower()}
    assert {tuple(r) for r in found.collect()} == want and len(want) > 500


def test_index_on_stored_questions(spark, odd):
    questions = load(spark, odd, "interactions")
    sources = load(spark, odd, "data_sources").selectExpr("source_id AS connection_id", "organization_id")
    phrases = match_phrases(load(spark, odd, "metric_catalog").join(sources, "connection_id"))
    asked, known = questions.collect(), phrases.distinct().collect()
    pairs = {(q.interaction_id, q.organization_id, p.phrase) for q in asked for p in known
             if q.organization_id == p.organization_id and q.question is not None and p.phrase in q.question.lower()}
    assert {tuple(r) for r in mentioned(questions, phrases).collect()} == pairs


def test_stretches_of_questions_are_not_broadcast(spark):
    questions = spark.createDataFrame([(1, 1, "how did total revenue change")], "interaction_id bigint, organization_id bigint, question string")
    phrases = spark.createDataFrame([(1, "total_revenue"), (1, "revenue")], "organization_id bigint, phrase string")
    found = mentioned(questions, phrases)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, 1, "revenue")]
