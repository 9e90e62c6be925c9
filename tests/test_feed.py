"""The news feed stores its articles with figures, links and questions."""

import json

from kpiloom.plans import feed
from kpiloom.tables import load


def test_feed_articles_are_stored_once(spark, odd, tmp_path):
    out = str(tmp_path / "first")
    rows = feed.narrative_feed(spark, odd, out=out).collect()
    before = load(spark, odd, "articles")
    store = spark.read.parquet(f"{out}/articles")
    ids = {r.article_id for r in rows}
    new = {r.article_id: r for r in store.collect() if r.article_id in ids}
    assert new and len({(r.request_id, r.title, r.category) for r in rows}) == len(new)
    assert store.count() == before.count() + len(new)
    assert all(r.suggested_questions for r in new.values())

    moves = {r.article_id: r for r in rows if r.metric is not None and r.article_id in new}
    for article_id, r in moves.items():
        figures = json.loads(new[article_id].graph_data)[r.metric]
        assert figures["current"] == r.current_value and figures["visualization"]
    owner = {r.source_id: r.organization_id for r in load(spark, odd, "data_sources").collect()}
    links = spark.read.parquet(f"{out}/article_links").collect()
    assert {r.article_id for r in links} == set(moves)
    assert all(owner[r.source_id] == moves[r.article_id].organization_id for r in links)

    again = feed.publish(spark, spark.read.parquet(f"{out}/feed"), store, str(tmp_path / "second"))
    assert again.count() == store.count()
