"""Every chart-worthy metric gets a forecast grade or a failed status."""

from kpiloom.plans import forecast, metrics


def test_every_charted_metric_has_a_graded_or_failed_forecast(spark, odd):
    rows = forecast.forecast_quality(spark, odd).collect()
    usable, facts = metrics.usable(spark, odd)
    charted = usable.where("visualization_type IN ('line', 'bar', 'area')")
    points = {r.metric_id: r["count"] for r in metrics.history_of(charted, facts).groupBy("metric_id").count().collect()}
    assert sorted(r.metric_id for r in rows) == sorted(r.metric_id for r in charted.collect())
    for r in rows:
        assert r.n_points == points.get(r.metric_id, 0)
        assert (r.status == "ok") == (r.n_points >= 2)
        if r.status == "ok":
            assert 1 <= r.n_scored <= 30 and r.mae <= r.rmse * (1 + 1e-9) and r.quality
        else:
            assert r.n_scored == 0 and r.mae is None and r.quality is None
