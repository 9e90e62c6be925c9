"""Series and breakdowns show their missing months."""

import datetime as dt
from kpiloom.plans import results


def test_remote_series_tell_gaps_from_zeros(spark):
    t1, t2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    rows = [
        ("s", "Net Sales", None, "2024-01-01", "5", t1), ("s", "net.sales", None, "2024-01-31T00:00:00", "7", t2),
        ("s", "net_sales", None, "2024-03-01", "8", t1), ("s", "net_sales", None, "2024-03-01", "n/a", t2),
        ("s", "net_sales", None, "2024-04-01", None, t1), ("s", "net_sales", None, "2024-04-01", "0", t1),
        ("s", "net_sales", "web", "2024-02-01", "1", t1), ("s", "net_sales", None, "05/2024", "9", t1),
    ]
    schema = "source_id string, metric_name string, segment string, period string, value string, fetched_at timestamp_ntz"
    got = {(r.segment, r.month.month): (r.value, r.n_fetches) for r in results.monthly_results(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, 1): (7.0, 2), (None, 2): (None, 0), (None, 3): (None, 2), (None, 4): (0.0, 2), ("web", 2): (1.0, 1)}
