"""Reports on hand-made rows."""

from __future__ import annotations

import numpy as np
import pytest

from cabflow.operators.quantiles import exact_quantile
from cabflow.plans import jobs, reports
from tests.conftest import tables
from tests.test_loading_bruteforce import history_replay


def test_best_borough_months_pool_years_and_break_ties(spark):
    fact = spark.createDataFrame([("2024-01-05", 1, 10.0), ("2025-01-05", 1, 5.0), ("2024-02-01", 1, 15.0), ("2024-02-01", 80, 20.0),
                                  ("2024-02-01", 999, 90.0), ("2023-01-01", 1, 90.0)], "date_fk string, pu_location_fk int, total_amount double")
    dates = spark.createDataFrame([("2024-01-05", "Jan"), ("2025-01-05", "Jan"), ("2024-02-01", "Feb")], "date_id string, month_name string")
    zones = spark.createDataFrame([(1, "Manhattan"), (80, "Brooklyn")], "location_id int, borough string")
    rows = [tuple(r) for r in reports.top_borough_months(fact, dates, zones).collect()]
    assert rows == [("Brooklyn", "Feb", 20.0, 1), ("Manhattan", "Feb", 15.0, 1), ("Manhattan", "Jan", 15.0, 2)]
    assert len(reports.top_borough_months(fact, dates, zones, 1).collect()) == 1


def test_zones_with_equal_revenue_share_a_rank(spark):
    amounts = [(1, a) for a in (0.1, 0.2, 0.3)] + [(2, a) for a in (0.3, 0.2, 0.1)] + [(3, 0.5)]
    rows = reports.zone_revenue(spark.createDataFrame(amounts, "pu_location_id int, total_amount double")).collect()
    assert {r.pickup_zone: r.revenue_rank for r in rows} == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize("q", [0.0, 0.37, 0.99, 1.0])
def test_quantiles_of_many_distinct_values(spark, q):
    values = np.concatenate([np.random.default_rng(2).lognormal(size=5000), np.full(3000, 1.5), [-7.0]])
    found = exact_quantile(spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double"), "v", q)
    assert found == pytest.approx(np.quantile(values, q), rel=1e-12)


def test_history_queries_match_the_replay(spark):
    folder = tables("sf0.001")
    versions = history_replay(folder)
    closed = sorted((v["valid_from"], v["valid_to"]) for v in versions if v["valid_to"])
    assert sorted((r.valid_from, r.valid_to) for r in jobs.snapshot_closed_versions_job(spark, folder).collect()) == closed
    assert tuple(jobs.snapshot_version_counts_job(spark, folder).first()) == (len(versions), len(versions) - len(closed), len(closed))
    at = versions[len(versions) // 2]["valid_from"]
    then = [v for v in versions if v["valid_from"] <= at and (v["valid_to"] is None or v["valid_to"] > at)]
    assert jobs.snapshot_as_of_job(spark, folder, at).count() == len(then)
