"""Every kind of check finds a known number of violations in hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.operators import checks as C
from cabflow.plans import quality

SCHEMA = "id int, zone int, amount double, day date, start timestamp_ntz, stop timestamp_ntz"
NOON = dt.datetime(2024, 5, 1, 12)
ROWS = [
    (1, 1, 0.0, dt.date(2024, 1, 1), NOON, NOON + dt.timedelta(minutes=1)),  # on the lower bounds
    (1, 1, 100.0, dt.date(2024, 12, 31), NOON, NOON),  # on the upper bounds; ends as it starts
    (2, 1, 100.01, dt.date(2025, 1, 1), NOON, NOON - dt.timedelta(days=1)),
    (3, 9, -0.01, dt.date(2023, 12, 31), None, NOON),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
]


@pytest.mark.parametrize("check, failures", [
    (C.not_null("id"), 2),
    (C.unique("id"), 1),
    (C.compound_unique(["id", "zone"]), 1),
    (C.in_range("amount", 0, 100), 2),
    (C.time_range("day", dt.date(2024, 1, 1), dt.date(2024, 12, 31)), 2),
    (C.in_set("zone", [1, 2]), 1),
    (C.pair_greater("stop", "start"), 2),
    (C.row_count(7, 10), 1),
    (C.row_count(6, 6), 0),
    (C.quantile("amount", 0.99, 0, 100), 1),
    (C.quantile("amount", 0.5, 0, 100), 0),
    (C.ratio("zone", "zone = 9", 0.1, "warn"), 1),
    (C.mean("amount", 0, 50), 0),
    (C.mean("amount", 51, 60), 1),
    (C.positive("amount"), 2),
], ids=lambda x: getattr(x, "kind", x))
def test_check_counts_its_violations(spark, check, failures):
    row = C.run_table_checks(spark.createDataFrame(ROWS, SCHEMA), "t", [check]).first()
    assert (row.failures, row.status) == (failures, check.severity if failures else "pass")


def test_checks_measured_while_writing_equal_those_of_the_stored_table(spark, tmp_path):
    checks = [C.not_null("id"), C.unique("id"), C.in_range("amount", 0, 100), C.row_count(7, 10), C.quantile("amount", 0.99, 0, 100),
              C.ratio("zone", "zone = 9", 0.1, "warn"), C.mean("amount", 51, 60)]
    df = spark.createDataFrame(ROWS, SCHEMA)
    for n, part in (("all", df), ("none", df.limit(0)), ("filtered", df.where("id > 99"))):
        checked = C.write_checked(part, str(tmp_path / n), "t", checks)
        assert sorted(checked.results.collect(), key=str) == sorted(C.run_table_checks(part, "t", checks).collect(), key=str)
        assert checked.rows == part.count() == checked.stored.count()


def test_quantile_of_an_empty_table_passes(spark):
    row = C.run_table_checks(spark.createDataFrame([], SCHEMA), "t", [C.quantile("amount", 0.99, 0, 100)]).first()
    assert (row.failures, row.observed, row.status) == (0, None, "pass")


def test_fact_keys_without_dimension_row_are_found(spark):
    fact = spark.createDataFrame([(1, 1, 1, 1), (1, 5, 9, 7), (None, None, None, None)],
                                 "pu_location_fk int, do_location_fk int, payment_type_fk int, ratecode_fk int")
    one = lambda name: spark.createDataFrame([(1,)], f"{name} int")
    found = quality.reference_violations(fact, one("location_id"), one("payment_type_id"), one("ratecode_id")).collect()
    assert len(found) == 3
