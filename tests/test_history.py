"""Monthly key figures against their month-by-month SQL and on made-up edge cases."""

import os
from datetime import date

import pytest

from socialframe.plans import history as H
from socialframe.schemas import ACCESS_LOG_SCHEMA
from tests.conftest import assert_same_rows, data_root, duckdb_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_monthly_key_figures(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same_rows(H.monthly_key_figures_job(spark, folder), duckdb_rows(folder, H.MONTHLY_KEY_FIGURES_SQL))


def test_month_borders(spark):
    # Made-up rows: accesses exactly at a month's start, friendships begun on and before it.
    day = 1440
    profiles = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    friendships = spark.createDataFrame(
        [(1, 2, "261130"), (1, 1, "261201"), (2, 3, "bad")], "person_a bigint, person_b bigint, since string"
    )
    rows = [(1, 1, 9, "x", 31 * day, None), (2, 2, 8, "x", 31 * day + 1, None), (3, 2, 8, "x", -5, None), (4, 2, None, "x", None, None)]
    log = spark.createDataFrame(rows, ACCESS_LOG_SCHEMA)
    got = [tuple(r) for r in H.monthly_key_figures(profiles, friendships, log).orderBy("as_of").collect()]
    assert got == [(date(2026, 12, 1), 2, 4 / 3, 1, 0, 8), (date(2027, 1, 1), 3, 2.0, 1, 0, 8)]
    assert H.monthly_key_figures(profiles, friendships, log.where("access_id = 4")).count() == 0
