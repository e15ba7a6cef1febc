"""The eight reports against their SQL statements on the sample folders."""

import os

import pytest

from socialframe.plans import reports
from socialframe.tables import load_table
from tests.conftest import assert_same_rows, data_root, duckdb_rows

CASES = [
    ("nationality_profiles", lambda t: reports.profiles_by_nationality(t["profiles"]), reports.NATIONALITY_PROFILES_SQL),
    ("top_pages", lambda t: reports.top_pages(t["profiles"], t["access_log"]), reports.TOP_PAGES_OWNERS_SQL),
    ("nationality_counts", lambda t: reports.nationality_counts(t["profiles"]), reports.NATIONALITY_COUNTS_SQL),
    ("friend_counts", lambda t: reports.friend_counts(t["profiles"], t["friendships"]), reports.FRIEND_COUNTS_SQL),
    ("access_summary", lambda t: reports.access_summary(t["profiles"], t["access_log"]), reports.ACCESS_SUMMARY_SQL),
    ("unvisited_friends", lambda t: reports.unvisited_friends(t["friendships"], t["access_log"]), reports.UNVISITED_FRIENDS_SQL),
    ("inactive_profiles", lambda t: reports.inactive_profiles(t["profiles"], t["access_log"]), reports.INACTIVE_PROFILES_SQL),
    (
        "inactive_never_active",
        lambda t: reports.inactive_profiles(t["profiles"], t["access_log"], include_never_active=True),
        reports.INACTIVE_WITH_NEVER_ACTIVE_SQL,
    ),
    ("popular_users", lambda t: reports.popular_users(t["friendships"]), reports.POPULAR_USERS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder_name, name, build, sql):
    folder = os.path.join(data_root(), folder_name)
    tables = {n: load_table(spark, folder, n) for n in ("profiles", "friendships", "access_log")}
    assert_same_rows(build(tables), duckdb_rows(folder, sql))
