"""Cleaning, erasure and related pages against their SQL and on made-up edge cases."""

import os

import pytest

from socialframe.plans import cleaning, erasure
from socialframe.schemas import ACCESS_LOG_SCHEMA, FRIENDSHIPS_SCHEMA, PROFILES_SCHEMA, UPLOAD_LINES_SCHEMA
from socialframe.tables import BASE_TABLES, load_tables
from tests.conftest import as_bag, assert_same_rows, data_root, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_changed_values(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same_rows(cleaning.clean_tables_build(spark, folder), duckdb_rows(folder, cleaning.CHANGED_VALUES_SQL))


def test_clean_tables_stay_clean(spark, tmp_path):
    # Made-up rows: labels in several spellings, values outside their ranges, a repeated access.
    lists = spark.createDataFrame([("Irish ",), ("irish",), ("Thai",), (None,)], "nationality string")
    hobbies = spark.createDataFrame([("Go",), ("Go",)], "hobby_name string")
    tables = {
        "profiles": spark.createDataFrame(
            [(1, " Ann ", "IRISH", 50, "go "), (2, None, "irish", 51, None), (3, "Bo", "Martian ", 0, "Chess"), (4, " ", None, None, "Go")],
            PROFILES_SCHEMA,
        ),
        "friendships": spark.createDataFrame(
            [(1, 1, 2, "000229", " FAMILY"), (2, 1, 2, "010229", "boss"), (3, 1, 2, "991231\n", None), (4, 1, 2, None, "Other")], FRIENDSHIPS_SCHEMA
        ),
        "access_log": spark.createDataFrame(
            [(1, 1, 2, "Reported", 0, None)] * 2 + [(2, 1, None, "left a like", 1_000_000, None), (3, 1, 2, "x", None, None)], ACCESS_LOG_SCHEMA
        ),
    }
    changes = cleaning.clean_tables(tables, lists, hobbies, str(tmp_path / "once"))
    assert {tuple(r) for r in changes.collect()} == {
        ("profiles", 1, "name", " Ann ", "Ann"), ("profiles", 1, "nationality", "IRISH", "Irish "), ("profiles", 1, "hobby", "go ", "Go"),
        ("profiles", 2, "country_code", "51", None), ("profiles", 3, "country_code", "0", None),
        ("friendships", 1, "description", " FAMILY", "Family"), ("friendships", 2, "description", "boss", None),
        ("friendships", 2, "since", "010229", None), ("friendships", 3, "since", "991231\n", None),
        ("access_log", 1, "access_type", "Reported", "reported"), ("access_log", 1, "access_time", "0", None), ("access_log", 3, "access_type", "x", None),
    }
    assert changes.count() == 12
    clean = load_tables(spark, str(tmp_path / "once"))
    assert [clean[t].count() for t in BASE_TABLES] == [4, 4, 3]
    assert tuple(clean["profiles"].where("id = 3").first()) == (3, "Bo", "Martian ", None, "Chess")
    assert cleaning.clean_tables(clean, lists, hobbies, str(tmp_path / "twice")).count() == 0
    again = load_tables(spark, str(tmp_path / "twice"))
    assert all(as_bag(again[t].collect()) == as_bag(clean[t].collect()) for t in BASE_TABLES)


@pytest.mark.parametrize("name", FOLDERS)
def test_erased_records(spark, name, tmp_path):
    folder = os.path.join(data_root(), name)
    tables = load_tables(spark, folder, erasure.TABLES)
    erased = erasure.erase_members(tables, [17, 42], str(tmp_path / "kept"))
    assert_same_rows(erased, duckdb_rows(folder, erasure.ERASED_RECORDS_SQL))
    kept = load_tables(spark, str(tmp_path / "kept"), erasure.TABLES)
    assert erasure.erase_members(kept, [17, 42], str(tmp_path / "again")).count() == 0
    gone = {(r["table_name"], r["row_id"]) for r in erased.collect()}
    for table, df in tables.items():
        stay = [r for r in df.collect() if (table, r[0]) not in gone]
        assert as_bag(stay) == as_bag(kept[table].collect())


def test_members_named_in_lines(spark):
    # Made-up upload lines that name member 17, or only seem to.
    named = [
        ("profiles-1.csv", "﻿17,Ann"), ("profiles-1.csv", '"17",Ann,x,1,y\r'), ("profiles", " 0017 "), ("friendships-1.csv", "x,3,17"),
        ("friendships-1.csv", '"a,b", "17" ,3,,'), ("access_log-1.csv", "1,17,,,,,,"), ("access_log-1.csv", 'say "a,b" now,17'),
    ]
    others = [
        ("profiles-1.csv", "1,17"), ("profiles-1.csv", "170,Ann"), ("profiles-1.csv", "-17,Ann"), ("profiles2-1.csv", "17,Ann"), ("profiles-1.csv", ""),
        ("friendships-1.csv", "17,1,2,17,17"), ("access_log-1.csv", '1,"2,17",3'), ("access_log-1.csv", "1,17.0,1 7"), ("profiles-1.csv", None),
    ]
    rows = [(i, name, 1, line) for i, (name, line) in enumerate(named + others)]
    lines = spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA)
    members = {r["line_id"]: r["named"] or [] for r in lines.select("line_id", erasure.line_members().alias("named")).collect()}
    assert [i for i in sorted(members) if 17 in members[i]] == list(range(len(named)))
