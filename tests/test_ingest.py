"""Round trips of the delimited formats and upload parsing against a plain
Python reading of the same rules."""

import os

import pytest
from socialframe.plans.members import unlisted_values
from socialframe.plans.refresh import UPLOAD_REFRESH_SQL, UploadStore, upload_refresh
from socialframe.schemas import CSV_SCHEMAS
from socialframe.sources.uploads import load_upload, parse_upload_lines
from socialframe.sources.versioned import VersionedTable
from socialframe.tables import load_table
from tests.conftest import as_bag, assert_same_rows, data_root, duckdb_rows

FOLDERS = ["sf0.01", "odd"]

INT_FIELDS = {
    "profiles": {"id": (True, 64), "country_code": (False, 32)},
    "friendships": {"rel_id": (True, 64), "person_a": (True, 64), "person_b": (True, 64)},
    "access_log": {"access_id": (True, 64), "by_who": (True, 64), "what_page": (False, 64), "access_time": (False, 64)},
}
COLUMNS = {
    "profiles": ["id", "name", "nationality", "country_code", "hobby"],
    "friendships": ["rel_id", "person_a", "person_b", "since", "description"],
    "access_log": ["access_id", "by_who", "what_page", "access_type", "access_time"],
}


def split_line(line):
    """Character-by-character CSV split: quoted fields must end at a comma."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
                if i == n:
                    return fields
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def is_int(s, bits):
    body = s[1:] if s.startswith("-") else s
    if not body or not body.isascii() or not body.isdigit():
        return False
    return -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1)


def expected_parse(rows, table):
    out = []
    for r in rows:
        if r["file_name"].split("-", 1)[0] != table:
            continue
        line = r["line"]
        if line.startswith("﻿"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = split_line(line)
        reason = None
        if len(fields) != 5:
            reason = "field_count"
        else:
            values = dict(zip(COLUMNS[table], fields))
            if any(req and values[c] == "" for c, (req, _) in INT_FIELDS[table].items()):
                reason = "missing_value"
            elif any(values[c] != "" and not is_int(values[c], b) for c, (_, b) in INT_FIELDS[table].items()):
                reason = "bad_number"
        if reason is None:
            typed = []
            for c, v in zip(COLUMNS[table], fields):
                if v == "":
                    typed.append(None)
                elif c in INT_FIELDS[table]:
                    typed.append(int(v))
                else:
                    typed.append(v)
            out.append(tuple(typed) + (r["file_name"], r["line_no"], None))
        else:
            out.append((None,) * 5 + (r["file_name"], r["line_no"], reason))
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("table", ["profiles", "friendships", "access_log"])
def test_upload_parse_matches_python(spark, folder_name, table):
    lines = load_table(spark, os.path.join(data_root(), folder_name), "upload_lines")
    got = parse_upload_lines(lines, table).drop("line_id")
    want = expected_parse(lines.collect(), table)
    assert as_bag(tuple(r) for r in got.collect()) == as_bag(want)


def test_upload_parse_edge_lines(spark):
    # Made-up upload lines exercising each rule.
    rows = [
        (1, "profiles-1.csv", 1, '﻿7,"Lee, Ann",American ,3,"say ""hi"""\r'),
        (2, "profiles-1.csv", 2, ""),
        (3, "profiles-1.csv", 3, "\r"),
        (4, "profiles-1.csv", 4, "8,Bo,,99999999999,Golf"),
        (5, "profiles-1.csv", 5, ",Bo,x,1,Golf"),
        (6, "profiles-1.csv", 6, "9,Bo,x,1"),
        (7, "profiles-1.csv", 7, "10, Bo ,x,,Golf "),
        (8, "profiles-1.csv", 8, '11,"ab"c,x,2,y'),
        (9, "profiles-1.csv", 9, "12,a,b,+3,c"),
    ]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    got = {r["line_id"]: r for r in parse_upload_lines(df, "profiles").collect()}
    assert set(got) == {1, 4, 5, 6, 7, 8, 9}
    assert (got[1]["id"], got[1]["name"], got[1]["nationality"], got[1]["hobby"]) == (7, "Lee, Ann", "American ", 'say "hi"')
    assert got[4]["reason"] == "bad_number"
    assert got[5]["reason"] == "missing_value"
    assert got[6]["reason"] == "field_count"
    assert got[7]["reason"] is None and got[7]["name"] == " Bo " and got[7]["country_code"] is None
    assert got[7]["hobby"] == "Golf "
    assert got[8]["reason"] is None and got[8]["name"] == '"ab"c'
    assert got[9]["reason"] == "bad_number"


def test_unlisted_values_name_the_likely_entry(spark):
    profiles = spark.createDataFrame([("Dane ",), ("dane",), ("dane",), ("Dane",), ("Martian",), (None,)], "nationality string")
    listed = spark.createDataFrame([("Dane",), ("DANE",), ("Dane",), ("Swede",)], "name string")
    rows = {tuple(r)[1:] for r in unlisted_values(profiles, "nationality", listed).collect()}
    assert rows == {("Dane ", 1, "DANE"), ("dane", 2, "DANE"), ("Martian", 1, None)}


def test_profile_uploads_take_only_their_own_files(spark, tmp_path):
    lines = [(1, "profiles-1.csv", 1, "1,Ann,,,"), (2, "profiles2-1.csv", 1, "2,Bob,,,")]
    lines = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")
    got = load_upload(lines, "profiles", *(str(tmp_path / p) for p in ("table", "bad", "staging")))
    assert [r["id"] for r in got.collect()] == [1]


UPLOADS = [
    (1, "profiles-1.csv", 1, "7,Second,,,"), (0, "profiles-2.csv", 1, "7,First,,,"), (2, "profiles-1.csv", 2, "1,Taken,,,"),
    (3, "friendships-1.csv", 1, "5,7,7,,"), (4, "friendships-1.csv", 2, "6,x,7,,"), (5, "access_log-1.csv", 1, "3,7,,,"),
]


def _upload_store(spark, root):
    """A store with one made-up record in each table, and some made-up uploads."""
    store = UploadStore(spark, root)
    tables = {
        "profiles": spark.createDataFrame([(1, "Old", None, None, None)], CSV_SCHEMAS["profiles"]),
        "friendships": spark.createDataFrame([(1, 1, 2, None, None)], CSV_SCHEMAS["friendships"]),
        "access_log": spark.createDataFrame([(1, 1, 2, None, 5), (1, 1, 2, None, 5)], CSV_SCHEMAS["access_log"]),
    }
    store.start(tables)
    return store, spark.createDataFrame(UPLOADS, "line_id bigint, file_name string, line_no int, line string")


def test_uploads_join_the_tables_once(spark, tmp_path):
    store, lines = _upload_store(spark, str(tmp_path))
    assert store.refresh(lines) and not store.refresh(lines)
    assert {tuple(r) for r in store.totals().collect()} == {(1, "Old", False, 1, 1, 1), (7, "First", True, 2, 1, 0)}
    assert [(r["line_id"], r["reason"]) for r in store.quarantine().collect()] == [(4, "bad_number")]
    assert store.table("access_log").count() == 3


def test_a_refresh_that_stops_between_tables_changes_none(spark, tmp_path, monkeypatch):
    store, lines = _upload_store(spark, str(tmp_path))
    path = VersionedTable.path

    def fail_at_second_table(self, version, part):
        if version > 1 and part == "friendships":
            raise OSError("disk gone")
        return path(self, version, part)

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "path", fail_at_second_table)
        with pytest.raises(OSError):
            store.refresh(lines)
    assert [store.table(t).count() for t in ("profiles", "friendships", "access_log")] == [1, 1, 2]
    assert store.refresh(lines)
    assert [store.table(t).count() for t in ("profiles", "friendships", "access_log")] == [2, 2, 3]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_upload_refresh_matches_sql(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(upload_refresh(spark, folder), duckdb_rows(folder, UPLOAD_REFRESH_SQL))
