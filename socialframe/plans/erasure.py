"""Erasing members who asked for deletion from the tables and the raw uploads.

Every record that names one of them goes, whoever else it names. The remaining
rows are written to a new folder as they are, so none of its files holds an
erased row; each table takes one pass without a shuffle. The folder can take the
place of the first one, which its owner then deletes.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.session import scratch_dir
from socialframe.sources.uploads import clean_line, target_table
from socialframe.tables import load_tables

# Each table's key and the columns that name members.
MEMBER_COLUMNS = {
    "profiles": ("id", ["id"]),
    "friendships": ("rel_id", ["person_a", "person_b"]),
    "access_log": ("access_id", ["by_who", "what_page"]),
}
# Places of the same columns among the fields of an uploaded line.
MEMBER_FIELDS = {"profiles": [0], "friendships": [1, 2], "access_log": [1, 2]}
TABLES = (*MEMBER_COLUMNS, "upload_lines")

# A field after its comma; a comma between double quotes belongs to the field,
# and quotes that are never closed reach to the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def _member_id(field: Column) -> Column:
    """The id that a field holds as digits, null if it holds anything else."""
    bare = F.regexp_replace(field, r'(?s)^ *"(.*)" *\z', "$1")
    return F.when(bare.rlike(r"^ *-?[0-9]+ *\z"), F.trim(bare).try_cast("bigint"))


def line_members() -> Column:
    """Ids of the members that an uploaded line names, valid or not."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), clean_line(F.col("line"))), F.lit(_FIELD), 1)
    table = target_table(F.col("file_name"))
    named = F.lit(None).cast("array<bigint>")
    for name, places in MEMBER_FIELDS.items():
        named = F.when(table == name, F.array(*[_member_id(F.get(fields, F.lit(i))) for i in places])).otherwise(named)
    return named


def _names(table: str, ids: Collection[int]) -> Column:
    """Whether a row names one of the members; never null."""
    if table == "upload_lines":
        named = F.exists(line_members(), lambda member: F.coalesce(member.isin(*ids), F.lit(False)))
        return F.coalesce(named, F.lit(False))
    found = F.lit(False)
    for column in MEMBER_COLUMNS[table][1]:
        found = found | F.coalesce(F.col(column).isin(*ids), F.lit(False))
    return found


def erase_members(tables: dict[str, DataFrame], ids: Collection[int], target: str) -> DataFrame:
    """Write ``tables`` without the members ``ids`` under ``target``.

    Returns ``table_name, row_id, n_rows``: the key of every erased record and how
    many rows it had. ``ids`` are the requests of one run and become part of the
    filters. Erasing from the written tables again finds nothing.
    """
    erased = []
    for name, df in tables.items():
        names = _names(name, ids)
        df.where(~names).write.parquet(f"{target}/{name}.parquet")
        key = "line_id" if name == "upload_lines" else MEMBER_COLUMNS[name][0]
        erased.append(df.where(names).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id")))
    found = erased[0]
    for more in erased[1:]:
        found = found.unionByName(more)
    return found.groupBy("table_name", "row_id").agg(F.count(F.lit(1)).alias("n_rows"))


def erase_members_job(spark: SparkSession, folder: str, ids: Collection[int] = (17, 42)) -> DataFrame:
    """Records erased from a folder's tables and uploads for two members."""
    return erase_members(load_tables(spark, folder, TABLES), ids, scratch_dir(spark, "without-members"))


# --------------------------------------------- the same result in SQL (DuckDB)

ERASED_RECORDS_SQL = r"""
WITH lines AS (SELECT line_id, split_part(file_name, '-', 1) AS t,
    regexp_extract_all(',' || regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',(([^",]|"[^"]*("|$))*)', 1) AS f FROM upload_lines),
members AS (SELECT line_id, unnest(CASE t WHEN 'profiles' THEN f[1:1] WHEN 'friendships' THEN f[2:3] WHEN 'access_log' THEN f[2:3] END) AS field FROM lines),
named AS (SELECT DISTINCT 'upload_lines' AS table_name, line_id AS row_id FROM members
  WHERE regexp_full_match(regexp_replace(field, '^ *"(.*)" *$', '\1'), ' *0*(17|42) *'))
SELECT 'profiles' AS table_name, id AS row_id, count(*) AS n_rows FROM profiles WHERE id IN (17, 42) GROUP BY id
UNION ALL SELECT 'friendships', rel_id, count(*) FROM friendships WHERE person_a IN (17, 42) OR person_b IN (17, 42) GROUP BY rel_id
UNION ALL SELECT 'access_log', access_id, count(*) FROM access_log WHERE by_who IN (17, 42) OR what_page IN (17, 42) GROUP BY access_id
UNION ALL SELECT table_name, row_id, 1 FROM named
"""
