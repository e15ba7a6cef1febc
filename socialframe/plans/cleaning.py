"""Writing clean versions of the three tables, with a record of every change.

Values are brought to the lookup lists and ranges of the tables' own rules. The
result is a folder that every job can read in place of the first one, and in it
``changes``, one row per changed value. ``changes`` is written last, so a folder
that has it is complete. Cleaning clean tables changes nothing.

Only redelivered accesses need a shuffle, to become one. The record of changes
reads just the columns that can change and drops copies after unchanged rows
are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.functions import normalise_label
from socialframe.functions.dates import yymmdd_date
from socialframe.operators.accesses import distinct_accesses
from socialframe.plans.generate import ACCESS_TYPES, COUNTRY_CODES, DESCRIPTIONS, MAX_ACCESS_TIME
from socialframe.session import scratch_dir
from socialframe.tables import BASE_TABLES, load_table, load_tables

# Columns that cleaning can change, behind each table's key.
CLEANED = {
    "profiles": ("id", "name", "nationality", "country_code", "hobby"),
    "friendships": ("rel_id", "since", "description"),
    "access_log": ("access_id", "access_type", "access_time"),
}


def _one_of(column: str, labels: list[str]) -> Column:
    """The label that equals the value without case and outer spaces, else null."""
    known = F.create_map(*[F.lit(x) for label in labels for x in (label.lower(), label)])
    return F.try_element_at(known, normalise_label(column))


def _within(column: str, last: int) -> Column:
    return F.when(F.col(column).between(1, last), F.col(column))


def _spellings(listed: DataFrame, column: str) -> DataFrame:
    """``key, spellings``: the listed values that are equal without case and outer spaces, sorted."""
    (name,) = listed.columns
    values = F.sort_array(F.collect_set(F.struct(F.col(name).alias("value"))))["value"]
    return listed.where(F.col(name).isNotNull()).groupBy(normalise_label(name).alias(f"{column}_key")).agg(values.alias(f"{column}_listed"))


def _with_clean_values(tables: dict[str, DataFrame], nationalities: DataFrame, hobbies: DataFrame) -> dict[str, DataFrame]:
    """Every table with a column ``clean`` that holds the clean values as a struct."""
    profiles = tables["profiles"]
    clean = {"name": F.trim("name"), "country_code": _within("country_code", COUNTRY_CODES)}
    for column, listed in (("nationality", nationalities), ("hobby", hobbies)):
        key, names, value = f"{column}_key", F.col(f"{column}_listed"), F.col(column)
        profiles = profiles.withColumn(key, normalise_label(column)).join(_spellings(listed, column), key, "left")
        clean[column] = F.when(names.isNull() | F.array_contains(names, value), value).otherwise(F.get(names, F.lit(0)))
    rules = {
        "profiles": clean,
        "friendships": {
            "since": F.when(yymmdd_date("since").isNotNull(), F.col("since")),
            "description": _one_of("description", DESCRIPTIONS),
        },
        "access_log": {
            "access_type": _one_of("access_type", ACCESS_TYPES),
            "access_time": _within("access_time", MAX_ACCESS_TIME),
        },
    }
    return {
        name: df.withColumn("clean", F.struct(*[rules[name][c].alias(c) for c in CLEANED[name][1:]]))
        for name, df in (tables | {"profiles": profiles}).items()
    }


def _changes(df: DataFrame, table: str) -> DataFrame:
    """One row per value of ``df`` that differs from its clean one."""
    key, *columns = CLEANED[table]
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"), F.col(f"clean.{c}").cast("string").alias("new_value"))
            for c in columns
        ]
    )
    changed = df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.inline(pairs))
    return changed.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def clean_tables(tables: dict[str, DataFrame], nationalities: DataFrame, hobbies: DataFrame, target: str) -> DataFrame:
    """Write the clean tables and ``changes`` under ``target`` and return the changes.

    ``nationalities`` and ``hobbies`` have one column each, the listed values. A
    value that is not listed exactly becomes the listed one that equals it
    without case and outer spaces, the first in code point order if there are
    several. Without one it stays, but kinds of friendship and access become
    null. So do country codes, access times and dates outside their ranges.
    """
    spark = nationalities.sparkSession
    marked = _with_clean_values(tables, nationalities, hobbies)
    for name in BASE_TABLES:
        clean = marked[name].select(
            *[F.col(f"clean.{c}").alias(c) if c in CLEANED[name][1:] else F.col(c) for c in tables[name].columns]
        )
        if name == "access_log":
            clean = distinct_accesses(clean)
        clean.write.parquet(f"{target}/{name}.parquet")
    accesses = _changes(marked["access_log"], "access_log").dropDuplicates(["row_id", "column_name"])
    changes = _changes(marked["profiles"], "profiles").unionByName(_changes(marked["friendships"], "friendships")).unionByName(accesses)
    changes.write.parquet(f"{target}/changes.parquet")
    return spark.read.parquet(f"{target}/changes.parquet")


def clean_tables_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every value changed while clean versions of a folder's tables are written."""
    nationalities = load_table(spark, folder, "nationality_list").select("nationality")
    hobbies = load_table(spark, folder, "hobby_list").select("hobby_name")
    return clean_tables(load_tables(spark, folder), nationalities, hobbies, scratch_dir(spark, "clean-tables"))


# ------------------------------------------- the record of changes in SQL (DuckDB)

CHANGED_VALUES_SQL = """
WITH listed AS (SELECT DISTINCT 'nationality' AS c, nationality AS v FROM nationality_list UNION SELECT DISTINCT 'hobby', hobby_name FROM hobby_list
  UNION SELECT 'description', unnest(['Friend', 'College Friend', 'Family', 'Relative', 'Online Friend', 'Partner', 'Other'])
  UNION SELECT 'access_type', unnest(['just viewed', 'left a note', 'added a friendship', 'reported', 'left a like'])),
likely AS (SELECT c, lower(trim(v, ' ')) AS key, min(v) AS match, list(v) AS all_v FROM listed WHERE v IS NOT NULL GROUP BY 1, 2),
used AS (
  SELECT 'profiles' AS t, id AS row_id, unnest(['nationality', 'hobby']) AS c, unnest([nationality, hobby]) AS old FROM profiles
  UNION ALL SELECT 'friendships', rel_id, 'description', description FROM friendships
  UNION ALL SELECT DISTINCT 'access_log', access_id, 'access_type', access_type FROM access_log),
labels AS (SELECT t, row_id, u.c, old, CASE WHEN list_contains(all_v, old) THEN old WHEN match IS NULL AND t = 'profiles' THEN old ELSE match END AS new
  FROM used u LEFT JOIN likely l ON l.c = u.c AND l.key = lower(trim(old, ' '))),
dates AS (SELECT rel_id, since, (CASE WHEN since < '50' THEN '20' ELSE '19' END) || since AS day FROM friendships WHERE since IS NOT NULL),
every AS (SELECT * FROM labels
  UNION ALL SELECT 'profiles', id, 'name', name, trim(name, ' ') FROM profiles
  UNION ALL SELECT 'profiles', id, 'country_code', country_code::VARCHAR, CASE WHEN country_code BETWEEN 1 AND 50 THEN country_code::VARCHAR END FROM profiles
  UNION ALL SELECT DISTINCT 'access_log', access_id, 'access_time', access_time::VARCHAR,
    CASE WHEN access_time BETWEEN 1 AND 1000000 THEN access_time::VARCHAR END FROM access_log
  UNION ALL SELECT 'friendships', rel_id, 'since', since,
    CASE WHEN regexp_full_match(since, '[0-9]{6}') AND try_strptime(day, '%Y%m%d') IS NOT NULL THEN since END FROM dates)
SELECT t AS table_name, row_id, c AS column_name, old AS old_value, new AS new_value FROM every WHERE old IS DISTINCT FROM new
"""
