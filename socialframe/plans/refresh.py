"""Taking uploaded lines into the three tables, all or nothing.

The store is a ``VersionedTable`` whose versions hold what was added to
``profiles``, ``friendships`` and ``access_log`` together with the bad lines and
the refreshed totals. One marker makes a version visible, so a run that stops
between two tables leaves all of them as they were. The tables are the union
of all versions: a refresh writes only new rows, however large the tables are.

A record joins its table unless its key is there already; among uploads the
lowest ``line_id`` wins. So running the same lines again adds nothing, and no
version is written then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.operators.relational import attach_counts, degree
from socialframe.schemas import CSV_SCHEMAS
from socialframe.session import RunState, scratch_dir
from socialframe.sources.uploads import parse_upload_lines
from socialframe.sources.versioned import VersionedTable
from socialframe.tables import BASE_TABLES, load_tables

# First field of each table, which names a record.
KEYS = {"profiles": "id", "friendships": "rel_id", "access_log": "access_id"}
STORED = {
    name: T.StructType([*schema.fields, T.StructField("uploaded", T.BooleanType())]) for name, schema in CSV_SCHEMAS.items()
}
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("n_friends", T.LongType()),
        T.StructField("n_accesses", T.LongType()),
        T.StructField("n_pages", T.LongType()),
    ]
)


def member_totals(profiles: DataFrame, friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Friendship ends, accesses and pages of every profile, 0 where there are none.

    Accesses are counted per visitor and page before they are added up, which
    spreads the busiest visitor over many tasks.
    """
    per_page = access_log.groupBy(F.col("by_who").alias("id"), "what_page").agg(F.countDistinct("access_id").alias("n"))
    accesses = per_page.groupBy("id").agg(F.sum("n").alias("n_accesses"), F.count("what_page").alias("n_pages"))
    named = profiles.select("id", "name", F.col("uploaded").alias("is_new"))
    return attach_counts(named, degree(friendships), accesses, on="id").select(TOTALS_SCHEMA.fieldNames())


class UploadStore:
    """The three tables under ``root`` with everything uploaded so far."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTable(spark, root)

    def start(self, tables: dict[str, DataFrame]) -> None:
        """Take over existing tables, once; an existing store is left alone."""
        if self.versions.latest() is None:
            parts = {n: tables[n].select(*CSV_SCHEMAS[n].fieldNames()).withColumn("uploaded", F.lit(False)) for n in BASE_TABLES}
            self.versions.commit(parts, "start", keep_history=False)

    def table(self, name: str) -> DataFrame:
        return self.versions.read_all(name, STORED[name])

    def quarantine(self) -> DataFrame:
        """Every uploaded line that failed, once, with file, number and reason."""
        return self.versions.read_all("quarantine", QUARANTINE_SCHEMA)

    def totals(self) -> DataFrame:
        """Totals of every profile as of the newest refresh."""
        done = [v for v in self.versions.committed() if self.versions.has_part(v, "totals")]
        return self.versions.read("totals", TOTALS_SCHEMA, version=done[-1] if done else None)

    def _unknown(self, rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
        """``rows`` whose key the store lacks.

        The large stored table is cut to the keys of the upload first, a join
        in which the planner can broadcast the upload if it is small.
        """
        known = stored.select(key).join(rows.select(key), key, "left_semi").distinct()
        return rows.join(known, key, "left_anti")

    def refresh(self, upload_lines: DataFrame) -> bool:
        """Add the valid lines, keep the bad ones apart and refresh the totals.

        Returns False if there was nothing new and totals exist already.
        """
        state = RunState(self.spark, "upload")
        added, bad = {}, []
        for name, key in KEYS.items():
            columns = CSV_SCHEMAS[name].fieldNames()
            parsed = state.keep(parse_upload_lines(upload_lines, name))
            first = parsed.where("reason IS NULL").groupBy(key).agg(F.min_by(F.struct(*columns), "line_id").alias("row"))
            fresh = self._unknown(first.select("row.*"), self.table(name), key)
            added[name] = state.keep(fresh.withColumn("uploaded", F.lit(True)))
            bad.append(parsed.where("reason IS NOT NULL").select(QUARANTINE_SCHEMA.fieldNames()))
        failed = bad[0].unionByName(bad[1]).unionByName(bad[2])
        failed = state.keep(self._unknown(failed, self.quarantine(), "line_id"))
        versions = self.versions.committed()
        changed = any(df.limit(1).count() for df in (*added.values(), failed))
        changed = changed or not any(self.versions.has_part(v, "totals") for v in versions)
        if changed:
            merged = {name: self.table(name).unionByName(rows) for name, rows in added.items()}
            parts = added | {"quarantine": failed, "totals": member_totals(**merged)}
            self.versions.commit(parts, f"upload:{len(versions)}", keep_history=False)
        state.release_all_but(0)
        return changed


def upload_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All uploaded lines taken into the tables, run twice to show that reruns add nothing."""
    store = UploadStore(spark, scratch_dir(spark, "upload-store"))
    tables = load_tables(spark, folder, (*BASE_TABLES, "upload_lines"))
    store.start(tables)
    for _ in range(2):
        store.refresh(tables["upload_lines"])
    return store.totals()


# ---------------------------------------------- the same result in SQL (DuckDB)
#
# Lines are split into one quoted or plain field after another.

UPLOAD_REFRESH_SQL = r"""
WITH lines AS (
  SELECT line_id, split_part(file_name, '-', 1) AS target,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text FROM upload_lines),
cut AS (SELECT line_id, target, regexp_extract_all(',' || text, ',("([^"]|"")*"|[^,]*)', 1) AS raw FROM lines WHERE text != ''),
f AS (SELECT line_id, target, list_transform(raw, lambda x: nullif(CASE WHEN x LIKE '"%"' AND length(x) > 1
        THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v FROM cut WHERE len(raw) = 5),
n AS (SELECT *, list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END) AS i FROM f),
np AS (SELECT i[1] AS id, v[2] AS name, line_id FROM n WHERE target = 'profiles' AND i[1] IS NOT NULL
         AND (v[4] IS NULL OR try_cast(i[4] AS INTEGER) IS NOT NULL) AND i[1] NOT IN (SELECT id FROM profiles)
       QUALIFY row_number() OVER (PARTITION BY i[1] ORDER BY line_id) = 1),
nf AS (SELECT i[1] AS rel_id, i[2] AS person_a, i[3] AS person_b FROM n WHERE target = 'friendships'
         AND i[1] IS NOT NULL AND i[2] IS NOT NULL AND i[3] IS NOT NULL AND i[1] NOT IN (SELECT rel_id FROM friendships)
       QUALIFY row_number() OVER (PARTITION BY i[1] ORDER BY line_id) = 1),
na AS (SELECT i[1] AS access_id, i[2] AS by_who, i[3] AS what_page FROM n WHERE target = 'access_log'
         AND i[1] IS NOT NULL AND i[2] IS NOT NULL AND (v[3] IS NULL OR i[3] IS NOT NULL) AND (v[5] IS NULL OR i[5] IS NOT NULL)
         AND i[1] NOT IN (SELECT access_id FROM access_log)
       QUALIFY row_number() OVER (PARTITION BY i[1] ORDER BY line_id) = 1),
p AS (SELECT id, name, false AS is_new FROM profiles UNION ALL SELECT id, name, true FROM np),
d AS (SELECT id, count(*) AS n FROM (
        SELECT person_a AS id FROM friendships UNION ALL SELECT person_b FROM friendships
        UNION ALL SELECT person_a FROM nf UNION ALL SELECT person_b FROM nf) GROUP BY id),
a AS (SELECT by_who AS id, count(DISTINCT access_id) AS n_accesses, count(DISTINCT what_page) AS n_pages FROM (
        SELECT access_id, by_who, what_page FROM access_log UNION ALL SELECT * FROM na) GROUP BY 1)
SELECT id, name, is_new, coalesce(d.n, 0) AS n_friends, coalesce(n_accesses, 0) AS n_accesses, coalesce(n_pages, 0) AS n_pages
FROM p LEFT JOIN d USING (id) LEFT JOIN a USING (id)
"""
