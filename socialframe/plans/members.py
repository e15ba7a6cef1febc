"""Friendship and profile analytics and data-quality checks.

Friendship records are undirected and stored once; a member's degree counts
record endpoints (a repeat counts again, a self-loop twice). Profile values
compare exactly: case, spaces and accents matter, and null is a value of its
own wherever a job groups by a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions import normalise_label, yymmdd_year
from socialframe.operators.relational import degree, global_position, symmetric_edges
from socialframe.plans.reports import friend_counts
from socialframe.session import materialize
from socialframe.tables import load_table


def friendship_degrees(friendships: DataFrame) -> DataFrame:
    """Record endpoints per member appearing in any record."""
    return degree(friendships)


def mean_friend_degree(friendships: DataFrame) -> DataFrame:
    """Members, total degree, mean degree and the mean rounded down (one row)."""
    stats = degree(friendships).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.coalesce(F.sum("n_friends"), F.lit(0)).cast("bigint").alias("total_degree"),
    )
    mean = F.when(F.col("n_members") > 0, F.col("total_degree") / F.col("n_members"))
    return stats.select(
        "n_members",
        "total_degree",
        mean.alias("mean"),
        F.floor(mean).cast("bigint").alias("mean_truncated"),
    )


def friend_counts_text_order(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """The friend-count report numbered in decimal-text order of ids (10 before 9)."""
    counts = friend_counts(profiles, friendships)
    ranked = global_position(counts, [F.col("id").cast("string")], "position")
    return ranked.select("position", "id", "name", "n_friends")


def friendless_profiles(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Profiles whose id is in no friendship record (a self-loop counts as a record)."""
    members = symmetric_edges(friendships).select("id").distinct()
    return profiles.join(members, "id", "left_anti").select("id", "name")


def repeated_friendships(friendships: DataFrame) -> DataFrame:
    """Unordered pairs recorded two or more times, and every self-loop."""
    pairs = friendships.select(
        F.least("person_a", "person_b").alias("person_low"),
        F.greatest("person_a", "person_b").alias("person_high"),
        "rel_id",
    )
    return (
        pairs.groupBy("person_low", "person_high")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min("rel_id").alias("min_rel_id"))
        .where((F.col("n_records") >= 2) | (F.col("person_low") == F.col("person_high")))
    )


def friendships_by_year(friendships: DataFrame) -> DataFrame:
    """Records and distinct members per starting year of the ``yymmdd`` date.

    Each record is expanded to its two endpoints once; the record count is
    half the endpoint count, so one aggregate gives both columns and the
    null year (missing or invalid date) stays a group of its own.
    """
    ends = friendships.select(
        yymmdd_year(F.col("since")).alias("year"),
        F.explode(F.array("person_a", "person_b")).alias("member"),
    )
    return ends.groupBy("year").agg(
        (F.count(F.lit(1)) / 2).cast("bigint").alias("n_records"),
        F.countDistinct("member").alias("n_members"),
    )


def friendships_by_description(friendships: DataFrame) -> DataFrame:
    """Records per relationship kind, case and surrounding spaces ignored."""
    return friendships.groupBy(normalise_label("description").alias("description")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def shared_names(profiles: DataFrame) -> DataFrame:
    """Non-null display names held by two or more profiles."""
    return (
        profiles.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_profiles"), F.min("id").alias("min_id"))
        .where(F.col("n_profiles") >= 2)
    )


def nationality_hobby_rollup(profiles: DataFrame) -> DataFrame:
    """Profile counts per (nationality, hobby), per nationality and overall.

    ``rollup`` computes all three levels in one aggregate; ``grouping_id``
    tells a subtotal apart from a null value of the column.
    """
    level = (
        F.when(F.grouping_id() == 0, F.lit("nationality_hobby"))
        .when(F.grouping_id() == 1, F.lit("nationality"))
        .otherwise(F.lit("all"))
    )
    return profiles.rollup("nationality", "hobby").agg(
        level.alias("level"), F.count(F.lit(1)).alias("n_profiles")
    ).select("level", "nationality", "hobby", "n_profiles")


def country_code_counts(profiles: DataFrame) -> DataFrame:
    """Profiles and distinct non-null nationalities per country code."""
    return profiles.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.countDistinct("nationality").alias("n_nationalities"),
    )


def unlisted_values(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """``column_name, value, n_profiles, listed_value`` of values that a list lacks.

    ``listed`` has one column. Values are compared exactly. ``listed_value`` is the
    listed value that is equal without case and outer spaces (the first in
    code point order), null if there is none. The table is cut down to its
    distinct values first, so both joins are over a few rows.
    """
    (name,) = listed.columns
    allowed = listed.select(F.col(name).alias("value")).where("value IS NOT NULL").distinct()
    likely = allowed.groupBy(normalise_label("value").alias("key")).agg(F.min("value").alias("listed_value"))
    used = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_profiles"))
    missing = used.join(allowed, "value", "left_anti").withColumn("key", normalise_label("value"))
    return missing.join(likely, "key", "left").select(F.lit(column).alias("column_name"), "value", "n_profiles", "listed_value")


def unlisted_profile_values(profiles: DataFrame, nationalities: DataFrame, hobbies: DataFrame) -> DataFrame:
    """Nationalities and hobbies of profiles that their lookup lists don't hold."""
    return unlisted_values(profiles, "nationality", nationalities).unionByName(unlisted_values(profiles, "hobby", hobbies))


def hobby_weights(hobby_list: DataFrame) -> DataFrame:
    """Each distinct hobby name with its listing count and share of all rows.

    The total is a one-row aggregate broadcast against the per-name counts.
    """
    counts = hobby_list.groupBy("hobby_name").agg(F.count(F.lit(1)).alias("n_listed"))
    total = hobby_list.agg(F.count(F.lit(1)).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "hobby_name", "n_listed", (F.col("n_listed") / F.col("__total")).alias("weight")
    )


def dangling_references(profiles: DataFrame, friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Friendship and access references to member ids that have no profile.

    The distinct referenced ids are checked against profiles first; only the
    (usually few) missing ids are joined back to the references, which lets
    the planner broadcast them instead of shuffling every reference.
    Redelivered access copies collapse in the final distinct, which runs
    over the dangling references only.
    """

    def refs(df, source, row_id, columns):
        return df.select(
            F.lit(source).alias("source"),
            F.col(row_id).alias("row_id"),
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_id")) for c in columns])
            ),
        ).where(F.col("missing_id").isNotNull())

    references = refs(friendships, "friendships", "rel_id", ["person_a", "person_b"]).unionByName(
        refs(access_log, "access_log", "access_id", ["by_who", "what_page"])
    )
    missing = (
        references.select(F.col("missing_id").alias("id"))
        .distinct()
        .join(profiles.select("id"), "id", "left_anti")
        .withColumnRenamed("id", "missing_id")
    )
    # Stored, so adaptive execution can split the accesses of a page that is missed often.
    missing, _ = materialize(missing, "missing-ids")
    return references.join(missing, "missing_id", "left_semi").select(
        "source", "row_id", "column_name", "missing_id"
    ).distinct()


def nationality_friendship_matrix(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Friendship record ends from members of each nationality to each nationality.

    Every record counts once in each direction (a self-loop twice);
    ``member_nationality`` and ``friend_nationality`` are null when the id
    has no profile or the profile's nationality is null. Records are first
    folded to (member, friend) counts and then to (nationality, friend)
    before the friend's lookup, so the celebrity reaches that join as one
    row per nationality.
    """
    pairs = symmetric_edges(friendships).groupBy("id", "friend_id").agg(F.count(F.lit(1)).alias("n"))
    nat = profiles.select("id", "nationality")
    by_member = (
        pairs.join(nat.withColumnRenamed("nationality", "member_nationality"), "id", "left")
        .groupBy("member_nationality", "friend_id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        by_member.join(
            nat.withColumnRenamed("id", "friend_id").withColumnRenamed("nationality", "friend_nationality"),
            "friend_id",
            "left",
        )
        .groupBy("member_nationality", "friend_nationality")
        .agg(F.sum("n").cast("bigint").alias("n_records"))
    )


def hobby_visit_counts(profiles: DataFrame, access_log: DataFrame) -> DataFrame:
    """Distinct accesses and distinct visitors per hobby of the page's owner.

    ``hobby`` is null for pages without a profile (page 0 included) or with a
    null hobby. Accesses are folded to (page, visitor) first; the hot page
    then meets profiles as a single row.
    """
    from socialframe.operators.accesses import pair_visits

    pairs = pair_visits(access_log).select("what_page", "by_who", "n_visits")
    per_page = pairs.groupBy("what_page").agg(F.sum("n_visits").alias("n_accesses"))
    hobbies = profiles.select(F.col("id").alias("what_page"), "hobby")
    accesses = per_page.join(hobbies, "what_page", "left").groupBy("hobby").agg(
        F.sum("n_accesses").cast("bigint").alias("n_accesses")
    )
    visitors = (
        pairs.join(hobbies, "what_page", "left")
        .groupBy("hobby")
        .agg(F.countDistinct("by_who").alias("n_visitors"))
    )
    return accesses.join(visitors, accesses["hobby"].eqNullSafe(visitors["hobby"])).select(
        accesses["hobby"], "n_accesses", "n_visitors"
    )


# ------------------------------------------------- entry points over a folder


def _t(spark, folder, name):
    return load_table(spark, folder, name)


def symmetric_friend_edges_job(spark, folder):
    """Both directed edges of every friendship record."""
    return symmetric_edges(_t(spark, folder, "friendships"))


def friendship_degrees_job(spark, folder):
    """Record endpoints per member."""
    return friendship_degrees(_t(spark, folder, "friendships"))


def mean_friend_degree_job(spark, folder):
    """Mean degree, exact and truncated."""
    return mean_friend_degree(_t(spark, folder, "friendships"))


def friend_counts_text_order_job(spark, folder):
    """Friend counts numbered in text order of ids."""
    return friend_counts_text_order(_t(spark, folder, "profiles"), _t(spark, folder, "friendships"))


def friendless_profiles_job(spark, folder):
    """Profiles in no friendship record."""
    return friendless_profiles(_t(spark, folder, "profiles"), _t(spark, folder, "friendships"))


def repeated_friendships_job(spark, folder):
    """Repeated pairs and self-loops."""
    return repeated_friendships(_t(spark, folder, "friendships"))


def friendships_by_year_job(spark, folder):
    """Records and members per starting year."""
    return friendships_by_year(_t(spark, folder, "friendships"))


def friendships_by_description_job(spark, folder):
    """Records per relationship kind."""
    return friendships_by_description(_t(spark, folder, "friendships"))


def shared_names_job(spark, folder):
    """Names held by several profiles."""
    return shared_names(_t(spark, folder, "profiles"))


def nationality_hobby_rollup_job(spark, folder):
    """Nationality and hobby counts with subtotals."""
    return nationality_hobby_rollup(_t(spark, folder, "profiles"))


def country_code_counts_job(spark, folder):
    """Profiles and nationalities per country code."""
    return country_code_counts(_t(spark, folder, "profiles"))


def hobby_weights_job(spark, folder):
    """Draw weight of each hobby name."""
    return hobby_weights(_t(spark, folder, "hobby_list"))


def nationality_friendship_matrix_job(spark, folder):
    """Friendship ends between nationalities."""
    return nationality_friendship_matrix(_t(spark, folder, "profiles"), _t(spark, folder, "friendships"))


def hobby_visit_counts_job(spark, folder):
    """Accesses and visitors per page owner's hobby."""
    return hobby_visit_counts(_t(spark, folder, "profiles"), _t(spark, folder, "access_log"))


def dangling_references_job(spark, folder):
    """References to ids without a profile."""
    return dangling_references(
        _t(spark, folder, "profiles"), _t(spark, folder, "friendships"), _t(spark, folder, "access_log")
    )


# ---------------------------------------------- the same results in SQL (DuckDB)

_ENDPOINTS = "(SELECT person_a AS id FROM friendships UNION ALL SELECT person_b FROM friendships)"

SYMMETRIC_EDGES_SQL = """
SELECT person_a AS id, person_b AS friend_id FROM friendships
UNION ALL SELECT person_b, person_a FROM friendships
"""

FRIENDSHIP_DEGREES_SQL = f"SELECT id, count(*) AS n_friends FROM {_ENDPOINTS} GROUP BY id"

MEAN_FRIEND_DEGREE_SQL = f"""
WITH d AS (SELECT id, count(*) AS n FROM {_ENDPOINTS} GROUP BY id)
SELECT count(*) AS n_members, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_degree,
       sum(n) / count(*) AS mean, CAST(floor(sum(n) / count(*)) AS BIGINT) AS mean_truncated
FROM d
"""

FRIEND_COUNTS_TEXT_ORDER_SQL = f"""
WITH d AS (SELECT id, count(*) AS n FROM {_ENDPOINTS} GROUP BY id)
SELECT row_number() OVER (ORDER BY CAST(p.id AS VARCHAR)) AS position,
       p.id, p.name, coalesce(d.n, 0) AS n_friends
FROM profiles p LEFT JOIN d ON p.id = d.id
"""

FRIENDLESS_PROFILES_SQL = f"""
SELECT id, name FROM profiles WHERE id NOT IN (SELECT id FROM {_ENDPOINTS})
"""

REPEATED_FRIENDSHIPS_SQL = """
SELECT least(person_a, person_b) AS person_low, greatest(person_a, person_b) AS person_high,
       count(*) AS n_records, min(rel_id) AS min_rel_id
FROM friendships GROUP BY 1, 2 HAVING count(*) >= 2 OR least(person_a, person_b) = greatest(person_a, person_b)
"""

FRIENDSHIPS_BY_YEAR_SQL = """
WITH y AS (
  SELECT *, CASE WHEN regexp_full_match(since, '[0-9]{6}')
                  AND try_strptime(since, '%y%m%d') IS NOT NULL
                  AND strftime(try_strptime(since, '%y%m%d'), '%y%m%d') = since
            THEN CAST(CASE WHEN CAST(substr(since, 1, 2) AS INT) < 50
                           THEN 2000 ELSE 1900 END + CAST(substr(since, 1, 2) AS INT) AS INTEGER) END AS year
  FROM friendships)
SELECT year, count(*) AS n_records,
       (SELECT count(DISTINCT m) FROM (SELECT person_a AS m FROM y y2 WHERE y2.year IS NOT DISTINCT FROM y.year
                                       UNION ALL SELECT person_b FROM y y3 WHERE y3.year IS NOT DISTINCT FROM y.year)) AS n_members
FROM y GROUP BY year
"""

FRIENDSHIPS_BY_DESCRIPTION_SQL = """
SELECT lower(trim(description)) AS description, count(*) AS n_records FROM friendships GROUP BY 1
"""

SHARED_NAMES_SQL = """
SELECT name, count(*) AS n_profiles, min(id) AS min_id FROM profiles
WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""

NATIONALITY_HOBBY_ROLLUP_SQL = """
SELECT CASE grouping(nationality, hobby) WHEN 0 THEN 'nationality_hobby'
            WHEN 1 THEN 'nationality' ELSE 'all' END AS level,
       nationality, hobby, count(*) AS n_profiles
FROM profiles GROUP BY ROLLUP (nationality, hobby)
"""

COUNTRY_CODE_COUNTS_SQL = """
SELECT country_code, count(*) AS n_profiles, count(DISTINCT nationality) AS n_nationalities
FROM profiles GROUP BY country_code
"""

HOBBY_WEIGHTS_SQL = """
SELECT hobby_name, count(*) AS n_listed, count(*) / (SELECT count(*) FROM hobby_list) AS weight
FROM hobby_list GROUP BY hobby_name
"""

DANGLING_REFERENCES_SQL = """
WITH r AS (
  SELECT 'friendships' AS source, rel_id AS row_id, 'person_a' AS column_name, person_a AS missing_id FROM friendships
  UNION ALL SELECT 'friendships', rel_id, 'person_b', person_b FROM friendships
  UNION ALL SELECT 'access_log', access_id, 'by_who', by_who FROM access_log
  UNION ALL SELECT 'access_log', access_id, 'what_page', what_page FROM access_log)
SELECT DISTINCT * FROM r
WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM profiles)
"""

NATIONALITY_FRIENDSHIP_MATRIX_SQL = """
WITH e AS (SELECT person_a AS id, person_b AS friend_id FROM friendships
           UNION ALL SELECT person_b, person_a FROM friendships)
SELECT m.nationality AS member_nationality, f.nationality AS friend_nationality, count(*) AS n_records
FROM e LEFT JOIN profiles m ON m.id = e.id LEFT JOIN profiles f ON f.id = e.friend_id
GROUP BY 1, 2
"""

HOBBY_VISIT_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT access_id, by_who, what_page FROM access_log WHERE what_page IS NOT NULL)
SELECT p.hobby, count(*) AS n_accesses, count(DISTINCT a.by_who) AS n_visitors
FROM a LEFT JOIN profiles p ON p.id = a.what_page GROUP BY 1
"""
