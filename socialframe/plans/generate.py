"""Seeded, distributed generators of stand-in tables.

Every random choice is a hash of (seed, purpose, row number), so a table is a
pure function of its parameters: the same rows come out whatever the
partitioning, and generation runs as one narrow stage over ``spark.range``
with no shuffle. Lookup lists (nationalities, hobbies) are numbered once, by a
sort over several tasks, and joined.

Friendships need exactly ``n_edges`` distinct unordered pairs with no shared
state between tasks. Each pair {x, y} of different members has one
representation (u, d) with y = u + d + 1 (mod n) and 0 <= d < h, h = (n-1) div
2; row numbers 0..n*h-1 are mapped onto those representations by a keyed
Feistel permutation over the mixed radix (u mod n, d mod h) (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). A permutation never
repeats an output, so no pair repeats in either order. For even n the n/2
diametrically opposite pairs are never drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.operators.relational import global_position
from socialframe.tables import load_table

# Kinds of relationship recorded in friendships.
DESCRIPTIONS = ["Friend", "College Friend", "Family", "Relative", "Online Friend", "Partner", "Other"]
# Kinds of page access.
ACCESS_TYPES = ["just viewed", "left a note", "added a friendship", "reported", "left a like"]
# Syllables invented names are made of.
NAME_SYLLABLES = ["ben", "li", "mar", "sel", "tas", "rho", "dor", "pel", "mi", "fa", "cor", "qua", "lo", "vel", "ni", "sa"]

FIRST_FRIENDSHIP_DAY = "1995-01-01"
FRIENDSHIP_DAYS = 11_688  # 1995-01-01 .. 2026-12-31
MAX_ACCESS_TIME = 1_000_000
COUNTRY_CODES = 50
FEISTEL_ROUNDS = 4


def draw(seed: int, tag: str, value: Column, modulus) -> Column:
    """A uniform integer in ``[0, modulus)`` fixed by (seed, tag, value)."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus).cast("bigint")
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.lit(tag), value), m)


def _pick(seed: int, tag: str, value: Column, options: list[str]) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (draw(seed, tag, value, len(options)) + 1).cast("int"))


def _indexed_lookup(values: DataFrame, column: str, idx: str) -> tuple[DataFrame, int]:
    """Number the rows of a lookup list 0..L-1 (repeats keep separate numbers)."""
    size = values.count()
    if size == 0:
        raise ValueError(f"lookup list for {column} is empty")
    indexed = global_position(values.select(column), [F.col(column)], idx)
    return indexed.withColumn(idx, F.col(idx) - 1), size


def _name(seed: int, i: Column) -> Column:
    parts = [_pick(seed, f"name{j}", i, NAME_SYLLABLES) for j in range(4)]
    return F.concat(F.initcap(F.concat(parts[0], parts[1])), F.lit(" "), F.initcap(F.concat(parts[2], parts[3])))


def generate_profiles(
    spark: SparkSession, n_users: int, seed: int, nationalities: DataFrame, hobbies: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n_users`` profiles with ids 1..n_users drawn from the lookup lists.

    Nationality and hobby are uniform over the list rows (a hobby listed
    twice is twice as likely); country code is uniform in 1..50.
    """
    nat, n_nat = _indexed_lookup(nationalities, "nationality", "__nat")
    hob, n_hob = _indexed_lookup(hobbies.select(F.col(hobbies.columns[0]).alias("hobby")), "hobby", "__hob")
    ids = spark.range(1, n_users + 1, numPartitions=num_partitions).select(F.col("id"))
    base = ids.select(
        "id",
        _name(seed, F.col("id")).alias("name"),
        draw(seed, "nationality", F.col("id"), n_nat).alias("__nat"),
        (draw(seed, "country", F.col("id"), COUNTRY_CODES) + 1).cast("int").alias("country_code"),
        draw(seed, "hobby", F.col("id"), n_hob).alias("__hob"),
    )
    return (
        base.join(nat, "__nat")
        .join(hob, "__hob")
        .select("id", "name", "nationality", "country_code", "hobby")
    )


def generate_friendships(
    spark: SparkSession, n_users: int, n_edges: int, seed: int, num_partitions: int | None = None
) -> DataFrame:
    """Exactly ``n_edges`` distinct friendships among members 1..n_users."""
    n = int(n_users)
    h = (n - 1) // 2
    if n_edges > n * h:
        raise ValueError(f"{n_edges} friendships requested but only {n * h} distinct pairs can be drawn")
    rows = spark.range(0, n_edges, numPartitions=num_partitions)
    u = F.pmod(F.col("id"), F.lit(n).cast("bigint"))
    d = F.floor(F.col("id") / F.lit(n)).cast("bigint") if n else F.lit(0)
    df = rows.select(F.col("id").alias("i"), u.alias("u"), d.alias("d"))
    for r in range(FEISTEL_ROUNDS):
        df = df.withColumn("d", F.pmod(F.col("d") + draw(seed, f"feistel-d{r}", F.col("u"), h), F.lit(h)))
        df = df.withColumn("u", F.pmod(F.col("u") + draw(seed, f"feistel-u{r}", F.col("d"), n), F.lit(n)))
    day = draw(seed, "since", F.col("i"), FRIENDSHIP_DAYS).cast("int")
    return df.select(
        (F.col("i") + 1).alias("rel_id"),
        (F.col("u") + 1).alias("person_a"),
        (F.pmod(F.col("u") + F.col("d") + 1, F.lit(n)) + 1).alias("person_b"),
        F.date_format(F.date_add(F.lit(FIRST_FRIENDSHIP_DAY).cast("date"), day), "yyMMdd").alias("since"),
        _pick(seed, "description", F.col("i"), DESCRIPTIONS).alias("description"),
    )


def generate_access_log(
    spark: SparkSession, n_users: int, n_accesses: int, seed: int, num_partitions: int | None = None
) -> DataFrame:
    """``n_accesses`` uniform accesses; never page 0 and never a self-visit."""
    n = int(n_users)
    if n < 2:
        raise ValueError("an access log needs at least two members")
    rows = spark.range(1, n_accesses + 1, numPartitions=num_partitions)
    i = F.col("id")
    by_who = draw(seed, "by_who", i, n) + 1
    # A shift of 1..n-1 from the visitor never lands on the visitor.
    page = F.pmod(by_who + draw(seed, "page", i, n - 1), F.lit(n)) + 1
    return rows.select(
        i.alias("access_id"),
        by_who.alias("by_who"),
        page.alias("what_page"),
        _pick(seed, "type", i, ACCESS_TYPES).alias("access_type"),
        (draw(seed, "time", i, MAX_ACCESS_TIME) + 1).alias("access_time"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )


# ------------------------------------------------- entry points over a folder
#
# Sizes default to the row counts of the folder's tables.


def generate_profiles_job(spark, folder, n_users=None, seed=42):
    """Stand-in profiles as large as the folder's profiles table."""
    n = n_users if n_users is not None else load_table(spark, folder, "profiles").count()
    return generate_profiles(
        spark, n, seed, load_table(spark, folder, "nationality_list"), load_table(spark, folder, "hobby_list")
    )


def generate_friendships_job(spark, folder, n_users=None, n_edges=None, seed=42):
    """Stand-in friendships as large as the folder's friendships table."""
    n = n_users if n_users is not None else load_table(spark, folder, "profiles").count()
    m = n_edges if n_edges is not None else load_table(spark, folder, "friendships").count()
    return generate_friendships(spark, n, m, seed)


def generate_access_log_job(spark, folder, n_users=None, n_accesses=None, seed=42):
    """Stand-in access log as large as the folder's access log."""
    n = n_users if n_users is not None else load_table(spark, folder, "profiles").count()
    m = n_accesses if n_accesses is not None else load_table(spark, folder, "access_log").count()
    return generate_access_log(spark, n, m, seed)
