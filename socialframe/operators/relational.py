"""Relational operators the reports are composed of.

Each is a thin, parameterised composition of built-in DataFrame operations so
that Catalyst sees the whole plan: filters reach the Parquet scan, partial
aggregation runs before every shuffle, and joins are chosen by size unless a
side is bounded by construction (k rows, one row), in which case it is
broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# ---------------------------------------------------------------- projections


def filter_equals(df: DataFrame, column: str, value, select: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case- and space-sensitive).

    Nulls never match. The predicate is pushed to the scan.
    """
    return df.where(F.col(column) == F.lit(value)).select(*_cols(select))


def symmetric_edges(
    edges: DataFrame, a: str = "person_a", b: str = "person_b",
    out: tuple[str, str] = ("id", "friend_id"),
) -> DataFrame:
    """Both directed edges of every undirected record, repeats kept.

    One scan: each row becomes an array of two structs that is inlined, so the
    row count is exactly twice the input's and no self-join or union rescan is
    needed.
    """
    left, right = out
    pair = F.array(
        F.struct(F.col(a).alias(left), F.col(b).alias(right)),
        F.struct(F.col(b).alias(left), F.col(a).alias(right)),
    )
    return edges.select(F.inline(pair))


def above_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is strictly above the table-wide mean.

    The mean is a one-row aggregate, so it is broadcast and compared in a
    nested-loop join with a single row; nothing is collected to the driver.
    An empty input gives a null mean and so no rows.
    """
    mean = df.agg(F.avg(column).alias("__mean"))
    return (
        df.crossJoin(F.broadcast(mean))
        .where(F.col(column) > F.col("__mean"))
        .drop("__mean")
    )


# ---------------------------------------------------------------------- joins


def semi_join(df: DataFrame, keys: DataFrame, on, broadcast: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; no column is taken from it.

    Set ``broadcast`` only when ``keys`` is bounded by construction (a top-k
    list); otherwise the planner chooses by size.
    """
    right = F.broadcast(keys) if broadcast else keys
    return df.join(right, on=on, how="left_semi")


# Most rows of a count table that is sent to every task, some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has ``most`` rows at most.

    The rows are computed once, into the checkpoint folder, and counted there.
    A larger table is returned without the hint, for a join that shuffles.
    """
    from socialframe.session import materialize

    stored, _ = materialize(df, "counts")
    return F.broadcast(stored) if stored.count() <= most else stored


def attach_counts(
    df: DataFrame, *counts: DataFrame, on, strategy: str | None = None
) -> DataFrame:
    """Left outer join of ``df`` with one or more count tables, missing counts 0.

    ``strategy`` is ``None`` (planner's choice), ``"merge"`` (shuffled
    sort-merge join) or ``"broadcast"`` (a count table is sent to every task if
    it has few enough rows, see ``broadcast_if_small``).
    """
    out = df
    fill: list[str] = []
    keys = set(_cols(on))
    for c in counts:
        if strategy == "merge":
            c = c.hint("merge")
        elif strategy == "broadcast":
            c = broadcast_if_small(c)
        elif strategy is not None:
            raise ValueError(f"unknown join strategy {strategy!r}")
        fill += [name for name in c.columns if name not in keys]
        out = out.join(c, on=on, how="left")
    return out.fillna(0, subset=fill)


# ----------------------------------------------------------------- aggregates


def count_by(df: DataFrame, key, alias: str = "n") -> DataFrame:
    """Rows per key; partial counts are combined before the shuffle."""
    return df.groupBy(*_cols(key)).agg(F.count(F.lit(1)).alias(alias))


def count_distinct_by(df: DataFrame, key, column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per key.

    Spark plans a single distinct aggregate as two exchanges: first on
    (key, column), which also spreads a hot key over many tasks, then on key
    after partial counting.
    """
    return df.groupBy(*_cols(key)).agg(F.countDistinct(column).alias(alias))


def degree(
    edges: DataFrame, a: str = "person_a", b: str = "person_b",
    id_col: str = "id", alias: str = "n_friends",
) -> DataFrame:
    """Number of record endpoints per id: repeats count again, self-loops twice."""
    return (
        edges.select(F.explode(F.array(F.col(a), F.col(b))).alias(id_col))
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias(alias))
    )


def min_above(df: DataFrame, key: str, column: str, threshold, alias: str = "min_value") -> DataFrame:
    """Minimum of ``column`` per key, kept only when strictly above ``threshold``."""
    return (
        df.groupBy(key)
        .agg(F.min(column).alias(alias))
        .where(F.col(alias) > F.lit(threshold))
    )


def global_mean(df: DataFrame, column: str, truncate: bool = True) -> DataFrame:
    """One-row mean of ``column``; ``truncate`` rounds it down to a whole number.

    Sums are 64-bit and an empty input gives a null mean.
    """
    mean = F.sum(column) / F.count(column)
    if truncate:
        mean = F.floor(mean)
    return df.agg(mean.alias("mean"))


# ------------------------------------------------------------- sorts and top-k


def top_k(df: DataFrame, by: str, k: int, tiebreak, rank_col: str | None = None) -> DataFrame:
    """The ``k`` rows with the highest ``by``; ties go to the lower ``tiebreak``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those reach the final merge, so there is no
    global sort. With ``rank_col`` the 1-based position is attached; the
    window then runs over the k surviving rows only.
    """
    order = [F.col(by).desc()] + [F.col(t).asc() for t in _cols(tiebreak)]
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def sort_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Order a report by its key; ``as_text`` compares ids as decimal text."""
    k = F.col(key).cast("string") if as_text else F.col(key)
    return df.orderBy(k)


def top_k_per_group(
    df: DataFrame, group, by: str, k: int, tiebreak, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` best rows per group, ranked 1..k (ties to the lower tiebreak).

    The window's sort keeps only k rows per group (a rank-limit filter is
    pushed below the window), so a large group is never materialised whole.
    """
    order = [F.col(by).desc()] + [F.col(t).asc() for t in _cols(tiebreak)]
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# -------------------------------------------------------------- set operations


def pair_difference(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """EXCEPT DISTINCT on key pairs: distinct ``left`` rows absent from ``right``.

    The anti-join shuffles on every key column together, so one popular id
    does not pin a partition.
    """
    return left.join(right, on=on, how="left_anti").distinct()


def global_position(df: DataFrame, order: list[Column], rank_col: str = "position") -> DataFrame:
    """Attach the 1-based position of every row under a global order.

    No single-task window: the frame is range-partitioned and sorted, written
    once to the checkpoint folder so partition ids are stable, and each
    partition's offset comes from per-partition counts (one row per
    partition, so broadcasting them is bounded). The position is the offset
    plus the row's index inside its partition.
    """
    from socialframe.session import materialize

    sorted_rows, _ = materialize(
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id()),
        "positions",
    )
    sizes = sorted_rows.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    # monotonically_increasing_id puts the row index in the low 33 bits.
    index_in_partition = F.col("__mono").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        sorted_rows.join(F.broadcast(offsets), "__pid")
        .withColumn(rank_col, (F.col("__offset") + index_in_partition + 1).cast("bigint"))
        .drop("__pid", "__mono", "__offset")
    )
