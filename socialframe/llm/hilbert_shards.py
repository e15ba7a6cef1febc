"""Ordering documents along a Hilbert curve and cutting the order into shards.

Each metadata column is quantised to a few levels of about equal counts. The
levels are coordinates of a cell, and the cells are visited along a Hilbert
curve, on which neighbours are close in every column. Shards are runs of this
order, so each covers a small range of every column at once, and a filter on
any of them can skip most files by their minimum and maximum.

Only DataFrame functions run on the data. A row without a value has the lowest
level. Rows that agree in all columns are ordered by a hash of the whole row,
so a source with a third of all rows is still spread over several sort tasks.
An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialframe.operators.relational import global_position
from socialframe.session import materialize

BITS = 4


def curve_order(dimensions: int, bits: int) -> list[int]:
    """Place on the curve of each cell, cells numbered with the first coordinate highest.

    Skilling, "Programming the Hilbert curve", 2004: undo the rotations of the
    sub-cubes from the top bit down, then read the Gray code of the result.
    """
    places = []
    for cell in range(1 << (dimensions * bits)):
        x = [cell >> (bits * (dimensions - 1 - i)) & ((1 << bits) - 1) for i in range(dimensions)]
        for level in range(bits - 1, 0, -1):
            below = (1 << level) - 1
            for i in range(dimensions):
                if x[i] >> level & 1:
                    x[0] ^= below
                else:
                    swap = (x[0] ^ x[i]) & below
                    x[0] ^= swap
                    x[i] ^= swap
        for i in range(1, dimensions):
            x[i] ^= x[i - 1]
        turn = 0
        for level in range(bits - 1, 0, -1):
            if x[-1] >> level & 1:
                turn ^= (1 << level) - 1
        place = 0
        for level in range(bits - 1, -1, -1):
            for value in x:
                place = place << 1 | ((value ^ turn) >> level & 1)
        places.append(place)
    return places


def _text_level(docs: DataFrame, column: str, levels: int) -> Column:
    """Level of a text column by the share of rows up to its whole value, in text order.

    The distinct values are sorted and summed up in ranges, one a task; the
    range sums and the first value of each level are all that is brought together.
    """
    value = F.col(f"`{column}`").alias("value")
    counts = docs.select(value).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("rows"))
    counts, _ = materialize(counts.orderBy("value").withColumn("range", F.spark_partition_id()), "values")
    sizes = counts.groupBy("range").agg(F.sum("rows").alias("size"))
    ends = sizes.select("range", "size", F.sum("size").over(Window.orderBy("range")).alias("end"))
    whole = sizes.agg(F.sum("size").alias("whole"))
    within = F.sum("rows").over(Window.partitionBy("range").orderBy("value"))
    up_to = counts.join(F.broadcast(ends.crossJoin(whole)), "range").withColumn("up_to", F.col("end") - F.col("size") + within)
    level = F.least(F.expr(f"up_to * {levels} div whole"), F.lit(levels - 1)).cast("int")
    firsts = up_to.groupBy(level.alias("level")).agg(F.min("value").alias("first")).orderBy("level").collect()
    found = F.lit(0)
    for first in firsts:
        found = F.when(F.col(f"`{column}`") >= F.lit(first["first"]), first["level"]).otherwise(found)
    return found


def curve_index(docs: DataFrame, columns: list[str]) -> Column:
    """Place of each row's cell on the curve through ``columns``."""
    kinds, levels = dict(docs.dtypes), 1 << BITS
    numbers = {c: F.col(c).cast("double") for c in columns if kinds[c] != "string"}
    shares = [i / levels for i in range(1, levels)]
    # One row with fifteen cuts of each column of numbers.
    cuts = docs.agg(F.lit(0), *[F.percentile_approx(n, shares, 10_000).alias(c) for c, n in numbers.items()]).first()
    cell = F.lit(0)
    for column in columns:
        if column in numbers:
            level = sum([(numbers[column] >= c).cast("int") for c in cuts[column] or []], F.lit(0))
        else:
            level = _text_level(docs, column, levels)
        cell = cell * levels + F.coalesce(level, F.lit(0))
    order = F.split(F.lit(",".join(map(str, curve_order(len(columns), BITS)))), ",").cast("array<int>")
    return F.element_at(order, cell + 1)


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there from 0.

    Shards follow the curve and differ by one row at most. Select only the
    columns that are needed beforehand: all of them are sorted along.
    """
    rows = docs.withColumn("__curve", curve_index(docs, columns))
    tie = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith("map")])
    placed = global_position(rows.withColumn("__tie", tie), [F.col("__curve"), F.col("__tie")], "__position")
    total = placed.agg(F.count("*")).first()[0]
    place = F.col("__position") - 1
    shard = F.expr(f"int((__position - 1) * {shards} div {max(total, 1)})")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", place - first).drop("__curve", "__tie", "__position")
