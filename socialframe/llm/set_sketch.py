"""Near-duplicate documents by SetSketch registers and exact verification.

A document is the set of its word shingles. Its sketch has ``REGISTERS``
numbers: each is the smallest of exponentially distributed hashes of the
shingles, on a logarithmic scale of base ``BASE`` and cut off at 16 bits (Ertl,
"SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021). Sketches of
parts merge by the larger register, and two sketches agree in a register about
as often as their sets overlap.

1. Registers are banded in threes. Sets that agree in a band meet under its
   key. Sets of similarity 0.8 share none of the 24 bands once in 10^7.
2. Each is compared with the smallest set under the key, the centre. From the
   registers and both sizes a joint likelihood of the similarity is computed;
   pairs for which 0.8 is out of the question go. The rest are counted exactly
   on their full sets, and linked sets form groups.
3. Two sets may be linked though neither is linked to a centre. So keys that
   still hold several groups are searched in full. The distance 1 - similarity
   is a metric: a set can be linked to one at distance ``d`` of the centre only
   if its own distance is at most ``1 - 0.8`` away from ``d``. In a large group
   of near copies next to none remain for this. What remains is compared block
   by block, so no task holds more than two blocks of shingles.

Equal sets are one node throughout, so exact copies cost nothing, and no step
sends on all pairs of a group.

Defined results: null and empty texts, or texts without words, have no shingles
and are linked with nothing. Texts with fewer words than a shingle have one.
The smallest id stands for a group; documents without an id only where a group
has no other. Rows with equal id and text get equal results. An empty table
gives an empty one. Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.llm.components import connected_components
from socialframe.llm.rows import map_text
from socialframe.session import RunState, materialize

BAND, BANDS = 3, 24
REGISTERS = BAND * BANDS
BASE, RATE, HIGHEST = 1.001, 20.0, (1 << 16) - 1
# Percent of the union that linked sets have in common.
LINKED = 80
# Log-likelihood by which another similarity must beat LINKED to rule it out.
MARGIN = 12.5
# Least distance taken for pairs that were ruled out by their registers.
RULED_OUT = 0.35
# Shingles in a block when a key is searched in full.
BLOCK = 1 << 21

_DRAWS = np.random.default_rng(13)
_MULTIPLIERS = _DRAWS.integers(1 << 62, 1 << 63, REGISTERS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _DRAWS.integers(1 << 62, 1 << 63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("node", T.LongType()), T.StructField("registers", T.BinaryType())]
)


def shingles(text: bytes | None, size: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles, letters A-Z in lower case."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - size + 1
    found = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        found += one[i : i + count] * _PLACES[i]
    found ^= found >> np.uint64(31)
    return np.unique(found * _PLACES[-1])


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch of a set that is not empty."""
    least = np.full(REGISTERS, (1 << 64) - 1, dtype=np.uint64)
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[start : start + 4096, None] * _MULTIPLIERS).min(axis=0))
    share = (least.astype(np.float64) + 0.5) / 2.0**64
    exponential = -np.log1p(-np.minimum(share, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, HIGHEST).astype("<u2")


def sketch(text: bytes | None, size: int = 4) -> dict:
    """Size of a text's set, a hash that names the set, and its registers."""
    found = shingles(text, size)
    if not len(found):
        return {"n": 0, "node": 0, "registers": b""}
    name = xxhash.xxh3_64_intdigest(found.tobytes())
    return {"n": len(found), "node": name - (1 << 63), "registers": registers(found).tobytes()}


_GRID = np.linspace(0.0, 1.0, 41)


def likelihoods(more: np.ndarray, fewer: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Log-likelihood of each similarity of the grid, one row for each pair.

    ``more`` and ``fewer`` count the registers in which the first sketch is
    above or below the second. Similarities that the sizes forbid get -inf.
    """
    a = (n_a / (n_a + n_b))[:, None]
    b = 1 - a

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    above, below = chance(a - b * _GRID), chance(b - a * _GRID)
    same = np.clip(1 - above - below, 1e-9, 1)
    equal = REGISTERS - more - fewer
    found = more[:, None] * np.log(above) + fewer[:, None] * np.log(below) + equal[:, None] * np.log(same)
    return np.where(_GRID <= np.minimum(a / b, b / a) + 1e-9, found, -np.inf)


def similarity(more: np.ndarray, fewer: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest similarity of each pair, and whether it may be linked."""
    found = likelihoods(more, fewer, n_a, n_b)
    linked = found[:, _GRID >= LINKED / 100 - 1e-9].max(axis=1)
    return _GRID[found.argmax(axis=1)], linked >= found.max(axis=1) - MARGIN


def _may_link(a: pa.Array, n_a: pa.Array, b: pa.Array, n_b: pa.Array) -> pa.Array:
    one, two = (np.array([np.frombuffer(x.as_py(), "<u2") for x in r]).reshape(-1, REGISTERS) for r in (a, b))
    sizes = (n.to_numpy(zero_copy_only=False) for n in (n_a, n_b))
    return pa.array(similarity((one > two).sum(axis=1), (one < two).sum(axis=1), *sizes)[1])


def _linked(common: Column, n_a: Column, n_b: Column) -> Column:
    return 100 * common >= LINKED * (n_a + n_b - common)


# -------------------------------------------------------------- full search


def search_block(rows: pa.Table) -> pa.Table:
    """Links ``a, b`` that join groups among the sets of one block.

    ``rows`` has ``node, root, n, registers, shingles``. The likeliest pairs are
    counted first, and pairs within a group are passed over.
    """
    nodes, roots, sizes = (rows[c].to_numpy() for c in ("node", "root", "n"))
    marks = np.array([np.frombuffer(r.as_py(), "<u2") for r in rows["registers"]]).reshape(-1, REGISTERS)
    groups = np.unique(roots, return_inverse=True)[1]
    pairs = []
    for i in range(len(nodes) - 1):
        other = np.arange(i + 1, len(nodes))
        other = other[(groups[other] != groups[i]) & (100 * np.minimum(sizes[other], sizes[i]) >= LINKED * np.maximum(sizes[other], sizes[i]))]
        if len(other):
            more, fewer = (marks[i] > marks[other]).sum(axis=1), (marks[i] < marks[other]).sum(axis=1)
            near, possible = similarity(more, fewer, np.full(len(other), sizes[i]), sizes[other])
            pairs.append(np.stack([near[possible], np.full(possible.sum(), i), other[possible]]))
    found = []
    if pairs:
        near, first, second = np.concatenate(pairs, axis=1)
        for at in np.argsort(-near, kind="stable"):
            i, j = int(first[at]), int(second[at])
            if groups[i] == groups[j]:
                continue
            one, two = (rows["shingles"][k].values.to_numpy(zero_copy_only=False) for k in (i, j))
            common = len(np.intersect1d(one, two, assume_unique=True))
            if 100 * common >= LINKED * (len(one) + len(two) - common):
                found.append((nodes[i], nodes[j]))
                groups[groups == groups[j]] = groups[i]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _open_keys(members: DataFrame, measured: DataFrame, roots: DataFrame, state: RunState) -> DataFrame:
    """``key, node, root`` of sets that may have links across the groups under a key."""
    of_centre = roots.select(F.col("node").alias("centre"), F.col("root").alias("centre_root"))
    distance = F.when(F.col("node") == F.col("centre"), 0.0).otherwise(F.coalesce("distance", F.lit(RULED_OUT)))
    rows = (
        members.join(roots, "node", "left").join(of_centre, "centre", "left").join(measured, ["node", "centre"], "left")
        .select("key", "node", F.coalesce("root", "node").alias("root"), F.coalesce("centre_root", "centre").alias("centre_root"), distance.alias("distance"))
    )
    # Both are stored, so adaptive execution can split a key with very many sets.
    rows = state.keep(rows)
    outside = F.col("root") != F.col("centre_root")
    nearest = rows.where(outside).groupBy("key").agg((F.min("distance") - (1 - LINKED / 100) - 1e-9).alias("nearest"))
    return rows.join(state.keep(nearest), "key").where(outside | (F.col("distance") >= F.col("nearest"))).select("key", "node", "root")


def _blocks(rows: DataFrame, nodes: DataFrame, state: RunState) -> DataFrame:
    """``rows`` under the keys of blocks, so that any two of a key meet in one."""
    rows = state.keep(rows.join(nodes.select("node", "n"), "node"))
    # Keys with the same sets need only one search.
    held = rows.groupBy("key").agg(
        F.count("*").alias("sets"), F.sum("n").alias("held"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("name"),
        (F.min("root") != F.max("root")).alias("open"),
    )
    held = held.where("open").groupBy("sets", "held", "name").agg(F.min("key").alias("key"))
    parts = F.ceil(F.col("held") / BLOCK).cast("int")
    dealt = rows.join(state.keep(held.select("key", parts.alias("parts"))), "key")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "node", "root", "n", F.struct("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).alias("block")
    )


# --------------------------------------------------------------- duplicates


def link_sets(docs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``node, root`` of all linked sets; ``rows`` holds the sketches of ``docs``."""
    state = RunState(docs.sparkSession, "set-links")
    nodes = state.keep(rows.where("n > 0").dropDuplicates(["node"]).select("node", "n", "registers", "doc", "digest"))
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND))),
    )
    keys = nodes.select("node", F.explode(bands).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last").drop("last")
    members = state.keep(keys.join(state.keep(shared), "key"))

    pairs = state.keep(members.where("node != centre").select("node", "centre").distinct())
    may_link = F.arrow_udf(_may_link, T.BooleanType())
    marks = nodes.select("node", "n", "registers")
    pairs = state.keep(
        pairs.join(marks, "node").join(marks.toDF("centre", "centre_n", "centre_registers"), "centre")
        .where(may_link("registers", "n", "centre_registers", "centre_n")).select("node", "centre", "n", "centre_n")
    )

    def full_sets(wanted: DataFrame) -> DataFrame:
        """``node, shingles`` of the wanted nodes, each from one document's text."""
        found = F.arrow_udf(lambda texts: pa.array([shingles(t.as_py(), size).view(np.int64) for t in texts], pa.list_(pa.int64())), "array<bigint>")
        wanted = nodes.join(wanted, "node", "left_semi").select("node", "doc", "digest")
        texts = docs.join(wanted, ["doc", "digest"]).dropDuplicates(["node"])
        return state.keep(texts.select("node", found("text").alias("shingles")))

    sets = full_sets(pairs.select(F.explode(F.array("node", "centre")).alias("node")).distinct())
    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    measured = state.keep(
        pairs.join(sets, "node").join(sets.toDF("centre", "centre_shingles"), "centre").withColumn("common", common)
        .select("node", "centre", _linked(F.col("common"), F.col("n"), F.col("centre_n")).alias("linked"),
                (1 - F.col("common") / (F.col("n") + F.col("centre_n") - F.col("common"))).alias("distance"))
    )
    roots = state.keep(connected_components(measured.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))))

    rest = state.keep(_blocks(_open_keys(members, measured.drop("linked"), roots, state), nodes, state))
    sets = full_sets(rest.select("node").distinct())
    searched = rest.join(nodes.select("node", "registers"), "node").join(sets, "node").groupBy("block").applyInArrow(search_block, "a bigint, b bigint")
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(searched)
    found, _ = materialize(connected_components(links), "set-groups")
    state.release_all_but(0)
    return found


def near_duplicate_sets(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id, digest, n_shingles, component_id, kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``size``-word shingles have at least
    0.8 of their union in common. ``component_id`` is the smallest doc_id that can
    be reached over links, ``kept`` marks the document that has it. ``digest``
    (of the text) and doc_id name the row.
    """
    named = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"),
    )
    found = map_text(lambda text: sketch(text, size), SKETCH, F.col("text"))
    rows, _ = materialize(named.select("doc_id", "doc", "digest", found.alias("set")).select("doc_id", "doc", "digest", "set.*"), "sketches")
    roots = link_sets(named, rows, size)
    state = RunState(docs.sparkSession, "set-names")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first")
    firsts = state.keep(rows.where("n > 0").groupBy("node").agg(first))
    groups = state.keep(firsts.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")))
    lowest = state.keep(groups.groupBy("root").agg(F.min("first").alias("lowest")))
    groups, _ = materialize(groups.join(lowest, "root").select("node", F.col("lowest.doc_id").alias("component_id")), "named-groups")
    state.release_all_but(0)
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(groups, "node", "left").select(
        "doc_id", "digest", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
