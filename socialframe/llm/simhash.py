"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles. Documents link when their fingerprints differ in
few bits. Candidates meet at anchors: the code words of two binary Golay
codes, one over each of the first two runs of 23 bits. Every point lies within
3 bits of a code word there (the covering radius). Two fingerprints at most
``t`` bits apart have a point halfway, within ``ceil(t / 2)`` bits of both, and
that point's anchor lies within the covering radius of it. So each fingerprint
is copied to the anchors within the covering radius plus that slack, about ten
of 16.8 million, and compared with the others there.

Only distinct fingerprints are compared, so exact copies cost nothing. Anchors
with more than ``CROWDED`` fingerprints are refined: their members are copied to
every point within ``ceil(t / 2)`` bits. All that meet at such a point lie close
together, so no group can grow large, and the same links are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.llm.components import connected_components, star_edges
from socialframe.llm.rows import map_text
from socialframe.session import RunState, materialize

HASH_SEED = 42
GOLAY_BITS, GOLAY_RADIUS = 23, 3
# Generator of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_GENERATOR = 0b110001110101
CROWDED = 200


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 without words.

    A bit is set if it is set in over half of the shingles' hashes, repeated
    shingles included. Fewer words than a shingle are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    else:
        parts = iter([b" ".join(words)])
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, HASH_SEED) for p in parts), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 1 << 16):
        some = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


# ------------------------------------------------------------------ anchors


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; 0 for code words."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=4)
def _steps(slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome the steps to near code words: patterns, excess, bounds.

    A step of up to the covering radius plus ``slack`` bits leads to a code
    word; its excess is the number of bits beyond the radius.
    """
    patterns, excess = [], []
    for weight in range(GOLAY_RADIUS + slack + 1):
        found = [sum(1 << b for b in bits) for bits in combinations(range(GOLAY_BITS), weight)]
        patterns += found
        excess += [max(0, weight - GOLAY_RADIUS)] * len(found)
    steps, over = np.array(patterns), np.array(excess)
    of = _syndromes(steps)
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange((1 << 11) + 1))
    return steps[order], over[order], bounds


def _expand(which: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries of the lists ``which``, and the row each is for."""
    sizes = bounds[which + 1] - bounds[which]
    row = np.repeat(np.arange(len(which)), sizes)
    return np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[which][row], row


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor numbers near each fingerprint, and the fingerprint's index for each."""
    slack = -(-distance // 2)
    steps, over, bounds = _steps(slack)
    mask = (1 << GOLAY_BITS) - 1
    low, high = prints & mask, prints >> GOLAY_BITS & mask
    at, row = _expand(_syndromes(low), bounds)
    first, spent = low[row] ^ steps[at], over[at]
    at, again = _expand(_syndromes(high)[row], bounds)
    fits = spent[again] + over[at] <= slack
    at, again = at[fits], again[fits]
    row = row[again]
    return first[again] << GOLAY_BITS | (high[row] ^ steps[at]), row


def points(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All points within half the distance of each fingerprint, and its index."""
    flips = [sum(1 << b for b in bits) for w in range(-(-distance // 2) + 1) for bits in combinations(range(64), w)]
    steps = np.array(flips, dtype=np.uint64).view(np.int64)
    return (prints[:, None] ^ steps).ravel(), np.repeat(np.arange(len(prints)), len(steps))


def _copies(prints: DataFrame, places, distance: int) -> DataFrame:
    """``anchor, fp`` for each fingerprint and each of its ``places``."""

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_prints = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(all_prints), 2000):
                some = all_prints[start : start + 2000]
                anchor, row = places(some, distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(some[row])], ["anchor", "fp"])

    return prints.select("fp").mapInArrow(copy, "anchor bigint, fp bigint")


def _links(copies: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between fingerprints that meet at an anchor, reduced to stars."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), dtype=np.int64)
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate([kept, new], axis=1)
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if rows.shape[1] else 0
            kept = rows[:, whole:]
            yield from linked(rows[:, :whole])
        yield from linked(kept)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        anchor, prints = rows
        at = np.arange(len(anchor))
        found = []
        for shift in range(1, len(anchor)):
            at = at[at + shift < len(anchor)]
            at = at[anchor[at] == anchor[at + shift]]
            if not len(at):
                break
            near = at[np.bitwise_count((prints[at] ^ prints[at + shift]).view(np.uint64)) <= distance]
            if len(near):
                found.append((prints[near], prints[near + shift]))
        if found:
            a, b = star_edges(*(np.concatenate(x) for x in zip(*found, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a bigint, b bigint")


# --------------------------------------------------------------- duplicates


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """``fp, root``: linked fingerprints with the smallest of their component.

    ``prints`` holds distinct fingerprints in ``fp``. Those without a link are
    left out.
    """
    state = RunState(prints.sparkSession, "anchors")
    copies = state.keep(_copies(prints, anchors, distance))
    sizes = state.keep(copies.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"))
    near = _links(copies.join(sizes, "anchor", "left_anti"), distance)
    crowded = copies.join(sizes, "anchor", "left_semi").select("fp").distinct()
    near = near.unionByName(_links(_copies(crowded, points, distance), distance))
    roots = connected_components(near).select(F.col("node").alias("fp"), "root")
    state.release_all_but(0)
    return roots


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, digest, fingerprint, component_id, keep`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id among all documents that can be
    reached over links; null ids count only where a group has no other.
    ``digest`` (of the text) and doc_id name the row; ``keep`` marks those of
    the one document that stands for its group. Null and empty texts have
    fingerprint 0 and link like any other.
    """
    kind = map_text(lambda text: fingerprint(text, shingle), T.LongType(), F.col("text"))
    rows, _ = materialize(docs.select("doc_id", F.xxhash64("text").alias("digest"), kind.alias("fp")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")
    state = RunState(docs.sparkSession, "simhash-groups")
    prints = state.keep(rows.groupBy("fp").agg(first))
    roots = state.keep(link_fingerprints(prints, distance))
    groups = prints.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = state.keep(groups.groupBy("root").agg(F.min("first").alias("lowest")))
    groups, _ = materialize(groups.join(lowest, "root").select("fp", "lowest"), "groups")
    state.release_all_but(0)
    return rows.join(groups, "fp").select(
        "doc_id", "digest", F.col("fp").alias("fingerprint"), F.col("lowest.doc_id").alias("component_id"),
        (F.col("lowest.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("lowest.digest") == F.col("digest"))).alias("keep"),
    )


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the smallest doc_id.

    Columns stay as they are; of rows with equal id and text one stays.
    """
    keys = ["id", "unnamed", "digest"]

    def named(text_digest) -> list:
        return [F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("doc_id").isNull().alias("unnamed"), text_digest.alias("digest")]

    kept = near_duplicates(docs, shingle, distance).where("keep").select(named(F.col("digest"))).distinct()
    # The whole row travels in one column, so its names can't clash with others.
    rows = docs.select(F.struct("*").alias("row"), *named(F.xxhash64("text")))
    order = Window.partitionBy(*keys).orderBy(*keys)
    first = rows.join(kept, keys, "left_semi").withColumn("copy", F.row_number().over(order)).where("copy = 1")
    return first.select("row.*")
