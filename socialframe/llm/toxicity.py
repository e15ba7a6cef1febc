"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Moderation labels confirm toxic documents, but a document without such a
label is not known to be clean. The classifier is therefore trained by
non-negative positive-unlabelled learning: with class prior ``p`` the risk of
taking unlabelled text as clean is corrected by the part that toxic documents
contribute,

    risk = p * E_pos[loss(+)] + max(0, E_unl[loss(-)] - p * E_pos[loss(-)])

and where the second term would turn negative (overfitting) the step is taken
against it. The model is linear over the words and word beginnings that make
up a clearly larger part of confirmed toxic texts than of unlabelled ones. How
densely they stand counts, so one unlucky word in a long text weighs little.
Of texts that nearly agree only one is learnt from, as chance words of a much
copied text would look like evidence.

The model is fitted on a bounded sample of documents: at most ``MAX_POSITIVE``
confirmed and ``MAX_UNLABELLED`` other ones, those with the smallest hashes of their
id, so two runs take the same. Their texts stay in the tasks. The driver
receives six numbers a text to tell near copies, then the words that speak for
toxicity, and then each text's densities of those words only.

Defined results: null and empty texts have no features and score the bias,
repeated rows score alike, an empty table gives an empty table, and without
any confirmed example every text scores the prior. Columns of the input pass
through untouched.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.llm.rows import map_text
from socialframe.session import RunState

# Most training rows taken from each side; the choice is by a hash of the id.
MAX_POSITIVE = 4_000
MAX_UNLABELLED = 12_000
PREFIX_BYTES = (4, 5, 6, 7)
# A feature counts in full where it is about one in so many words.
FULL_DENSITY = 64
# Log-likelihood by which toxic texts must speak for a feature.
LEAST_EVIDENCE = 2.0
DEFAULT_PRIOR = 0.1
# Densities are summed as whole numbers of this part, so sums don't depend on order.
UNITS = 1 << 20
SUMS_HELD = 200_000

# ASCII letters in lower case; other ASCII becomes a space, the rest stays.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_MULTIPLIERS = np.random.default_rng(6).integers(1 << 62, 1 << 63, 6).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def features(text: bytes | None, known: Container[bytes] | None = None) -> dict[bytes, float]:
    """Density, 0 to 1, of the words of a UTF-8 text and of their marked beginnings.

    With ``known``, only of those in it.
    """
    words = (text or b"").translate(_LETTERS).split()
    counts: dict[bytes, int] = {}
    for word, n in Counter(words).items():
        for feature in (word, *[word[:k] + b"-" for k in PREFIX_BYTES if len(word) >= k]):
            if known is None or feature in known:
                counts[feature] = counts.get(feature, 0) + n
    # Some words are added so that a very short text is no proof by itself.
    full = FULL_DENSITY / (len(words) + 30)
    return {f: min(1.0, n * full) for f, n in counts.items()}


def near_marks(text: bytes | None) -> list[int]:
    """The smallest hashes of a text's word triples, each under another multiplier."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, (text or b"").lower().split() or [b""]), dtype=np.uint64)
    hashes = words[:-2] * _MULTIPLIERS[0] ^ words[1:-1] * _MULTIPLIERS[1] ^ words[2:] if len(words) > 2 else words
    return [int((hashes * m).min() >> np.uint64(1)) for m in _MULTIPLIERS]


def unlike_texts(marks: list[list[int]]) -> list[int]:
    """Numbers of the texts without those that nearly agree with an earlier one.

    Texts nearly agree if at least half of their ``near_marks`` have been seen before.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for number, lows in enumerate(marks):
        if 2 * sum(low in seen for low in enumerate(lows)) < len(lows):
            seen.update(enumerate(lows))
            kept.append(number)
    return kept


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature in the vocabulary, and the bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        """Score in 0..1; 0.5 is the decision boundary."""
        margin = self.bias + sum(self.weights[f] * x for f, x in features(text, self.weights).items())
        return float(1.0 / (1.0 + np.exp(-min(max(margin, -30.0), 30.0))))


def speaks_for_toxicity(toxic: float, expected: float, least: float = LEAST_EVIDENCE) -> bool:
    """Whether a feature is twice as dense as expected in toxic texts, by clear evidence."""
    return toxic > 2 * expected and toxic * np.log(toxic / expected) - (toxic - expected) > least


def train(
    known: list[dict[bytes, float]], toxic: np.ndarray, prior: float,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-3,
) -> ToxicityModel:
    """Minimise the non-negative risk with Adam steps.

    ``known`` has the densities of each text, ``toxic`` marks confirmed ones.
    """
    prior = min(max(prior, 1e-3), 0.999)
    base = float(np.log(prior / (1 - prior)))
    vocabulary = sorted({f for k in known for f in k})
    if not vocabulary or toxic.all():
        return ToxicityModel({}, base)
    slot = {f: i for i, f in enumerate(vocabulary)}
    owner = np.repeat(np.arange(len(known)), [len(k) for k in known])
    column = np.fromiter((slot[f] for k in known for f in k), dtype=np.int64, count=len(owner))
    density = np.fromiter((x for k in known for x in k.values()), dtype=float, count=len(owner))
    share = np.where(toxic, prior / max(toxic.sum(), 1), 1 / (~toxic).sum())
    theta = np.zeros(len(vocabulary) + 1)
    theta[-1] = base
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = theta[-1] + np.bincount(owner, theta[column] * density, minlength=len(known))
        chance = 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0.0, margin) * share
        if as_clean[~toxic].sum() >= as_clean[toxic].sum():
            # slope of the loss as toxic is chance - 1, as clean it is chance
            pull = share * np.where(toxic, -1.0, chance)
        else:
            pull = share * np.where(toxic, chance, -chance)
        slope = np.append(np.bincount(column, pull[owner] * density, minlength=len(vocabulary)), pull.sum())
        slope[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({f: float(theta[i]) for f, i in slot.items()}, float(theta[-1]))


def _feature_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``feature, texts, toxic, usual``: toxic texts with a feature, and its density on both sides.

    Sums are sent on whenever ``SUMS_HELD`` features have come together.
    """

    def sent() -> pa.RecordBatch:
        columns = zip(*sums.values(), strict=True) if sums else ([], [], [])
        names = ["feature", "texts", "toxic", "usual"]
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.binary()), *[pa.array(c, pa.int64()) for c in columns]], names)

    sums: dict[bytes, list[int]] = {}
    for batch in batches:
        for toxic, text in zip(*batch.columns, strict=True):
            side = 1 if toxic.as_py() else 2
            for feature, density in features(text.as_py()).items():
                entry = sums.setdefault(feature, [0, 0, 0])
                entry[0] += side == 1
                entry[side] += round(density * UNITS)
            if len(sums) >= SUMS_HELD:
                yield sent()
                sums.clear()
    yield sent()


def _some_ids(ids: DataFrame, most: int) -> DataFrame:
    """The ``most`` ids with the smallest hashes; a share of all ids is sorted for it."""
    order = F.pmod(F.xxhash64("doc_id", F.lit("training rows")), F.lit(1 << 40))
    share = 1.2 * most / max(ids.count(), 1) + 1e-9
    few = ids.where(order < int(share * (1 << 40))) if share < 1 else ids
    return few.orderBy(order, "doc_id").limit(most)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the toxic ids of ``labels`` (doc_id, toxic) and the texts of ``docs``.

    The class prior is the toxic share of the labelled rows, ``DEFAULT_PRIOR``
    without any. Labels that are null or without a text are ignored, and so are
    documents without an id.
    """
    state = RunState(docs.sparkSession, "toxicity-sample")
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").distinct()
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    positive = _some_ids(labels.where("toxic = 1").select("doc_id"), MAX_POSITIVE).withColumn("toxic", F.lit(True))
    others = _some_ids(docs.where("doc_id IS NOT NULL").select("doc_id"), MAX_UNLABELLED).withColumn("toxic", F.lit(False))
    # Both lists together hold MAX_POSITIVE + MAX_UNLABELLED ids, so broadcasting them is safe.
    chosen = F.broadcast(state.keep(positive.unionByName(others)))
    text = F.col("text").cast("binary")
    sample = state.keep(docs.join(chosen, "doc_id").select(
        "doc_id", "toxic", text.alias("text"), F.xxhash64("text").alias("digest"), map_text(near_marks, T.ArrayType(T.LongType()), text).alias("marks")
    ))
    rows = sample.select("doc_id", "toxic", "digest", "marks").distinct().orderBy(F.desc("toxic"), "doc_id", "digest").collect()
    kept = [rows[i][:3] for side in (True, False) for i in _unlike_of(rows, side)]
    n_toxic = sum(toxic for _, toxic, _ in kept)
    if n_toxic in (0, len(kept)):
        state.release_all_but(0)
        return train([], np.array([], dtype=bool), DEFAULT_PRIOR if prior is None else prior)
    taken = docs.sparkSession.createDataFrame(kept, sample.select("doc_id", "toxic", "digest").schema)
    names = ["doc_id", "toxic", "digest"]
    texts = state.keep(sample.join(F.broadcast(taken), names).dropDuplicates(names).select(*names, "text"))

    parts = texts.select("toxic", "text").mapInArrow(_feature_totals, "feature binary, texts bigint, toxic bigint, usual bigint")
    totals = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "usual")])
    scale = n_toxic / (len(kept) - n_toxic)
    expected = scale * (F.col("usual") / UNITS + 0.3)
    likely = totals.where("texts >= 3").withColumn("expected", expected).where(F.col("toxic") / UNITS > 2 * F.col("expected"))
    vocabulary = {bytes(r.feature) for r in likely.collect() if speaks_for_toxicity(r.toxic / UNITS, r.expected)}

    known = map_text(lambda t: list(features(t, vocabulary).items()), T.MapType(T.BinaryType(), T.DoubleType()), F.col("text"))
    learnt = texts.select(*names, known.alias("known")).orderBy(F.desc("toxic"), "doc_id", "digest").collect()
    state.release_all_but(0)
    densities = [{bytes(f): x for f, x in sorted(r.known.items())} for r in learnt]
    return train(densities, np.array([r.toxic for r in learnt]), DEFAULT_PRIOR if prior is None else prior)


def _unlike_of(rows: list, toxic: bool) -> list[int]:
    """Numbers of the rows of one side without near copies of earlier ones."""
    side = [i for i, r in enumerate(rows) if r.toxic == toxic]
    return [side[i] for i in unlike_texts([rows[i].marks for i in side])]


def score_texts(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """``docs`` with the model's score of each whole text in a new column."""
    return docs.withColumn(into, map_text(model.score, T.DoubleType(), F.col("text")))
