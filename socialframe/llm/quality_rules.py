"""Quality filters learnt as a short ordered list of readable rules.

Sequential covering finds one rule after another that picks out bad documents.
A rule grows by the threshold with the best information gain, one condition at
a time, and is then pruned on rows that were not used to grow it. Rows that a
rule covers are set aside before the next one is sought. The list becomes one
conditional expression that Spark evaluates without any Python.

Every count comes from an aggregation over all labelled rows; the driver sees
one small histogram (a row for each feature and level) at a time. Null and
empty texts have all statistics 0. Without labelled bad rows the list is empty
and every document is good. Repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialframe.session import materialize

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
LEVELS = 32
MOST_CONDITIONS = 4
# A rule must be right about this share of the rows kept for pruning.
LEAST_PRECISION = 0.9
FEATURES = {
    "n_words": F.col,
    "word_length": lambda _: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbol_share": lambda _: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "capital_share": lambda _: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    "shout_share": lambda _: F.col("n_shouts") / F.greatest("n_words", F.lit(1)),
    "repeat_share": lambda _: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "dup_lines": lambda _: F.col("n_dup_lines"),
}


# --------------------------------------------------------------- statistics


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also when used in a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside a run of ``WINDOW`` words that occurs at least twice."""

    def windows(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(runs, 1, F.size(hashes) - WINDOW + 1)

    def covered(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(
            pairs,
            lambda p: F.filter(
                F.transform(
                    p, lambda x, i: F.when((x.h == F.get(p, i - 1).h) | (x.h == F.get(p, i + 1).h), x.i)
                ),
                lambda i: i.isNotNull(),
            ),
        )
        # A window adds the words up to the next repeated one, five at most.
        return _let(
            F.sort_array(again),
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda a, b: a + b,
            ),
        )

    repeated = _let(
        _let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0),
    )
    return F.when(F.size(words) >= WINDOW, repeated).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts of words, characters and repetitions of each whole text."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = {
        "n_words": _let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("c"), _repeat_words(w).alias("r"))),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"[A-Z]")),
        "n_shouts": F.regexp_count(text, F.lit("!")),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
    }
    rows = docs.select("doc_id", *[c.alias(name) for name, c in counts.items()])
    return rows.select(
        "doc_id",
        F.col("n_words.n").cast("bigint").alias("n_words"),
        F.col("n_words.c").cast("bigint").alias("word_chars"),
        F.col("n_words.r").cast("bigint").alias("n_repeat_words"),
        *[F.col(c).cast("bigint").alias(c) for c in list(counts)[1:]],
    )


# -------------------------------------------------------------------- rules


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``<`` if not ``above``.

    ``level`` is the number of the threshold among the feature's cuts.
    """

    feature: str
    above: bool
    threshold: float
    level: int = 0

    def on_levels(self) -> Column:
        level = F.col(self.feature)
        return level >= self.level if self.above else level < self.level

    def column(self) -> Column:
        value = FEATURES[self.feature](self.feature)
        return value >= self.threshold if self.above else value < self.threshold


def _all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[float, Condition | None, bool]:
    """The condition with the most information gain on bad rows; whether it leaves only bad ones."""
    levels = [F.struct(F.lit(name).alias("feature"), F.col(name).alias("level")) for name in cuts]
    table = rows.select("bad", F.inline(F.array(*levels))).groupBy("feature", "level").agg(
        F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("rows")
    )
    histogram = {(r.feature, r.level): (r.bad, r.rows) for r in table.collect()}
    best: tuple[float, Condition | None, bool] = (0.0, None, False)
    for name, cut in cuts.items():
        counts = [histogram.get((name, level), (0, 0)) for level in range(len(cut) + 1)]
        all_bad, all_rows = (sum(x) for x in zip(*counts, strict=True))
        if not all_bad:
            continue
        for i, threshold in enumerate(cut, 1):
            low = [sum(x) for x in zip(*counts[:i], strict=True)]
            for above, (bad, n) in ((False, low), (True, (all_bad - low[0], all_rows - low[1]))):
                gain = bad * (log2(bad / n) - log2(all_bad / all_rows)) if bad else 0.0
                if gain > best[0] + 1e-9:
                    best = gain, Condition(name, above, threshold, i), bad == n
    return best


def _level(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= value)) if cuts else F.lit(0)


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Ordered rules that pick out the rows with ``bad`` of a table of statistics.

    ``labelled`` has the columns of ``text_statistics`` and a boolean ``bad``; it
    is read several times, so it should be a stored table.
    """
    shares = [i / LEVELS for i in range(1, LEVELS)]
    quantiles = [F.percentile_approx(F.when(F.col("bad") == bad, f(n)), shares, 1000) for n, f in FEATURES.items() for bad in (True, False)]
    found = labelled.agg(*quantiles).first()
    cuts = {n: sorted({*(found[2 * i] or []), *(found[2 * i + 1] or [])}) for i, n in enumerate(FEATURES)}
    # The thresholds that a value reaches are counted once, for all rules.
    levels = [_level(FEATURES[n](n), cut).alias(n) for n, cut in cuts.items()]
    growing = (F.pmod(F.xxhash64("doc_id", F.lit("grow")), F.lit(3)) > 0).alias("growing")
    left, _ = materialize(labelled.select("bad", growing, *levels), "levels")
    rules: list[list[Condition]] = []
    while True:
        rule: list[Condition] = []
        while len(rule) < MOST_CONDITIONS:
            grown = left.where(_all_of([F.col("growing"), *(c.on_levels() for c in rule)]))
            _, condition, pure = _best_condition(grown, cuts)
            if condition is None:
                break
            rule.append(condition)
            if pure:
                break
        if not rule:
            return rules
        # Bad rows and all rows that each beginning of the rule covers.
        forms = [_all_of([c.on_levels() for c in rule[:k]]) for k in range(1, len(rule) + 1)]
        counts = left.where("NOT growing").agg(
            *[F.count_if(f & F.col("bad")) for f in forms], *[F.count_if(f) for f in forms]
        ).first()
        precision = [bad / rows if rows else 0.0 for bad, rows in zip(counts[: len(rule)], counts[len(rule) :], strict=True)]
        if max(precision) < LEAST_PRECISION:
            return rules
        # The shortest form that is about as precise as the best one.
        size = next(k for k, p in enumerate(precision, 1) if p >= max(precision) - 0.005)
        rules.append(rule[:size])
        left = left.where(~_all_of([c.on_levels() for c in rule[:size]]))


def verdict(rules: list[list[Condition]]) -> Column:
    """True for good documents: the ordered list as one conditional expression."""
    column = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        column = column.when(_all_of([c.column() for c in rule]), F.lit(False))
    return column.otherwise(F.lit(True))
