"""Finding short licence notices, also where they are slightly misspelt.

Texts and notices are compared as words in lower case with one space between.
A notice of ``n`` characters may differ from the text by ``k = n // 10``
edits. Cut into ``k + 1`` pieces, at least one piece stands unchanged in any
such text (pigeonhole), so an automaton over all pieces finds every candidate
place in one pass. Each candidate is then verified by a regular expression
with bounded errors, which also gives the exact span.

A null or empty text has no notices, an empty table gives an empty one. Rows are
judged one by one, so repeated rows get equal results; other columns pass
through, except one named like the result, which is replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.llm.rows import map_text

# Licence of each notice.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 public domain dedication": "cc0",
    "gnu affero general public license": "agpl",
    "under the isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "eclipse public license": "epl",
}
CHARACTERS_AN_EDIT = 10
# Other ASCII than letters and digits separates words; A-Z become a-z.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "notices",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("notice", T.StringType()),
                        T.StructField("label", T.StringType()),
                        T.StructField("first_word", T.LongType()),
                        T.StructField("end_word", T.LongType()),
                        T.StructField("errors", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)


def seeds(notice: str) -> list[tuple[int, str]]:
    """Pieces of a notice with their places; one more than the edits allowed."""
    parts = len(notice) // CHARACTERS_AN_EDIT + 1
    cuts = [len(notice) * i // parts for i in range(parts + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def _prepared():
    import ahocorasick

    places: dict[str, list[tuple[str, int]]] = {}
    patterns = {}
    for notice in NOTICES:
        edits = len(notice) // CHARACTERS_AN_EDIT
        # Words must be whole: no other letters before or behind the span.
        patterns[notice] = regex.compile(rf"(?<![^ ])(?:{regex.escape(notice)}){{e<={edits}}}(?![^ ])", regex.BESTMATCH)
        for start, piece in seeds(notice):
            places.setdefault(piece, []).append((notice, start))
    automaton = ahocorasick.Automaton()
    for piece, of in places.items():
        automaton.add_word(piece, (len(piece), of))
    automaton.make_automaton()
    return automaton, patterns


def find_notices(text: bytes) -> dict:
    """Number of words of a UTF-8 text and its notices, each as a span of words."""
    automaton, patterns = _prepared()
    words = text.translate(_WORDS).split()
    line = b" ".join(words).decode()
    spans: dict[tuple[str, int, int], int] = {}
    for last, (length, of) in automaton.iter(line):
        for notice, at in of:
            start = last + 1 - length - at
            end = start + len(notice)
            if line[max(start, 0) : end] == notice and line[end : end + 1] in ("", " ") and (start == 0 or line[start - 1] == " "):
                spans[notice, start, end] = 0
                continue
            edits = len(notice) // CHARACTERS_AN_EDIT
            if not edits:
                continue
            # The search sees no further than its end, so that lies behind a word, or far
            # enough into a very long one that no match can reach it.
            low, high = max(start - edits, 0), line.find(" ", end + edits, end + 3 * edits + 1)
            high = min(end + 3 * edits + 1, len(line)) if high < 0 else high
            found = patterns[notice].search(line, low, high)
            if found and sum(found.fuzzy_counts) and line[found.end() : found.end() + 1] in ("", " "):
                a, b = found.span()
                a, b = a + (line[a:b] != line[a:b].lstrip()), b - (line[a:b] != line[a:b].rstrip())
                spans.setdefault((notice, a, b), sum(found.fuzzy_counts))
    ordered = sorted(spans.items(), key=lambda x: (x[0][1], x[0][2], x[0][0]))
    exact = {notice: [a for (n, a, _), errors in ordered if n == notice and not errors] for notice in NOTICES}
    notices, word, counted = [], 0, 0
    for (notice, start, end), errors in ordered:
        if errors:
            # Exact places of one notice don't overlap, so the last to start before this end decides.
            before = bisect_left(exact[notice], end)
            if before and exact[notice][before - 1] + len(notice) > start:
                continue
        word, counted = word + line.count(" ", counted, start), start
        notices.append(
            {"notice": notice, "label": NOTICES[notice], "first_word": word,
             "end_word": word + line.count(" ", start, end) + 1, "errors": errors}
        )
    return {"n_words": len(words), "notices": notices}


def scan_licenses(docs: DataFrame, into: str = "licenses") -> DataFrame:
    """``docs`` with the word count and notices of each whole text in a struct."""
    return docs.withColumn(into, map_text(find_notices, FOUND, F.col("text")))
