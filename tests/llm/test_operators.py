"""Each operator on small made-up rows against a plain version of what it computes."""

from __future__ import annotations

import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from socialframe.llm import (
    fingerprints,
    hilbert_shards,
    lexical_search,
    license_scan,
    mixing,
    packing,
    quality_rules,
    secret_scan,
    set_sketch,
    simhash,
    source_divergence,
    substring_dedup,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) for _ in range(n))


def corpus() -> list[tuple]:
    shared, near = prose(1, 80), prose(2, 400)
    texts = [prose(i, 120) for i in range(10, 20)]
    texts += [f"{prose(20, 30)} {shared} {prose(21, 30)}", f"{prose(22, 7)}\t{shared}\n{prose(23, 9)}", texts[0], texts[0]]
    texts += [near, near + " end", None, "", " \n ", "Ein é Wort", f"{shared} {shared}", prose(24, 20_000)]
    return [(i, t, "en", f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)] + [(None, texts[1], None, "s0", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_go(docs, empty):
    seen, expected = {}, Counter()
    rows = sorted(corpus(), key=lambda r: (r[0] is None, r[0]))
    for at, (_, text, *_rest) in enumerate(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), at) < at:
                gone.update(range(i, i + 50))
        expected[rows[at][0], " ".join(w for i, w in enumerate(words) if i not in gone), len(gone)] += 1
    got = substring_dedup.remove_repeats(docs).select("doc_id", "kept_text", "n_removed").collect()
    assert Counter(map(tuple, got)) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    passage, own = prose(1, 60), [prose(i, n) for i, n in ((2, 300), (3, 90), (4, 200), (5, 70))]
    texts = [f"{own[0]} {passage}", f"{passage} {own[1]}", f"{own[2]} {passage}", f"{passage} {own[3]}"]
    rows = [(1, passage), *zip((7, 7, None, None), texts, strict=True)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.kept_text) for r in got) == Counter([(1, passage), *zip((7, 7, None, None), own, strict=True)])


def test_a_line_repeated_ten_thousand_times_is_one_row_a_key(spark):
    line, passage = prose(31, 12), prose(32, 70)
    texts = [f"{line} " * 10_000 + passage, f"{passage} x {line} " + f"{line} " * 9, "y " * 10_000, "y " * 9_000 + "z"]
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [got[i].n_removed for i in range(4)] == [0, 190, 0, 9_000]
    assert got[1].kept_text == "x" and got[3].kept_text == "z"
    batch = pa.RecordBatch.from_arrays([pa.array([5]), pa.array([texts[2].encode()])], ["digest", "text"])
    assert [b.num_rows for b in substring_dedup._anchors_of([batch])] == [1]


def test_difference_cover_meets_every_shift():
    cover = substring_dedup.COVER
    assert {(a - b) % substring_dedup.PERIOD for a in cover for b in cover} == set(range(substring_dedup.PERIOD))


def test_linked_fingerprints_form_groups(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in list(prints)[:20]:
        for _ in range(12):  # chains of fingerprints one or two bits apart
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(start)
    centre = rng.getrandbits(64)  # a crowded neighbourhood
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    nodes = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    values = np.array(nodes)
    for n in nodes:
        for m in values[np.bitwise_count((values ^ n).view(np.uint64)) <= 2]:
            a, b = root(n), root(int(m))
            parent[max(a, b)] = min(a, b)
    linked = simhash.link_fingerprints(spark.createDataFrame([(n,) for n in nodes], "fp bigint"), 2)
    assert {r.fp: r.root for r in linked.collect()} == {n: root(n) for n in nodes if root(n) != n}


def test_one_document_of_each_group_stays(docs, empty):
    kept = simhash.one_per_group(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    # Copies of text 0, of text 1 without an id, and all empty texts but one go.
    assert {12, 13, 17, 18, None}.isdisjoint(ids) and {0, 1, 16, 19} <= set(ids) and len(ids) == len(set(ids))
    assert simhash.one_per_group(empty).count() == 0


def test_pieces_hold_every_id_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 2, window=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, text, *_ in corpus():
        ids = b"".join(r.ids for r in sorted(by_doc[key], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(empty, path, 2).count() == 0


@pytest.mark.parametrize("text", ["A's IT'S don't 12.5!", "Σας ΑΣ", "a\x1cb", "a<|endoftext|>b", "x²½ é é ß", "日本 🙂!!"])
def test_remembered_ids_equal_the_tokenizers(text):
    ids = packing.TextIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert ids.encode(text).tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_repeats_solve_the_histogram():
    mixes = packing.recipes(8)
    wanted = np.zeros(9)
    for mix, times in (((8, 0, 0), 3), ((5, 3, 0), 4), ((4, 2, 2), 5)):
        for s in mix:
            wanted[s] += times * (s > 0)
    x = packing.repeat_counts(mixes, wanted)
    assert x.min() >= 0
    assert np.allclose([x @ (mixes == s).sum(axis=1) for s in range(1, 9)], wanted[1:], atol=1e-4)


def test_secrets_equal_a_plain_search():
    # Credentials made up for the test.
    body = b"a1B2" * 7 + b"xy"
    token = "ghp_" + (body + secret_scan.checksum(body)).decode()
    text = f'é api_key = "abcdefghijkl99" PASSWORD:short akia AKIA{"Z9" * 8} {"0af" * 9} {token} {token[:-1]}!'
    found = {s["kind"]: text[s["start"] : s["end"]] for s in secret_scan.find_spans(text.encode())}
    assert found == {"assign": 'api_key = "abcdefghijkl99', "access": "AKIA" + "Z9" * 8, "hex": "0af" * 9, "checked": token}
    assert secret_scan.redact(text.encode()).count("[REDACTED]") == 4
    assert secret_scan.find_spans(b"") == []


def test_notices_are_found_with_small_errors():
    text = b"Released under the MIT License. Apache Licence, Version 2; CC BY-NC! under the mitt license"
    found = license_scan.find_notices(text)
    assert [(n["label"], n["first_word"], n["errors"]) for n in found["notices"]] == [
        ("mit", 1, 0), ("apache-2", 5, 1), ("cc-by-nc", 9, 0), ("mit", 12, 1)
    ]
    assert license_scan.find_notices(b"") == {"n_words": 0, "notices": []}


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_equal_a_search_of_all_places(spark, docs, empty):
    """Licence phrases with made-up spelling errors between made-up words."""
    rng = random.Random(3)
    for _ in range(60):
        notice = rng.choice(list(license_scan.NOTICES))
        letters = list(notice)
        for _ in range(rng.randint(0, len(notice) // 10 + 2)):
            letters[rng.randrange(len(letters))] = rng.choice("abcdefgh ")
        line = " ".join(f"{prose(rng.randrange(99), 3)} {''.join(letters)} {prose(rng.randrange(99), 3)}".split())
        words = line.split()
        near = min(edits_between(notice, " ".join(words[i:j])) for i in range(len(words)) for j in range(i + 1, len(words) + 1))
        found = [n for n in license_scan.find_notices(line.encode())["notices"] if n["notice"] == notice]
        assert bool(found) == (near <= len(notice) // 10)
        for n in found:
            assert edits_between(notice, " ".join(words[n["first_word"] : n["end_word"]])) == n["errors"]
    assert license_scan.find_notices(b"apache license version 2abcdefgh")["notices"] == []
    many = license_scan.find_notices(b"under the mit license under the mitt license " * 25_000)["notices"]
    assert len(many) == 50_000 and many[-1]["first_word"] == 8 * 25_000 - 4
    assert license_scan.scan_licenses(docs).count() == docs.count() and license_scan.scan_licenses(empty).count() == 0


def test_likeness_follows_shared_words():
    a, b = prose(1, 300), prose(2, 300)
    prints = [fingerprints.fingerprint(t.encode()) for t in (a, a[: len(a) // 2] + b[len(b) // 2 :], b, "")]
    same = [sum(p[i : i + 4] == prints[0][i : i + 4] for i in range(0, 256, 4)) / 64 for p in prints]
    assert same[0] == 1 and 0.1 < same[1] < 0.6 and same[2] < 0.1 and same[3] < 0.1


def test_long_texts_without_common_words_are_unlike():
    a, b = (fingerprints.fingerprint(prose(seed, 150_000).encode()) for seed in (1, 2))
    assert sum(a[i : i + 4] == b[i : i + 4] for i in range(0, 256, 4)) <= 2


def test_likeness_counts_how_often_words_occur():
    same = expected = 0
    for seed in range(0, 120, 3):
        shared, *own = (prose(seed + i, 12).split() for i in range(3))
        texts = [" ".join(shared * times + rest) for times, rest in zip((2, 5), own, strict=True)]
        a, b = (Counter(zip(t.split(), t.split()[1:], strict=False)) for t in texts)
        expected += (a & b).total() / (a | b).total() / 40
        a, b = (fingerprints.fingerprint(t.encode()) for t in texts)
        same += sum(a[i : i + 4] == b[i : i + 4] for i in range(0, 256, 4)) / 64 / 40
    assert abs(same - expected) < 0.04


def test_successor_of_every_document(docs, empty):
    got = {r.doc_id: r.next_text for r in fingerprints.with_successor(docs).collect()}
    rows = [(i, t or "") for i, t, *_ in corpus()]
    assert got == {i: rows[(k + 1) % len(rows)][1] for k, (i, _) in enumerate(rows)}
    assert fingerprints.with_successor(empty).count() == 0


def test_shards_follow_the_curve(docs, empty):
    order = hilbert_shards.curve_order(3, 2)
    cells = sorted(range(64), key=order.__getitem__)
    steps = [sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4)) for a, b in zip(cells, cells[1:], strict=False)]
    assert set(steps) == {1}
    rows = hilbert_shards.hilbert_shards(docs.select("doc_id", "source", "lang"), ["source", "lang", "doc_id"], 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert hilbert_shards.hilbert_shards(empty.select("source"), ["source"], 4).count() == 0


def test_texts_that_begin_alike_get_their_own_levels(spark):
    rows = spark.range(1600).select(F.format_string("https://example.org/%02d", F.col("id") % 32).alias("source"), "id")
    shards = hilbert_shards.hilbert_shards(rows, ["source"], 16).groupBy("shard").agg(F.collect_set("source").alias("sources"))
    # Of 32 sources; a shard meets two levels, and the last level has three sources.
    assert all(len(r.sources) <= 5 for r in shards.collect())
    level = hilbert_shards._text_level(rows, "source", 16)
    found = {r.source: r.level for r in rows.select("source", level.alias("level")).distinct().collect()}
    assert [found[k] for k in sorted(found)] == [min((i + 1) // 2, 15) for i in range(32)]


def test_poisson_counts_and_mix(spark, docs, empty):
    u = spark.range(20_000).select((F.col("id") / 20_000).alias("u"), F.explode(F.array(F.lit(0.4), F.lit(70.0))).alias("m"))
    counts = u.groupBy("m").agg(F.avg(mixing.poisson_count(F.col("u"), F.col("m")))).collect()
    assert all(abs(a - m) < 0.01 * m for m, a in counts)
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs, 0.5))
    assert mixed.columns == docs.columns and mixed.distinct().exceptAll(docs.distinct()).count() == 0
    assert mixing.mix_sources(empty, mixing.source_rates(empty, 0.5)).count() == 0


def test_large_rates_keep_the_poisson_spread(spark):
    u = spark.range(20_000).select(((F.col("id") + 0.5) / 20_000).cast("double").alias("u"))
    count = mixing.poisson_count(F.col("u"), F.lit(520.0))
    mean, variance = u.agg(F.avg(count), F.variance(count)).first()
    assert abs(mean - 520) < 2 and abs(variance - 520) < 40


def test_statistics_equal_plain_counts(docs):
    for r in quality_rules.text_statistics(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = (r.text or "").split()
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines))
        )


def test_rules_find_the_bad_rows(spark):
    rows = [(i, 100 + i % 50, 600, 0, 300 if i % 4 == 0 else i % 9, 0, 0, 0, i % 4 == 0) for i in range(600)]
    names = "doc_id bigint, n_words bigint, word_chars bigint, n_repeat_words bigint, n_symbols bigint, n_capitals bigint, n_shouts bigint, n_dup_lines bigint, bad boolean"
    table = spark.createDataFrame(rows, names)
    rules = quality_rules.learn_rules(table)
    assert rules and table.where(quality_rules.verdict(rules) == F.col("bad")).count() == 0


def made_labels(spark, first: int, n: int):
    """Texts made up for the test, every fifth with a made-up insult, and labels for them."""
    rows = [(i, prose(i, 60) + (f" blorg{i % 3} {prose(i + 1, 20)}" if i % 5 == 0 else "")) for i in range(first, first + n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))


def test_toxic_texts_score_higher_when_held_out(spark, docs, empty):
    known, labels = made_labels(spark, 0, 600)
    odd = spark.createDataFrame([(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(known.unionByName(docs.select("doc_id", "text").where("doc_id IS NULL")), labels.unionByName(odd))
    assert model == toxicity.fit_toxicity(known.repartition(5), labels)
    unseen, expected = made_labels(spark, 5000, 200)
    right = toxicity.score_texts(unseen, model, "score").join(expected, "doc_id").where("(score >= 0.5) = (toxic = 1)")
    assert right.count() >= 190
    assert model.score(b"") == model.score(None) < 0.5
    assert toxicity.score_texts(docs, model).count() == docs.count() and toxicity.score_texts(empty, model).count() == 0
    assert toxicity.fit_toxicity(known, labels.where("toxic = 0")).weights == {}
    assert toxicity.fit_toxicity(empty, labels.limit(0)).weights == {}


def test_toxicity_learns_once_from_near_copies():
    texts = [f"{prose(5, 80)} end{i}".encode() for i in range(20)] + [prose(i, 80).encode() for i in range(6, 9)]
    assert toxicity.unlike_texts([toxicity.near_marks(t) for t in texts]) == [0, 20, 21, 22]
    assert toxicity.unlike_texts([toxicity.near_marks(t) for t in (b"", None, b"one", b"one")]) == [0, 2]
    assert toxicity.features(None) == {}


# Terms as their definitions put them, for plain versions of the operators.
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ITEM_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(rows, items, k):
    texts = [(i, Counter(ITEM_TERM.findall((t or "").translate(LOWER)))) for i, t in rows]
    texts = [(i, c) for i, c in texts if c]
    n_all, n_terms = len(texts), sum(c.total() for _, c in texts)
    holding = Counter(t for _, c in texts for t in c)
    for item, text in items:
        found = []
        for i, c in texts:
            norm = 25 + 75 * c.total() * n_all // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in ITEM_TERM.findall((text or "").translate(LOWER)) if t in c
            )
            if score > 0:
                found.append((-score, i is None, i))
        yield from ((item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:k]))


def test_search_equals_a_scan_of_all_texts(spark, docs, empty, monkeypatch):
    rows = [(r[0], r[1]) for r in corpus()]
    items = [(1, f"{prose(10, 9)} {prose(2, 20)}"), (2, "EIN wort, ein é"), (3, None), (4, "nowhere"), (5, prose(1, 5) * 2), (1, "wort")]
    table = spark.createDataFrame(items + items[:1], "item_id bigint, text string").withColumn("meta.doc", F.lit(1))
    want = Counter(plain_search(rows, items, 3))
    assert Counter(map(tuple, lexical_search.search_items(docs.withColumn("score", F.lit(1)), table, 3).collect())) == want
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 60)  # several passes
    assert Counter(map(tuple, lexical_search.search_items(docs, table, 3).collect())) == want
    assert lexical_search.search_items(empty, table).count() == lexical_search.search_items(docs, table.limit(0)).count() == 0


def plain_audit(rows, most):
    used, texts = {}, {}
    for _, text, lang, source, _ in rows:
        counts = Counter(LETTERS.findall((text or "").translate(LOWER)))
        used.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(counts)
        texts.setdefault(lang or "", Counter()).update(counts.keys())
    for lang, groups in used.items():
        kept = [t for t, n in texts[lang].items() if n >= 3]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        usual = shares(sum(groups.values(), Counter()))
        known = {s: shares(c) for s, c in groups.items()}
        for source, p in known.items():
            pairs = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in known.items() if o != source)
            marks = sorted((-((p[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if groups[source][t] and p[t] > usual[t])
            yield from ((lang, source, "pair", o, -v, i + 1) for i, (v, o) in enumerate(pairs))
            yield from ((lang, source, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(marks[:most]))


def test_source_audit_equals_plain_counts(spark, empty, monkeypatch):
    words = [prose(i, 1) for i in range(40)]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[i % 3 * 5 :], k=60)).title(), "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(40, None, "en", "silent", 1), (41, "one é", None, None, 1), (42, "Zwei", "de", "a", 1), (43, None, "de", None, 1), rows[0]]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("meta.term", F.lit(1)).repartition(4)
    want = Counter(plain_audit(rows, 7))
    assert Counter(map(tuple, source_divergence.audit_sources(table, 7).collect())) == want
    monkeypatch.setattr(source_divergence, "COUNTED_AT_ONCE", 50)
    assert Counter(map(tuple, source_divergence.audit_sources(table, 7).collect())) == want
    assert source_divergence.audit_sources(empty).count() == 0


def overlapping_texts() -> list[tuple]:
    """Made-up texts: copies, near copies of a hub that are too far from each other, chains, odd ones."""
    rng, hub = random.Random(4), prose(50, 300).split()
    texts = [" ".join(hub)]
    for _ in range(60):
        own = hub[:]
        for at in rng.sample(range(300), 7):
            own[at] = prose(rng.randrange(1 << 30), 1)
        texts.append(" ".join(own))
    texts += [texts[5], texts[5].upper(), None, "", " ", "one two", "One  two", "one two three", prose(51, 40)]
    texts += [" ".join(hub[i * 12 :] + prose(60 + i, i * 12 + 1).split()) for i in range(6)]
    return [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[7]), (None, "alone at last")]


def plain_groups(rows) -> Counter:
    sets = []
    for _, text in rows:
        words = (text or "").translate(LOWER).split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 80 * (len(a) + len(sets[j]) - common) and label[i] != label[j]:
                label = [label[i] if x == label[j] else x for x in label]
    first = {}
    for x, (i, _) in zip(label, rows, strict=True):
        first[x] = min(filter(None, (first.get(x), i)), default=None)
    return Counter((i, len(s), first[x], i == first[x]) for x, (i, _), s in zip(label, rows, sets, strict=True))


@pytest.mark.parametrize("block", [1 << 21, 1500])
def test_overlapping_sets_form_groups(spark, empty, monkeypatch, block):
    monkeypatch.setattr(set_sketch, "BLOCK", block)
    rows = overlapping_texts()
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("meta.node", F.lit(1)).repartition(3)
    got = set_sketch.near_duplicate_sets(table).drop("digest").collect()
    assert Counter(map(tuple, got)) == plain_groups(rows)
    assert set_sketch.near_duplicate_sets(empty).count() == 0


def test_registers_estimate_similarity():
    a, b = (set_sketch.shingles(" ".join(prose(70, 3000).split()[i : i + 2000]).encode()) for i in (0, 200))
    one, two = (set_sketch.registers(h) for h in (a, b))
    near, possible = set_sketch.similarity(*(np.array([x]) for x in ((one > two).sum(), (one < two).sum(), len(a), len(b))))
    assert abs(near[0] - 9 / 11) < 0.15 and possible[0]
    merged = set_sketch.registers(np.union1d(a, b))
    assert np.array_equal(merged, np.maximum(one, two))


def test_rows_with_clashing_names_stay_as_they_are(docs):
    odd = docs.withColumns({"meta.lang": F.lit("x"), "__rate": F.lit(1), "copy": F.lit(2), "id": F.lit(3), "row": F.lit(4)})
    mixed, single = mixing.mix_sources(odd, mixing.source_rates(odd, 0.5)), simhash.one_per_group(odd)
    for out in (mixed, single):
        assert out.columns == odd.columns and out.distinct().exceptAll(odd.distinct()).count() == 0 and out.count()
