"""Ranked search, text digests and vector codes against brute force.  All texts and vectors are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from propensity.llm import bucket_digest, byte_words, ranked_search, vector_codes

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, score long, number int"


def terms(text):
    return WORDS.findall((text or "").translate(LOWER))


def brute_search(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(items):
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found += [(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


def test_search_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 50)
    draw = random.Random(11)
    known = [f"w{int(draw.paretovariate(0.5)) % 500}" for _ in range(4_000)] + ["É", "é", "中文", "Don", "T", "9"]
    docs = [(i, " ".join(draw.choices(known, k=draw.randrange(1, 80)))) for i in range(600)]
    docs += [(700, None), (701, ""), (702, "?! \x7f"), (None, "w1 w2 lost"), (703, docs[5][1]), (703, docs[5][1]), (704, "w1," * 5_000)]
    items = [(i, " ".join(draw.choices(known, k=draw.randrange(1, 30)))) for i in range(40)]
    items += [(90, None), (91, "unknownword"), (92, "É don't"), (92, "É don't"), (None, "w3 W4")]
    table = spark.createDataFrame([(*d, 7, 7) for d in docs], DOCS).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(map(tuple, ranked_search.search(table, asked, 7).collect()), key=str)
    assert found == brute_search(docs, items, 7)
    monkeypatch.setattr(ranked_search, "QUERY_ROWS", 10)
    assert sorted(map(tuple, ranked_search.search(table, asked, 7).collect()), key=str) == found
    assert ranked_search.search(table.limit(0), asked, 7).count() == 0
    assert ranked_search.search(table, asked.limit(0), 7).count() == 0


def test_words_do_not_depend_on_the_stretch(monkeypatch):
    text = "Über alles, x1-y2 " * 40 + "z" * 300
    monkeypatch.setattr(byte_words, "STRETCH", 16)
    assert [w.decode() for some in byte_words.words(text.encode()) for w in some] == terms(text)


def test_buckets_are_pruned_only_when_out_of_reach():
    draw = np.random.default_rng(2)
    sizes, weights = np.full(300, 12), draw.integers(1, 5_000, 40)
    vocabulary = np.concatenate([draw.choice(40, 12, replace=False) for _ in range(300)])
    impacts = draw.integers(1, 900_000, 3_600)
    query = sorted(range(0, 40, 3), key=lambda t: -weights[t])
    own = np.where(np.isin(np.arange(40), query), weights, 0)
    exact = (own[vocabulary] * impacts).reshape(300, 12).sum(1)
    bar, kept = int(np.sort(exact)[-20]), {}
    for bucket in ranked_search.buckets(np.arange(300), sizes, vocabulary, impacts, weights):
        chosen = bucket.candidates(query, weights, bar)
        kept |= dict(zip(bucket.ids[chosen].tolist(), bucket.scores(chosen, own).tolist()))
    assert len(kept) < 300 and all(exact[i] == s for i, s in kept.items())
    assert set(np.flatnonzero(exact >= bar)) <= set(kept)


def brute_digest(text):
    data, counts = text.encode(), [0] * 256
    for at in range(len(data) - 2):
        counts[int.from_bytes(data[at:at + 3], "big") * 2_654_435_761 % 2 ** 32 >> 24] += 1
    bars = [sorted(counts)[i] for i in (63, 127, 191)]
    bits = "".join(f"{sum(c > bar for bar in bars):02b}" for c in counts)
    return f"{int(bits, 2):0128x}{math.floor(4 * math.log2(len(data) + 1)):02x}"


def test_digests(spark, monkeypatch):
    draw = random.Random(4)
    prose = ["".join(draw.choices("etaoin shrdlu,.", k=n)) for n in (40, 400, 4_000)]
    texts = ["", "a", "ab", "abc", "é中文", *prose, prose[2]]
    rows = [(i, t, "clash") for i, t in enumerate([*texts, None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = [r["fingerprint"] for r in bucket_digest.fingerprint_texts(table).orderBy("doc_id").collect()]
    assert got == [brute_digest(t) for t in texts] + [brute_digest("")]
    monkeypatch.setattr(bucket_digest, "STRETCH", 100)
    assert bucket_digest.digest(prose[2]) == got[7]
    assert bucket_digest.fingerprint_texts(table.limit(0)).count() == 0


def test_likeness_follows_the_edit(spark):
    draw = random.Random(9)
    syllables = ["er", "th", "an", "in", "ou", "whe", "tion", "sh"]
    make = lambda: " ".join("".join(draw.choices(syllables, k=3)) for _ in range(400))
    text, other = make(), make()[::-1]
    edits = [text, text[:-50] + other[:50], text[:-1_000] + other[:1_000], other, None]
    rows = [(i, bucket_digest.digest(text), bucket_digest.digest(t) if t else None) for i, t in enumerate(edits)]
    found = spark.createDataFrame(rows, "i int, a string, b string").orderBy("i").select(
        bucket_digest.likeness("a", "b").alias("there"), bucket_digest.likeness("b", "a").alias("back")).collect()
    there = [r["there"] for r in found]
    assert there == [r["back"] for r in found] and there[4] is None
    assert 1 == there[0] > there[1] > there[2] > there[3] >= 0
    assert there[:4] == [brute_likeness(a, b) for _, a, b in rows[:4]]


def brute_likeness(left, right):
    levels = [[int(d, 16) >> shift & 3 for d in side[:-2] for shift in (2, 0)] for side in (left, right)]
    apart = sum(abs(a - b) for a, b in zip(*levels)) + 16 * abs(int(left[-2:], 16) - int(right[-2:], 16))
    return 1 - min(apart / 320, 1)


def brute_codes(whole, parts, entries, rounds):
    width = whole.shape[1] // parts
    cut = whole.reshape(len(whole), parts, width)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest(p):
        apart = ((cut[:, p, None] - books[p][None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        for p in range(parts):
            codes = nearest(p)[0]
            for e in set(codes.tolist()):
                books[p, e] = cut[codes == e, p].sum(0) // (codes == e).sum()
    final = [nearest(p) for p in range(parts)]
    return np.stack([c for c, _ in final], 1), sum(e for _, e in final), books


@pytest.mark.parametrize("count, entries, rounds", [(1, 8, 2), (5, 8, 3), (900, 40, 6)])
def test_codes_equal_plain_rounds(spark, count, entries, rounds):
    draw = np.random.default_rng(count)
    centres = draw.standard_normal((12, 8))
    vectors = centres[draw.integers(0, 12, count)] + 0.2 * draw.standard_normal((count, 8))
    vectors[count // 2:2 * count // 3] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(-1, None, "", 1), (-2, [float("inf")] * 8, "", 1), (-3, [None] * 8, "", 1), (-4, [], "", 1)]
    rows += [(-5, [1.0] * 9, "", 1)] if count > 1 else []
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string, error int").repartition(4)
    found, books = vector_codes.encode_vectors(table, parts=2, entries=entries, rounds=rounds)
    got = {r["row"]["vec_id"]: (r["codes"], r["error"]) for r in found.collect()}
    codes, error, expected = brute_codes(np.floor(vectors * 1024).astype(int), 2, entries, rounds)
    assert got == {i: (codes[i].tolist(), error[i]) for i in range(count)}
    assert (books.entries == expected).all()
    assert np.abs(books.decode(codes) - vectors).max() < 3


def test_codes_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found, books = vector_codes.encode_vectors(table)
    assert found.count() == 0 and books is None and found.columns == ["row", "codes", "error"]


def test_bounds_spare_most_distances():
    draw = np.random.default_rng(1)
    book = draw.integers(-1_000, 1_000, (64, 4))
    part = book[draw.integers(0, 64, 2_000)] + draw.integers(-40, 40, (2_000, 4))
    near, _, bounds = vector_codes.scan_all(part, book, 8)
    shift = draw.integers(-5, 6, book.shape)
    moved = np.ceil(np.sqrt((shift ** 2).sum(1))).astype(int)
    again, bounds, own, needed = vector_codes.assign_part(part, book + shift, moved, near, bounds)
    apart = ((part[:, None] - (book + shift)[None]) ** 2).sum(2)
    assert (again[:, 0] == apart.argmin(1)).all() and (own == apart.min(1)).all()
    assert (needed == 0).mean() > 0.8
    ranked = np.take_along_axis(apart, again[:, 1:], 1)
    assert (bounds[:, :8] ** 2 <= ranked).all()
