"""Text operators against brute force, libraries and round trips.  All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from propensity.llm import (license_scan, merge_pieces, packing, quality_rules, simhash, token_counts, toxicity)
from propensity.llm.license_texts import LICENSE_TEXTS

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c", "a" * 5_000, " " * 5_000, "x y " * 3_000, "²½ Ⅷ 中文 \x00\t\r\n  é",
             "<|endoftext|> hi <|endoftext|>", "▁ a▁▁b", "don't I'LL  'S", "dup line\ndup line\n \nother line here"]
SCHEMA = "doc_id long, text string, id string, row int, score double"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a null id, and columns that clash with names the operators use."""
    draw = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "Epsilon,", "zeta.", "eta\n", "theta#"]
    texts = ODD_TEXTS + [" ".join(draw.choices(words, k=draw.randrange(1, 200))) for _ in range(60)]
    texts += [texts[20], texts[21], texts[22] + " more"]
    rows = [(i, t, "clash", 1, 0.5) for i, t in enumerate(texts)] + [(None, "no id", "clash", 1, 0.5), (3, "\n\n", "x", 1, 0.5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(docs, no_docs, texts, bpe_path):
    library = tokenizers.Tokenizer.from_file(bpe_path)
    expected = sorted((i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                      for i, t in texts)
    got = token_counts.count_tokens(docs, bpe_path).collect()
    assert sorted((r["id"] or -1, r["n_bytes"], r["n_tokens"]) for r in got) == expected
    assert token_counts.count_tokens(no_docs, bpe_path).count() == 0


def test_packing_places_every_token_once(docs, no_docs, texts, bpe_path):
    library = tokenizers.Tokenizer.from_file(bpe_path)
    pieces = packing.pack_documents(docs.where("doc_id is null or doc_id <> 3"), bpe_path, 1).collect()
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = ids[p["id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"]: p["start"] + p["length"]].tobytes())
        by_doc[p["id"]].append((p["start"], p["length"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    del ids[3]
    assert by_doc.keys() == ids.keys()
    for spans, total in [(s, len(ids[i])) for i, s in by_doc.items()] + [(s, 0) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == total or not total and at <= 2048
    assert packing.pack_documents(no_docs, bpe_path, 1).count() == 0


def test_packed_windows_are_full_and_step_groups_even():
    draw = random.Random(1)
    lengths = [int(draw.lognormvariate(6, 1.1)) + 1 for _ in range(5_000)]
    windows, left = packing.pack_lengths(lengths)
    sizes = [sum(n for _, _, n in w) for _, w in windows]
    assert not left and sum(sizes) == sum(lengths)
    assert sum(size != context for (context, _), size in zip(windows, sizes)) <= 1
    cost = defaultdict(lambda: defaultdict(int))
    for (context, window), group in zip(windows, packing.step_groups(windows)):
        cost[context][group] += sum(n * n for _, _, n in window)
    for groups in cost.values():
        assert max(groups.values()) < 1.5 * np.mean(list(groups.values()))


def test_step_groups_hold_equal_tokens(spark, bpe_path, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 30_000)
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(["alpha", "beta", "x1", "é"], k=int(draw.lognormvariate(5, 1.2))))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, bpe_path, 1).toPandas()
    tokens = pieces.groupby(["context_size", "step_group"])["length"].sum()
    for _, groups in tokens.groupby(level=0):
        assert set(groups.sort_index()[:-1]) <= {packing.GROUP_WINDOWS * 2048} and groups.iloc[-1] <= packing.GROUP_WINDOWS * 2048
    assert len(tokens) > 10 and pieces["length"].sum() == pieces.drop_duplicates("id")["doc_tokens"].sum()


def test_long_words_are_counted_like_short_ones(bpe_path, monkeypatch):
    library, merges = tokenizers.Tokenizer.from_file(bpe_path), token_counts.load_merges(bpe_path)
    draw = random.Random(7)
    long = "".join(draw.choices("etaoinshrdlu", k=50_000))
    assert merges.count([long, "a" * 9_999]) == [len(library.encode(t).ids) for t in (long, "a" * 9_999)]
    assert not any(len(t) > token_counts.LONGEST_REMEMBERED for t in merges.known)
    monkeypatch.setattr(token_counts, "LONG", 3)
    for letters in ("ab", "aaabcing", "é中 "):
        texts = ["".join(draw.choices(letters, k=n)) for n in range(1, 60)]
        assert merges.count(texts) == [len(library.encode(t).ids) for t in texts]


def test_notices_equal_an_exhaustive_search(monkeypatch):
    monkeypatch.setattr(license_scan, "STRETCH", 1_024)
    index = license_scan.TemplateIndex(LICENSE_TEXTS, 0.8, 0.999)
    draw = random.Random(8)
    filler = [f"word{i}" for i in range(500)]
    for _, wording in LICENSE_TEXTS:
        words = wording.split()
        if len(words) > 20:
            words[draw.randrange(len(words))] = "changed"
        place = draw.randrange(3_000)
        text = " ".join([*draw.choices(filler, k=place), *words, *draw.choices(filler, k=3_000 - place)])
        hashes = license_scan.shingle_hashes(text)
        held: dict[str, float] = defaultdict(float)
        for known, own in zip(index.names, index.shingles):
            held[known] = max(held[known], np.isin(own, hashes).mean())
        found = index.scan(text)
        assert bool(found) == (max(held.values()) >= 0.8)
        for notice, share, start, _ in found:
            assert held[notice] >= share >= 0.8 and abs(start - place) < len(words) + 10


def test_fingerprints_equal_a_plain_count(docs, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    found = simhash.near_copy_groups(docs.where("doc_id is not null and doc_id <> 3"), shingle_words=4, max_distance=4).collect()
    expected = {i: plain(t) for i, t in texts if i not in (None, 3)}
    assert {r["id"]: r["fingerprint"] % (1 << 64) for r in found} == expected


def test_merge_dropout_varies_but_decodes(docs, no_docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = merge_pieces.PieceModel(path)
    for _, text in texts:
        if text and merge_pieces.SPACE not in text:
            assert [ids.tolist() for ids in plain.encode_all([text])] == [library.encode(text)]
    words = [f"{merge_pieces.SPACE}{w}" for _, t in texts for w in (t or "").split() if len(w) < merge_pieces.SHORT]
    keys = [i * 0x9E3779B97F4A7C15 % (1 << 64) for i in range(len(words))]
    one_by_one = [plain.segment(w, 0.3, k) for w, k in zip(words, keys)]
    ids, sizes = plain.segment_all(words, 0.3, keys)
    assert [tuple(own.tolist()) for own in np.split(ids, np.cumsum(sizes)[:-1])] == one_by_one
    runs = []
    for seed in (1, 1, 2):
        rows = merge_pieces.encode_texts(docs, path, 0.2, seed).collect()
        assert len(rows) == len(texts) and all(r["restored"] for r in rows)
        runs.append(sorted((r["id"] or -1, tuple(r["pieces"])) for r in rows))
    assert runs[0] == runs[1] != runs[2]
    decoded = merge_pieces.encode_texts(docs, path).select(merge_pieces.decode_pieces(path)("pieces").alias("t"))
    assert Counter(r["t"] for r in decoded.collect()) == Counter(t or "" for _, t in texts)
    assert merge_pieces.encode_texts(no_docs, path).count() == 0


def test_each_occurrence_of_a_word_has_its_own_draw():
    model = merge_pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw, n = random.Random(6), 20_000
    for word in ("international", "counter" * 5, "counter" * 8):  # remembered by skipped turns, partly so, and never
        ids = model.encode_all([" ".join([word] * n)], 0.1, 1, ["7"])[0].tolist()
        starts = [i for i, piece in enumerate(ids) if model.pieces[piece].startswith(merge_pieces.SPACE)] + [len(ids)]
        made = [tuple(ids[a:b]) for a, b in zip(starts, starts[1:])]
        seen = Counter(made)
        expected = Counter(model.segment(merge_pieces.SPACE + word, 0.1, draw.getrandbits(64)) for _ in range(n))
        assert len(made) == n and len(seen) > 20
        assert all(abs(seen[s] - expected[s]) < 0.025 * n for s in seen | expected)
        usual = max(seen, key=seen.get)
        assert abs(sum(a == b == usual for a, b in zip(made, made[1:])) / n - (seen[usual] / n) ** 2) < 0.025


def test_near_copy_groups_equal_all_pairs(spark, docs, no_docs, texts):
    draw = np.random.default_rng(2)
    near = draw.integers(0, 1 << 63, 400, np.uint64)
    for _ in range(3):  # chains and dense groups of near fingerprints
        near = np.concatenate([near, near[:300] ^ (np.uint64(1) << draw.integers(0, 64, 300, np.uint64))])
    near = np.unique(near)
    group = {int(v): i for i, v in enumerate(near)}
    for i, v in enumerate(near):
        for w in near[np.bitwise_count(near ^ v) <= 4]:
            old, new = group[int(w)], group[int(v)]
            if old != new:
                group = {k: new if g == old else g for k, g in group.items()}
    rows = spark.createDataFrame([(int(v),) for v in near.view(np.int64)], "fingerprint long")
    for block in (4096, 8):  # the second cuts crowded keys into blocks
        found = simhash.connected_components(simhash.near_links(rows, 4, block)).collect()
        named = {r["node"] % (1 << 64): r["component"] for r in found}
        pairs = {(group[int(v)], named.get(int(v), int(v))) for v in near}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    got = simhash.near_copy_groups(docs).collect()
    assert len(got) == len(texts)
    blank = {i for i, t in texts if not (t or "").split() or t == " " * 5_000}
    assert {r["component_id"] for r in got if r["id"] in blank} == {0}
    assert simhash.near_copy_groups(no_docs).count() == 0


def test_text_statistics_equal_a_direct_count(docs, no_docs, texts):
    def direct(text):
        words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines),
                len(lines) - len(set(lines)), len(covered))

    got = quality_rules.with_text_statistics(docs).select("row.doc_id", "statistics").collect()
    assert Counter((r["doc_id"], tuple(r["statistics"])) for r in got) == Counter((i, direct(t)) for i, t in texts)
    assert quality_rules.with_text_statistics(no_docs).count() == 0


def test_certified_cutoffs_limit_false_rejections(spark):
    assert quality_rules.most_false_rejections(100, 0.01, 0.05) == -1
    k, n, p = quality_rules.most_false_rejections(2_000, 0.01, 0.05), 2_000, 0.01
    tail = [sum(np.exp(sum(np.log((n - j) / (j + 1)) for j in range(i)) + i * np.log(p) + (n - i) * np.log1p(-p))
                for i in range(m + 1)) for m in (k, k + 1)]
    assert tail[0] <= 0.05 < tail[1]
    good, junk = "plain words that say a thing once and then end here", "# $ % junk | words < > here & there * now ok"
    rows = [(good + str(i), "en", 1) for i in range(900)] + [(junk + str(i), "en", 0) for i in range(300)]
    rows += [(good, "de", 1), (junk, "de", 0), (None, "de", None)]
    measured = quality_rules.with_text_statistics(spark.createDataFrame(rows, "text string, lang string, quality int"))
    measured = measured.select("statistics", F.col("row.lang").alias("stratum"), "row.quality").cache()
    cutoffs = quality_rules.certify_cutoffs(measured)
    assert "symbols" in cutoffs["en"] and cutoffs["de"] == {}
    kept = quality_rules.passes_rules(F.col("statistics"), F.col("stratum"), cutoffs)
    counts = {(r["stratum"], r["quality"]): r["n"] for r in
              measured.where(kept).groupBy("stratum", "quality").agg(F.count("*").alias("n")).collect()}
    assert counts == {("en", 1): 900, ("de", 1): 1, ("de", 0): 1}
    assert quality_rules.certify_cutoffs(measured.limit(0)) == {}


def test_cutoffs_are_certified_among_many_small_strata(spark):
    good, junk = "plain words that say a thing once and then end here", "# $ % junk | words < > here & there * now ok"
    rows = [(good + str(i), "en", 1) for i in range(1_500)] + [(junk + str(i), "en", 0) for i in range(300)]
    rows += [(good, f"tag{i}", 1) for i in range(1_200)]
    measured = quality_rules.with_text_statistics(spark.createDataFrame(rows, "text string, lang string, quality int"))
    measured = measured.select("statistics", F.col("row.lang").alias("stratum"), "row.quality").cache()
    kept = quality_rules.passes_rules(F.col("statistics"), F.col("stratum"), quality_rules.certify_cutoffs(measured))
    assert measured.where(kept).agg(F.count("*"), F.sum("quality")).first() == (2_700, 2_700)


def test_toxicity_finds_the_sentence_and_generalises(spark, docs):
    draw = random.Random(8)
    plain, bad = [f"word{i}" for i in range(60)], ["nasty", "vile", "awful"]
    rows, labels = [], []
    for i in range(600):
        sentences = [" ".join(draw.choices(plain, k=8)) for _ in range(draw.randrange(1, 12))]
        toxic = int(draw.random() < 0.3)
        if toxic:
            sentences.insert(draw.randrange(len(sentences) + 1), f"word1 {draw.choice(bad)} word2")
        rows.append((i, ". ".join(sentences)))
        labels.append((i, toxic))
    frame, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity(frame, marks.where("doc_id < 400"))
    truth = dict(labels)
    for r in toxicity.score_toxicity(frame.where("doc_id >= 400"), model).collect():
        assert (r["score"] >= 0.5) == truth[r["id"]]
        assert len(r["sentences"]) == truth[r["id"]]
        for s in r["sentences"]:
            assert any(w in rows[r["id"]][1][s["start"]: s["end"]] for w in bad)
    untaught = toxicity.train_toxicity(docs, marks.limit(0))
    scores = [r["score"] for r in toxicity.score_toxicity(docs, untaught).collect()]
    assert len(scores) == docs.count() and max(scores) < 0.5 and min(scores) == 0


def test_license_notices_are_found_anywhere(spark, docs):
    draw = random.Random(4)
    filler = [f"word{draw.randrange(500)}" for _ in range(400)]
    rows = [(i, " ".join([*draw.sample(filler, draw.randrange(300)), text, *draw.sample(filler, draw.randrange(300))]))
            for i, (_, text) in enumerate(LICENSE_TEXTS)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), LICENSE_TEXTS).collect()
    for r in found:
        assert [n["license"] for n in r["notices"]] == [LICENSE_TEXTS[r["id"]][0]]
    assert all(r["notices"] == [] for r in license_scan.scan_licenses(docs, LICENSE_TEXTS).collect())


def test_related_licenses_are_told_apart():
    index = license_scan.TemplateIndex(LICENSE_TEXTS, 0.8, 0.999)
    notice = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
        as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
    third = """3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from
        this software without specific prior written permission."""
    line = "This work is licensed under {}."
    for name, text in [
            ("GPL-2.0", line.format("the GNU General Public License, version 2")),
            ("GPL-3.0", line.format("the GNU General Public License, version 3")),
            ("LGPL-2.1", line.format("the GNU Lesser General Public License, version 2.1")),
            ("GPL-2.0", notice.format("General", 2)), ("GPL-3.0", notice.format("General", 3)),
            ("AGPL-3.0", notice.format("Affero General", 3)), ("LGPL-3.0", notice.format("Lesser General", 3)),
            ("LGPL-2.1", notice.format("Lesser General", 2.1).replace("program", "library")),
            ("BSD-2-Clause", bsd.format("")), ("BSD-3-Clause", bsd.format(third.format("the copyright holder"))),
            ("BSD-3-Clause", bsd.format(third.format("Example Inc."))),
            ("BSD-3-Clause", bsd.format(third.format("the University"))),
            ("BSD-4-Clause", bsd.format("""3. All advertising materials mentioning features or use of this software must display the
                following acknowledgement: This product includes software developed by Example Inc. 4.""" + third[2:].format("it"))),
            ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"), ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0"),
            ("CC-BY-NC-4.0", line.format("a Creative Commons Attribution-NonCommercial 4.0 International License")),
            ("CC-BY-NC-SA-4.0", line.format("a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License")),
            ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.")]:
        assert [match[0] for match in index.scan(f"some words before {text} and some after")] == [name], text
