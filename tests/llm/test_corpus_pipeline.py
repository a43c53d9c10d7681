"""The stages of the corpus pipeline, one by one and together.  All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, row int, number string, statistics double, id string"
STAGES = dict(corpus_pipeline.STAGES)


def sentence(draw, words=40):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd rows and columns that clash with names the stages use, and labels for some."""
    draw, path = random.Random(3), tmp_path_factory.mktemp("corpus")
    clean = [sentence(draw) for _ in range(60)]
    toxic = [f"{sentence(draw, 20)}. you grubwort are a snivelfink. {sentence(draw, 20)}" for _ in range(40)]
    texts = clean + toxic + [None, "", "too short"]
    rows = [(i, t, "en" if i % 3 else None, 1, "x", 0.5, "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(60 <= i < 100), int(i < 100)) for i in range(len(texts))] + [(None, 1, 1), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_near_copies_leave_one_row_of_each_group(spark, folder):
    draw = random.Random(4)
    a, b, c = (sentence(draw, 300) for _ in range(3))
    near = a + " more"
    rows = [(1, a), (2, a), (2, c), (None, a), (1, a), (3, b), (3, b), (4, near), (None, b), (None, "alone here"), (9, None),
            (10, "")]
    docs = spark.createDataFrame([(i, t, None, 1, "x", 0.5, "y") for i, t in rows], SCHEMA).repartition(3)
    kept = STAGES["near copies"](spark, docs, folder)
    assert kept.schema == docs.schema
    # Document 2 has a second text of its own, which stays.
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(
        [(1, a), (2, c), (3, b), (None, "alone here"), (9, None)])


def test_toxic_and_junk_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = STAGES["toxicity"](spark, docs, folder)
    assert clean.schema == docs.schema
    assert {r["doc_id"] for r in clean.collect()} == {*range(60), 100, 101, 102}
    good = STAGES["quality rules"](spark, clean, folder)
    assert good.schema == docs.schema
    assert {r["doc_id"] for r in good.collect()} == set(range(60))


def test_empty_tables_pass_every_stage(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_whole_run_packs_what_the_filters_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} == set(range(60))
    tokens = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert sum(p["length"] for p in pieces) == sum(tokens.values())
