"""Toxicity scores learned from document labels alone.

Only whole documents are labelled, yet toxicity sits in single sentences.  So the
model scores sentences and combines them by noisy-or: a document is clean only if
every sentence is, ``P(toxic) = 1 - prod(1 - p_sentence)``.  Training fits the
sentence model to the document labels through that formula; afterwards the sentence
scores point at the offending passages.

A sentence's score is a logistic function of the marked words it holds.  The marked
words are those whose presence differs most between toxic and clean documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from propensity.sources.tables import materialize

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each marked word, and the log-odds of a sentence without any."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -12.0


def marked_words(text: str, words: dict | set) -> tuple[int, list[tuple[int, int, list[str]]]]:
    """The number of sentences with a word, and ``(start, end, marked words)`` of those with marked ones."""
    count, found = 0, []
    for match in _SENTENCE.finditer(text):
        own = set(_WORD.findall(match[0].lower()))
        if own:
            count += 1
            if marked := own & words.keys() if isinstance(words, dict) else own & words:
                found.append((match.start(), match.end(), sorted(marked)))
    return count, found


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's score, and ``(start, end, score)`` of each sentence that is likelier toxic than not."""
    count, found = marked_words(text or "", model.weights)
    odds = np.array([model.bias + sum(model.weights[w] for w in words) for _, _, words in found])
    clean = np.logaddexp(0, odds).sum() + (count - len(found)) * np.logaddexp(0, model.bias)
    chances = 1 / (1 + np.exp(-odds))
    return float(-np.expm1(-clean)), [(a, b, float(p)) for (a, b, _), p in zip(found, chances) if p >= 0.5]


def _fit(bags: list[tuple[int, int, list[list[int]]]], words: list[str], steps: int, penalty: float) -> ToxicityModel:
    """Maximise the documents' likelihood by gradient steps with momentum and scaling.

    ``bags`` holds ``(label, sentences, marked word numbers of each sentence with any)``.
    """
    labels = np.array([b[0] for b in bags], float)
    doc = np.array([i for i, b in enumerate(bags) for _ in b[2]], np.int64)
    sizes = np.array([len(s) for b in bags for s in b[2]], np.int64)
    word = np.array([w for b in bags for s in b[2] for w in s], np.int64)
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    plain = np.array([b[1] - len(b[2]) for b in bags], float)
    values = np.append(np.zeros(len(words)), -5.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        odds = values[-1] + np.bincount(sentence, values[word], len(sizes))
        clean = np.bincount(doc, np.logaddexp(0, odds), len(bags)) + plain * np.logaddexp(0, values[-1])
        pull = 1 - labels / -np.expm1(-np.maximum(clean, 1e-9))  # of each document on its summed sentence terms
        chance, base = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-values[-1]))
        slope = np.append(np.bincount(word, (pull[doc] * chance)[sentence], len(words)) + penalty * values[:-1],
                          (pull[doc] * chance).sum() + base * (pull * plain).sum()) / len(bags)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(words, values[:-1].tolist())), float(values[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_documents: int = 20_000, steps: int = 300, penalty: float = 0.02) -> ToxicityModel:
    """Fit the model on labelled documents.

    At most ``max_documents`` labelled rows are used, picked by a hash of their id.  ``labels`` holds ``id_col`` and ``label_col`` (0 or 1); rows with a
    null in either are ignored.  Without both toxic and clean texts the result is a model that
    finds every text clean.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_documents))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = materialize(texts.join(F.broadcast(chosen), "id").select("label", "text"), "toxicity-sample")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel()

    def word_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [(w, label) for text, label in zip(batch["text"], batch["label"])
                   for w in set(_WORD.findall(text.lower()))]
            yield pd.DataFrame(own, columns=["word", "label"]).groupby("word", as_index=False)["label"].agg(
                toxic="sum", docs="count")

    toxic, clean = F.sum("toxic"), F.sum("docs") - F.sum("toxic")
    lift = F.log((toxic + 0.5) / (totals[1] + 1)) - F.log((clean + 0.5) / (totals[0] + 1))
    spread = F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    words = [r["word"] for r in sample.mapInPandas(word_labels, "word string, toxic long, docs long")
             .groupBy("word").agg((lift / spread).alias("z"), F.sum("docs").alias("docs"))
             .where("docs >= 4 and z > 2.5").orderBy(F.desc("z"), "word").collect()]
    numbers = {w: i for i, w in enumerate(words)}

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marked = [marked_words(t, numbers) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "sentences": [m[0] for m in marked],
                                "marked": [[[numbers[w] for w in s[2]] for s in m[1]] for m in marked]})

    rows = sample.mapInPandas(bags, "label int, sentences int, marked array<array<int>>").collect()
    return _fit([tuple(r) for r in rows], words, steps, penalty)


def toxicity_column(text, model: ToxicityModel):
    """Column ``struct(score, sentences)`` for a text column.

    ``sentences`` lists start, end and score of the offending sentences, as character positions.  A null, empty or
    wordless text scores 0.
    """

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [score_text(t, model) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in found],
                             "sentences": [[{"start": a, "end": b, "score": p} for a, b, p in own]
                                           for _, own in found]})

    return scored(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, sentences)`` of every row; see ``toxicity_column``.  Further columns of ``docs`` are ignored."""
    scored = docs.select(F.col(id_col).alias("id"), toxicity_column(F.col(text_col), model).alias("found"))
    return scored.select("id", "found.score", "found.sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    return docs.where(toxicity_column(F.col(text_col), model)["score"] < threshold)
