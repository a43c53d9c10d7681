"""Exact ranked lexical search of many queries at once, over vectors of word impacts.

A document is a vector of impacts: for each word, how much its occurrences say, given the document's length.  A
query is a vector of word weights, and the score is their product.  Only words of the queries
are kept, so the impact table is small.

Each task orders its documents by the length of their vectors and cuts them into buckets.  For a query whose best
documents so far set a bar, a bucket is skipped if even a vector of its greatest length could not reach the bar
(Cauchy-Schwarz).  Within a bucket the query's heaviest words are added up first, and a document goes on only if its
sum and a bound on the remaining coordinates can reach the bar.  The rest is scored exactly, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from propensity.llm.byte_words import words
from propensity.sources.tables import materialize

#: Queries answered in one pass over the documents, and the bytes of their texts.
QUERY_ROWS, QUERY_BYTES = 2_048, 8_000_000
#: Documents in a bucket.
BUCKET = 2_048
#: Words of a query that are added up before documents are dropped.
FOCUS = 8


def count_words(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, counts)``: the words of each document in all, and the known ones with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                found: Counter[int | None] = Counter()
                total = 0
                for some in words(text.as_py() or b""):
                    total += len(some)
                    found.update(map(vocabulary.get, some))
                found.pop(None, None)
                totals.append(total)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], names=["id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<long>")


class Bucket:
    """Documents with vectors of similar length, for scoring one query after another."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """``rows``, ``terms`` and ``impacts`` list the coordinates, row by row."""
        self.ids, self.norms = ids, norms
        self.starts = np.searchsorted(rows, np.arange(len(ids) + 1))
        self.terms, self.impacts = terms, impacts
        order = np.argsort(terms, kind="stable")
        self.rows, self.by_term = rows[order], impacts[order]
        self.heads = {}
        if len(order):
            own = terms[order]
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            self.heads = {int(own[a]): (a, b) for a, b in zip(first, [*first[1:], len(own)])}

    def candidates(self, query: list[int], weights: np.ndarray, bar: int) -> np.ndarray:
        """Documents whose score may reach ``bar``; ``query`` lists its words, heaviest first."""
        part, square = np.zeros((2, len(self.ids)))
        for term in query[:FOCUS]:
            if term in self.heads:
                at = slice(*self.heads[term])
                part[self.rows[at]] += weights[term] * self.by_term[at]
                square[self.rows[at]] += weights[term] * self.by_term[at] ** 2.0
        left = math.sqrt(weights[query[FOCUS:]].sum())
        reach = part + left * np.sqrt(np.maximum(self.norms ** 2 - square, 0) + 1e-9 * self.norms ** 2)
        return np.flatnonzero(reach * (1 + 1e-9) >= bar)

    def scores(self, chosen: np.ndarray, own_weights: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents; ``own_weights`` is zero for words outside the query."""
        sizes = self.starts[chosen + 1] - self.starts[chosen]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[chosen] - ends + sizes, sizes)
        sums = np.concatenate(([0], np.cumsum(own_weights[self.terms[at]] * self.impacts[at])))
        return sums[ends] - sums[ends - sizes]


def buckets(ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, weights: np.ndarray) -> Iterator[Bucket]:
    """Documents in buckets, those with the longest vectors first.

    Each coordinate is scaled by the root of its word's weight, and the query's the other way round, which leaves the score
    as it is and keeps frequent words from making every vector long.
    """
    rows = np.repeat(np.arange(len(ids)), sizes)
    norms = np.sqrt(np.bincount(rows, weights[terms] * impacts.astype(np.float64) ** 2, len(ids)))
    place = np.empty(len(ids), np.int64)
    place[np.argsort(-norms, kind="stable")] = np.arange(len(ids))
    order = np.argsort(place[rows], kind="stable")
    rows, terms, impacts = place[rows][order], terms[order], impacts[order]
    back = np.argsort(place)
    for at in range(0, len(ids), BUCKET):
        own = back[at:at + BUCKET]
        inside = slice(*np.searchsorted(rows, [at, at + len(own)]))
        yield Bucket(ids[own], norms[own], rows[inside] - at, terms[inside], impacts[inside])


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _search_block(docs: DataFrame, queries: list[tuple[int | None, bytes]], top: int, id_col: str, text_col: str) -> DataFrame:
    """``(number, id, score)``: each task's best documents for each query, by its place in the list."""
    asked = [sorted({w for some in words(text) for w in some}) for _, text in queries]
    vocabulary = {w: i for i, w in enumerate(sorted({w for own in asked for w in own}))}
    counted = materialize(count_words(docs, id_col, text_col, vocabulary), "search-impacts").where("n > 0")
    totals = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
    n_docs, n_words = totals["docs"], totals["words"] or 1
    weights = np.zeros(max(1, len(vocabulary)), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    query_terms = [sorted((t for t in map(vocabulary.get, own) if weights[t]), key=lambda t: (-weights[t], t)) for own in asked]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(query_terms)
        own_weights = np.zeros_like(weights)
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
            terms, counts = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            length = 50 + 50 * batch["n"].to_numpy(zero_copy_only=False) * n_docs // n_words
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, sizes))
            for bucket in buckets(batch["id"].to_numpy(zero_copy_only=False), sizes, terms, impacts, weights):
                for number, query in enumerate(query_terms):
                    scores, ids = best[number]
                    bar = int(scores[-1]) if len(scores) == top else 1
                    if not query or math.sqrt(weights[query].sum()) * bucket.norms[0] * (1 + 1e-9) < bar:
                        continue
                    chosen = bucket.candidates(query, weights, bar)
                    if len(chosen):
                        own_weights[query] = weights[query]
                        exact = bucket.scores(chosen, own_weights)
                        own_weights[query] = 0
                        enough = exact >= bar
                        best[number] = _best(np.concatenate([scores, exact[enough]]),
                                             np.concatenate([ids, bucket.ids[chosen[enough]]]), top)
        numbers = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for _, ids in best])
        yield pa.RecordBatch.from_pydict({"number": numbers, "id": np.concatenate([nothing, *(ids for _, ids in best)]),
                                          "score": np.concatenate([nothing, *(scores for scores, _ in best)])})

    return counted.where("id is not null").select("id", "n", "terms", "counts").mapInArrow(rank, "number int, id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``top`` documents with a score above 0, best first.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.  Rare words
    weigh more, repeated ones add less each time, and long documents count less (BM25 with whole-number steps).  Equal scores go to
    the smaller id.  A query's words count once each.

    Null and empty texts have no words, so such documents are never found and such queries find nothing.  A document
    without an id counts in the statistics but is not returned.  Repeated documents are each returned; queries that agree in
    id and text count as one.  Further columns are ignored.

    Queries are taken in blocks of bounded size, each in one pass over the documents.
    """
    asked = queries.select(F.col(query_id_col).cast("long").alias("query_id"),
                           F.coalesce(F.col(query_text_col), F.lit("")).cast("binary").alias("text")).distinct()
    size = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-size[0] // QUERY_ROWS), -(-size[1] // QUERY_BYTES))
    found = []
    for block in range(blocks):
        own = sorted(((r["query_id"], bytes(r["text"])) for r in asked.where(
            F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()), key=str)
        names = docs.sparkSession.createDataFrame([(i, q) for i, (q, _) in enumerate(own)], "number int, query_id long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        ranked = (_search_block(docs, own, top, id_col, text_col).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= top))
        found.append(ranked.join(F.broadcast(names), "number").select("query_id", "rank", "id", "score"))
    return reduce(DataFrame.unionByName, found)
