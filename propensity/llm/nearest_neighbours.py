"""Approximate nearest neighbours by an adaptive scan over the dimensions.

Vectors are dealt into lists around k-means centres, and a query looks only into
the lists with the nearest centres.  Within a list, vectors lie as blocks of columns
after a random rotation, which spreads every distance evenly over the dimensions.
A scan adds up partial distances block by block.  After each block a hypothesis test asks
whether the full distance can still be under the query's best so far, and abandons the
candidates for which that is unlikely.  Survivors are measured exactly on the
original vectors.

Centres, and the number of lists a query needs for the wanted recall, come from a bounded
sample; every vector is indexed.  A list with many vectors, or many queries, is cut into
portions, so no task grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from propensity.sources.tables import materialize

#: Numbers (rows times dimensions) of one list's vectors that one task scans, and as many for its queries.
PORTION = 1 << 19
#: Columns added between two tests.
COLUMNS = 16
#: How many standard errors a partial distance may exceed its expected share.
TOLERANCE = 2.1


@dataclass(frozen=True)
class ListIndex:
    """Centres of the lists, the rotation, and how many lists a query probes."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None] - 2 * a @ b.T, 0)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows with an id and a finite, non-zero vector without nulls."""
    vector = F.col("vector")
    return (vectors.select(F.col(id_col).cast("long").alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                   & F.exists(vector, lambda x: x != 0)))


def fit_lists(vectors: DataFrame, neighbours: int, max_sample: int = 16_384, max_lists: int = 1_024,
              recall: float = 0.97, seed: int = 7) -> ListIndex | None:
    """Centres from at most ``max_sample`` rows of ``(id, vector)``; None if there are no vectors.

    Vectors must have the length that is most frequent in the sample.  The number of probed lists is the smallest
    that finds ``recall`` of the true neighbours within the sample.
    """
    rows = vectors.count()
    ordered = vectors.orderBy(F.xxhash64("id"), "id").limit(max_sample).collect()
    drawn = [vector for _, vector in dict.fromkeys((r["id"], tuple(r["vector"])) for r in ordered)]
    if not drawn:
        return None
    lengths = np.bincount([len(v) for v in drawn])
    sample = np.array([v for v in drawn if len(v) == lengths.argmax()])
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    centres = np.unique(sample, axis=0)
    count = max(1, min(max_lists, int(rows ** 0.5 / 2), len(centres) // 8))
    centres = centres[random.choice(len(centres), count, replace=False)]
    for _ in range(8):
        nearest = _squares(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    nearest = _squares(sample, centres).argmin(1)
    asked = sample[:: max(1, len(sample) // 256)]
    near = np.argsort(_squares(asked, sample), axis=1, kind="stable")[:, 1: neighbours + 1]
    places = np.argsort(np.argsort(_squares(asked, centres), axis=1), axis=1)
    needed = np.take_along_axis(places, nearest[near], axis=1) + 1
    probes = int(np.quantile(needed, recall, method="higher")) if needed.size else 1
    return ListIndex(centres, rotation, probes)


def scan_list(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, rotation: np.ndarray,
              neighbours: int) -> list[tuple[int, int, float]]:
    """Up to ``neighbours`` nearest vectors of one list for each query: ``(query id, id, distance)``.

    A query's own id is no candidate, and rows that agree in id and vector count as one.  Equal distances are decided by the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if (ids[1:] == ids[:-1]).any():
        fresh = ~pd.DataFrame(vectors).assign(id=ids).duplicated().to_numpy()
        ids, vectors = ids[fresh], vectors[fresh]
    turned, asked, width = vectors @ rotation, queries @ rotation, vectors.shape[1]
    blocks = [np.ascontiguousarray(turned[:, at: at + COLUMNS]) for at in range(0, width, COLUMNS)]
    found = []
    for query, original, query_id in zip(asked, queries, query_ids):
        alive = np.flatnonzero(ids != query_id)
        if not len(alive):
            continue
        partial = ((blocks[0][alive] - query[:COLUMNS]) ** 2).sum(1)
        # The most promising candidates are measured first; the worst of them sets the bar.
        first = alive[np.argsort(partial, kind="stable")[:neighbours]]
        bar = ((vectors[first] - original) ** 2).sum(1).max() if len(first) == neighbours else np.inf
        for number, block in enumerate(blocks):
            seen = min(width, (number + 1) * COLUMNS)
            if number:
                partial = partial + ((block[alive] - query[seen - block.shape[1]: seen]) ** 2).sum(1)
            slack = (1 + TOLERANCE / seen ** 0.5) ** 2 if seen < width else 1.0
            stays = partial <= bar * slack * seen / width + 1e-9 * (1 + bar if bar < np.inf else 1)
            alive, partial = alive[stays], partial[stays]
        alive = np.union1d(alive, first)
        distance = np.sqrt(((vectors[alive] - original) ** 2).sum(1))
        best = np.lexsort((ids[alive], distance))[:neighbours]
        found += zip([query_id] * len(best), ids[alive[best]], distance[best])
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", index: ListIndex | None = None) -> DataFrame:
    """``(query_id, rank, id, score)``: each query's nearest vectors found, by Euclidean distance.

    Ranks start at 1; equal distances go to the smaller id.  A row is no neighbour of a query with its own id.
    Vectors that are null, zero, of another length than most, or hold null or non-finite numbers take no part, nor do rows with a null id.
    Rows that share an id and a vector count as one.  Further columns are ignored; without vectors the result is empty.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    index = index or fit_lists(rows, neighbours)
    result = "query_id long, id long, score double"
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    width, centres, rotation = index.centres.shape[1], index.centres, index.rotation
    rows, asked = rows.where(F.size("vector") == width), asked.where(F.size("vector") == width)

    @F.pandas_udf("int")
    def own_list(batch: pd.Series) -> pd.Series:
        return pd.Series(_squares(np.stack(batch), centres).argmin(1).astype(np.int32) if len(batch) else [], dtype="int32")

    listed = materialize(rows.withColumn("list", own_list("vector")), "neighbour-lists")
    counted = listed.groupBy("list").agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids")).collect()
    sizes, different = ({r["list"]: r[name] for r in counted} for name in ("rows", "ids"))
    filled = np.array([different.get(i, 0) for i in range(len(centres))])

    @F.pandas_udf("array<int>")
    def probed(batch: pd.Series) -> pd.Series:
        out = []
        for near in np.argsort(_squares(np.stack(batch), centres), axis=1, kind="stable") if len(batch) else []:
            # At least as many lists as hold enough candidates.
            enough = int(np.searchsorted(np.cumsum(filled[near]), neighbours + 1)) + 1
            out.append([int(i) for i in near[: max(index.probes, enough)] if filled[i]])
        return pd.Series(out, dtype=object)

    probes = materialize(asked.withColumn("list", F.explode(probed("vector"))), "neighbour-probes")
    asked_sizes = {r["list"]: r["count"] for r in probes.groupBy("list").count().collect()}
    portion = max(1, PORTION // width)

    def portions(counts: dict[int, int]) -> F.Column:
        each = F.create_map(*[F.lit(x) for i in range(len(centres)) for x in (i, -(-counts.get(i, 1) // portion))])
        return each[F.col("list")]

    def dealt(side: DataFrame, own: dict, other: dict, own_name: str, other_name: str) -> DataFrame:
        """Each row goes to its own portion of the list, once for each portion of the other side."""
        return (side.withColumn(own_name, F.pmod(F.xxhash64("id"), portions(own)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), portions(other) - 1))))

    keys = ["list", "portion", "slice"]
    candidates = dealt(listed, sizes, asked_sizes, "portion", "slice").groupBy(*keys)
    questions = dealt(probes, asked_sizes, sizes, "slice", "portion").groupBy(*keys)

    def search(own: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(questions):
            found = scan_list(own["id"].to_numpy(), np.stack(own["vector"]), np.stack(questions["vector"]),
                              questions["id"].to_numpy(), rotation, neighbours)
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (candidates.cogroup(questions).applyInPandas(search, result).distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "id", "score"))
