"""Vectors compressed to short codes, with codebooks learned under adaptive distance bounds.

A vector is turned into whole numbers and cut into equal parts.  Each part position has a codebook, and a part is coded
by its codebook's nearest entry.  Codebooks are learned in rounds of k-means.  Between rounds every part keeps its next
nearest entries with ordered lower bounds on their distances, and one outer bound on all others.  Entries move
little from round to round, so after taking the movement off the bounds most parts keep their entry without a look at any other;
the uncertain ones are decided by exact distances in whole numbers.  How many entries a part keeps falls to what the
last round needed.

The parts and their bounds are a stored table that each round rewrites, so a lost executor costs a part of one round.
Only codebooks and their sums pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from propensity.sources.tables import materialize, release

#: Entries with a bound of their own that each part keeps at first.
KEPT = 16
#: Share of the parts whose list of kept entries must have been long enough for it to shrink to that length.
COVERED = 0.95
#: An outer bound where no entry is left outside the list.
_NOTHING = 1 << 30


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are the whole numbers that a code stands for; divided by ``scale`` they are a vector."""

    entries: np.ndarray
    scale: int

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Approximate vectors of codes (one row each), padding included."""
        return self.entries[np.arange(codes.shape[1]), codes].reshape(len(codes), -1) / self.scale


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole square root, rounded down."""
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return root - (root * root > squares)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel().astype(np.int32)))


def _ranked(squares: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``kept + 1`` nearest of the given entries and their squared distances, nearest first, ties to lower index."""
    span = int(entries.max()) + 1
    keys = squares * span + entries
    if keys.shape[1] > kept + 1:
        keys = np.partition(keys, kept, axis=1)[:, :kept + 1]
    keys.sort(axis=1)
    return keys % span, keys // span


def scan_all(part: np.ndarray, book: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest ``kept + 1`` entries of each part, lower bounds for all but the first, and the outer bound (last column).

    All numbers are whole and small enough for a double to hold every sum exactly.
    """
    wide, books = part.astype(np.float64), book.astype(np.float64)
    squares = (wide ** 2).sum(1)[:, None] + (books ** 2).sum(1)[None] - 2 * wide @ books.T
    more = min(kept + 1, len(book) - 1)
    near, distances = _ranked(squares.astype(np.int64), np.arange(len(book))[None], more)
    bounds = _root(distances[:, 1:])
    if more == kept:
        bounds = np.concatenate([bounds, np.full((len(part), 1), _NOTHING)], axis=1)
    return near[:, :kept + 1], distances[:, 0], bounds


def assign_part(part: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign parts anew after the entries have moved.

    ``near`` holds each part's entry and its kept ones, ``bounds`` the lower bounds of the kept ones and the outer
    bound, ``moved`` how far each entry has moved at most.  Returns the same two, the squared distance
    to the assigned entry, and how many kept entries had to be looked at (one more than kept: all entries).
    """
    kept = near.shape[1] - 1
    bounds = bounds - np.concatenate([moved[near[:, 1:]], np.full((len(part), 1), moved.max())], axis=1)
    bounds = np.maximum(np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1], 0)
    own = ((part - book[near[:, 0]]) ** 2).sum(1)
    # Equal distances go to the lower index, so an equal bound is uncertain too.
    needed = (bounds ** 2 <= own[:, None]).sum(1)
    near = near.copy()
    listed = np.flatnonzero((needed > 0) & (needed <= kept))
    if len(listed):
        squares = ((part[listed, None] - book[near[listed]]) ** 2).sum(2)
        near[listed], squares = _ranked(squares, near[listed], kept)
        own[listed] = squares[:, 0]
        bounds[listed, :kept] = np.minimum(_root(squares[:, 1:]), bounds[listed, kept:])
    everything = np.flatnonzero(needed > kept)
    if len(everything):
        near[everything], own[everything], bounds[everything] = scan_all(part[everything], book, kept)
    return near, bounds, own, needed


def whole_vectors(vectors: DataFrame, vector_col: str, parts: int, scale: int) -> tuple[DataFrame, int]:
    """``(row, whole)``: each usable row's other columns and its vector as whole numbers; and how many make a part."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0))
    sizes = usable.groupBy(F.size(vector_col).alias("size")).count()
    length = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    width = -(-length["size"] // parts) if length else 1
    # Squared distances then stay below 2 ** 53, where doubles count exactly.
    most = int((2 ** 51 / width) ** 0.5)
    padded = F.concat(F.transform(vector_col, lambda x: F.greatest(F.lit(-most), F.least(
        F.lit(most), F.floor(x.cast("double") * scale))).cast("int")),
        F.array_repeat(F.lit(0), width * parts - (length["size"] if length else 0)))
    same = usable.where(F.size(vector_col) == (length["size"] if length else 0))
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector_col]
    return same.select(F.struct(*others).alias("row"), padded.alias("whole")), width


def _sums(assigned: DataFrame, parts: int, entries: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Componentwise sums and counts of the parts assigned to each entry: each task adds up its own rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch["whole"], parts * width).astype(np.float64)
            codes = _matrix(batch["near"], -1).reshape(batch.num_rows, parts, -1)[:, :, 0]
            for part in range(parts):
                at = slice(part * entries, (part + 1) * entries)
                total[at, width] += np.bincount(codes[:, part], minlength=entries)
                for i in range(width):
                    total[at, i] += np.bincount(codes[:, part], whole[:, part * width + i], entries).astype(np.int64)
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_pydict({"entry": pa.array(used.astype(np.int32)), "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    partial = assigned.select("whole", "near").mapInArrow(add, "entry int, sums array<long>")
    rows = partial.select("entry", F.posexplode("sums").alias("place", "x")).groupBy("entry", "place").agg(F.sum("x").alias("x"))
    total = np.zeros((parts * entries, width + 1), np.int64)
    for r in rows.collect():
        total[r["entry"], r["place"]] = r["x"]
    return total[:, :width].reshape(parts, entries, width), total[:, width].reshape(parts, entries)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                   entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, Codebooks | None]:
    """``(row, codes, error)`` of every usable row, and the codebooks.

    Components are multiplied by ``scale`` and rounded down.  Codebooks start as the parts of the vectors with the
    ``entries`` smallest ids; each of the ``rounds`` assigns every part to its nearest entry, ties to the lower index,
    and replaces each entry that has parts by their mean, rounded down.  ``codes`` has the final entry of each part,
    ``error`` the squared distance to them in whole numbers, and ``row`` the other columns of the input.

    Vectors that are null, empty, of another length than most, or hold null or non-finite numbers take no part; null ids
    come first.  Repeated rows count each time.  A vector that does not divide evenly is padded with zeros, and numbers too
    large for exact distances (beyond 11,585 at 16 to a part) count as the largest that is not.  Without usable vectors the
    result is empty and has no codebooks.
    """
    rows, width = whole_vectors(vectors, vector_col, parts, scale)
    first = rows.select(F.col(f"row.{id_col}").alias("id"), "whole").orderBy("id", "whole").limit(entries).collect()
    whole_type = ArrayType(IntegerType())
    if not first:
        result = StructType([rows.schema["row"], StructField("codes", whole_type), StructField("error", LongType())])
        return vectors.sparkSession.createDataFrame([], result), None
    books = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    entries = books.shape[1]
    schema = StructType([rows.schema["row"], StructField("whole", whole_type), StructField("near", whole_type),
                         StructField("bounds", whole_type), StructField("needed", whole_type), StructField("error", LongType())])

    def assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, kept: int) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count = batch.num_rows
                if not count:
                    continue
                whole = _matrix(batch["whole"], parts * width).astype(np.int64).reshape(count, parts, width)
                near, bounds = np.zeros((2, count, parts, kept + 1), np.int64)
                needed, error = np.full((count, parts), kept + 1), np.zeros(count, np.int64)
                if moved is not None:
                    old_near = _matrix(batch["near"], -1).astype(np.int64).reshape(count, parts, -1)
                    old_bounds = _matrix(batch["bounds"], -1).astype(np.int64).reshape(count, parts, -1)
                for p in range(parts):
                    if moved is None:
                        near[:, p], own, bounds[:, p] = scan_all(whole[:, p], books[p], kept)
                    else:
                        # A shorter list than before: bounds of what leaves it join the outer one.
                        held = old_bounds[:, p, :kept + 1].copy()
                        held[:, kept] = old_bounds[:, p, kept:].min(1)
                        near[:, p], bounds[:, p], own, needed[:, p] = assign_part(
                            whole[:, p], books[p], moved[p], old_near[:, p, :kept + 1], held)
                    error += own
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["whole"], _lists(near.reshape(count, -1)), _lists(bounds.reshape(count, -1)), _lists(needed),
                     pa.array(error)], names=schema.names)

        return materialize(state.mapInArrow(assign, schema), "vector-codes")

    kept = min(KEPT, entries - 1)
    state = assigned(rows, books, None, kept)
    for turn in range(rounds):
        sums, counts = _sums(state, parts, entries, width)
        new = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
        moved = _root(((new - books) ** 2).sum(2)) + 1
        books, before = new, state
        if turn:
            looked = state.select(F.explode("needed").alias("n")).where(F.col("n") <= kept)
            covered = looked.agg(F.percentile_approx("n", COVERED)).first()[0]
            kept = min(kept, max(1, covered or kept))
        state = assigned(state, books, moved, kept)
        release(before)
    codes = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("near", p * (kept + 1)))
    return state.select("row", codes.alias("codes"), "error"), Codebooks(books, scale)
