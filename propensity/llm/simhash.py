"""SimHash near-copy groups by a generalised pigeonhole search.

Each text becomes a 64-bit fingerprint of its word shingles.  Two fingerprints
link when they differ in at most ``max_distance`` bits; linked texts form
groups.  The search never compares all fingerprints with each other:

1. Bits that tend to agree are gathered into the same part, so that the other
   parts stay selective.
2. Each part gets its own threshold.  If the thresholds ``t_i`` satisfy
   ``sum(t_i + 1) = max_distance + 1``, two fingerprints within the distance
   are within ``t_i`` bits on at least one part: no link can be missed.  A
   dynamic program picks the thresholds with the fewest expected comparisons.
3. A part with threshold ``t`` emits one key per choice of ``t`` ignored bits;
   fingerprints sharing a key are compared on all 64 bits.

Equal fingerprints are folded into one before the search.  A key shared by very
many fingerprints is cut into blocks, and pairs of blocks are compared by
separate tasks; each returns only a spanning forest of the links it finds, never
all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from propensity.llm.components import connected_components
from propensity.sources.tables import materialize

BITS = 64
#: Fingerprints looked at when bits are grouped and comparisons estimated.
PLAN_SAMPLE = 1024
#: Fingerprints of one key that a single task compares with each other.
BLOCK = 4096


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a UTF-8 text.

    ASCII letters are lower-cased; words are separated by ASCII white space.  A
    bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.
    A text with fewer words than a shingle is one shingle; one without words
    (null, empty or blank) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist())],
                      dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at: at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(set_bits.view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 4) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a signed long holding the 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("binary")).alias("fingerprint"))


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bit positions into ``parts`` groups, strongly correlated bits together.

    ``bits`` is a 0/1 matrix, one row per sampled fingerprint.  Each group starts
    from the lowest free bit and takes the free bits most correlated with it.
    """
    if len(bits) > 1:
        centred = bits - bits.mean(axis=0)
        scale = np.sqrt((centred ** 2).sum(axis=0))
        scale[scale == 0] = 1
        related = np.abs(centred.T @ centred) / np.outer(scale, scale)
    else:
        related = np.zeros((BITS, BITS))
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size = math.ceil(len(free) / left)
        group = [free.pop(0)]
        while len(group) < size:
            nearest = max(free, key=lambda b: (related[b, group].mean(), -b))
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds ``t_i >= -1`` with ``sum(t_i + 1) = total`` and the least summed cost.

    ``costs[i][t]`` is the cost of threshold ``t`` on part ``i``; -1 skips the part at no cost.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t in range(-1, min(len(cost), total - used)):
                price = so_far + (cost[t] if t >= 0 else 0.0)
                key = used + t + 1
                if key not in reached or price < reached[key][0]:
                    reached[key] = (price, [*chosen, t])
        best = reached
    return best[total][1]


def plan_search(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """``(bit positions, threshold)`` of the parts to probe, for ``rows`` distinct fingerprints.

    The expected comparisons of a part come from the distances between sampled
    fingerprints on its bits, scaled to all rows; each emitted key adds its own cost.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    chosen: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(1, max_distance + 2):
        groups, costs = group_bits(bits, parts), []
        for group in groups:
            own = bits[:, group]
            apart = own.sum(1)[:, None] + own.sum(1)[None] - 2 * own @ own.T
            near = np.bincount(np.rint(apart[np.triu_indices(len(own), 1)]).astype(int), minlength=len(group) + 1)
            pairs = max(1, near.sum())
            cost = []
            for t in range(min(max_distance, len(group)) + 1):
                keys = math.comb(len(group), t)
                # The sample sees no rare agreement; bits set by chance give its floor.
                share = max(near[: t + 1].sum() / pairs,
                            sum(math.comb(len(group), d) for d in range(t + 1)) / 2.0 ** len(group))
                cost.append(share * rows * rows / 2 + 40.0 * keys * rows)
            costs.append(cost)
        thresholds = allot_thresholds(costs, max_distance + 1)
        price = sum(c[t] for c, t in zip(costs, thresholds) if t >= 0)
        if price < chosen[0]:
            chosen = (price, [(g, t) for g, t in zip(groups, thresholds) if t >= 0])
    return chosen[1]


def _masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """One 64-bit mask per key: a part's bits without one choice of ignored bits."""
    masks = []
    for group, threshold in plan:
        for ignored in combinations(group, threshold):
            masks.append(sum(1 << b for b in group if b not in ignored))
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def links_between(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two blocks (or within one, if they are the same).

    Works from one unvisited fingerprint to its neighbours, so each is compared
    once with the other block; only links that reach a new fingerprint are kept.
    """
    same = left is right
    nodes = left if same else np.concatenate([left, right])
    side = np.zeros(len(nodes), bool)
    side[len(left):] = True
    fresh = np.ones(len(nodes), bool)
    a, b = [], []
    for root in range(len(nodes)):
        if not fresh[root]:
            continue
        fresh[root] = False
        stack = [root]
        while stack:
            at = stack.pop()
            rest = np.flatnonzero(fresh if same else fresh & (side != side[at]))
            if not len(rest):
                continue
            found = rest[np.bitwise_count(nodes[rest] ^ nodes[at]) <= max_distance]
            if len(found):
                fresh[found] = False
                a.append(np.full(len(found), nodes[at]))
                b.append(nodes[found])
                stack.extend(found.tolist())
    if not a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate(a), np.concatenate(b)


def _compare_sorted(max_distance: int):
    """Compare the fingerprints of each key in batches sorted by key and block."""

    def forest(keys: np.ndarray, prints: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = np.concatenate(([0], cuts))
        sizes = np.diff(np.concatenate((starts, [len(keys)])))
        small = np.repeat(sizes <= 16, sizes)
        for shift in range(1, 16):  # keys shared by few: all rows at once, one distance in the order at a time
            if not (sizes > shift).any():
                break
            near = ((keys[shift:] == keys[:-shift]) & small[shift:]
                    & (np.bitwise_count(prints[shift:] ^ prints[:-shift]) <= max_distance))
            yield prints[:-shift][near], prints[shift:][near]
        for at, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            block, other = prints[at: at + size], second[at: at + size]
            if other.any():
                yield links_between(block[~other], block[other], max_distance)
            else:
                yield links_between(block, block, max_distance)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["key"].iloc[-1]
            if held and held[-1]["key"].iloc[-1] == last and batch["key"].iloc[0] == last:
                held.append(batch)  # the key goes on; its size is bounded by two blocks
                continue
            open_from = int(np.argmax(batch["key"].to_numpy() == last))
            whole = pd.concat([*held, batch.iloc[:open_from]])
            held = [batch.iloc[open_from:]]
            yield from emit(whole)
        if held:
            yield from emit(pd.concat(held))

    def emit(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            for a, b in forest(rows["key"].to_numpy(), prints, rows["second"].to_numpy(bool)):
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def near_links(prints: DataFrame, max_distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that join the same groups as all pairs within ``max_distance`` bits.

    ``prints`` holds distinct, non-null ``fingerprint`` values.
    """
    spark = prints.sparkSession
    rows = prints.count()
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint", F.lit(7))).limit(PLAN_SAMPLE).collect()]
    if rows < 2:
        return spark.createDataFrame([], "a long, b long")
    masks = _masks(plan_search(np.array(sample, np.int64).view(np.uint64), rows, max_distance))
    mask_array = F.array(*[F.lit(_signed(m)) for m in masks])
    keyed = prints.select("fingerprint", F.posexplode(mask_array).alias("part", "mask")).select(
        "fingerprint", F.xxhash64("part", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    crowded = (keyed.groupBy("key").count().where(F.col("count") > block)
               .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    crowded = materialize(crowded, "simhash-crowded")
    if crowded.isEmpty():
        dealt = keyed.select("key", "fingerprint", F.lit(False).alias("second"))
    else:
        # A crowded key becomes one key per pair of its blocks; a row joins every pair its block is in.
        own = F.pmod(F.xxhash64("fingerprint", F.lit(11)), F.col("blocks")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own > other).alias("second")))
        split = (keyed.join(crowded, "key").select("key", "fingerprint", F.explode(pairs).alias("p"))
                 .select(F.xxhash64("key", "p.low", "p.high").alias("key"), "fingerprint", "p.second"))
        dealt = keyed.join(crowded, "key", "left_anti").select("key", "fingerprint", F.lit(False).alias("second"))
        dealt = dealt.unionByName(split)
    ordered = dealt.repartition("key").sortWithinPartitions("key", "second")
    return ordered.mapInPandas(_compare_sorted(max_distance), "a long, b long")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                     max_distance: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` bits, the row's own id included.  Null and blank texts have
    fingerprint 0, which links like any other.  Rows that share an id each get a
    row; a row with a null id gets a group like any other, but its id never names
    one unless the group has no other.  Further columns of ``docs`` are ignored.
    """
    prints = materialize(with_fingerprints(docs, id_col, text_col, shingle_words), "simhash-prints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")
