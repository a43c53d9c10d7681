"""Token counts of whole texts under a byte-level BPE tokenizer, without encoding them.

Texts are split into pre-tokens, and many pre-tokens are merged at once: their bytes
lie in one ragged array of symbols, and each round merges every sequence's
lowest-ranked pair wherever it occurs, in all sequences simultaneously.  When no
known pair is left, the surviving symbols are the tokens.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

from propensity.llm.byte_tokens import SPLIT_PATTERN, byte_letters, read_byte_bpe

#: Distinct pre-tokens whose counts a task remembers before it starts afresh, and the longest one it remembers.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 100
#: Bytes from which a pre-token is merged by itself, looking only at pairs that have changed.
LONG = 2_000
_NONE = np.iinfo(np.int64).max


def _every_second(first: np.ndarray) -> np.ndarray:
    """Which pairs merge, if ``first`` marks those that do not overlap the pair before: in "aaaa" every second, from the left."""
    place = np.arange(len(first))
    return (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0


class MergeTable:
    """Merge ranks as sorted arrays, for looking up many symbol pairs at once."""

    def __init__(self, path: str) -> None:
        spec = read_byte_bpe(path)
        vocab, letters = spec["vocab"], byte_letters()
        self.width = max(vocab.values()) + 1
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in spec["merges"]], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in spec["merges"]], np.int64)
        self.split = regex.compile(SPLIT_PATTERN)
        special = sorted(spec["special"], key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.width + right
        at = np.searchsorted(self.pairs, pairs)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pairs, self.rank[at], _NONE)

    def merge_long(self, raw: bytes) -> int:
        """Symbols left of one long pre-token.

        Each round merges the lowest-ranked pair wherever it occurs, like ``merge``, but finds its places in a table by rank and
        renews only the pairs beside them.
        """
        symbols, count = self.of_byte[np.frombuffer(raw, np.uint8)], len(raw)
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        rank = np.full(count, _NONE)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def renew(at: np.ndarray) -> None:
            rank[at] = _NONE
            at = at[after[at] < count]
            found = self.ranks(symbols[at], symbols[after[at]])
            rank[at] = found
            at, found = at[found < _NONE], found[found < _NONE]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            starts = np.flatnonzero(np.diff(found, prepend=-1))
            for number, own in zip(found[starts].tolist(), np.split(at, starts[1:])):
                if number not in places:
                    heapq.heappush(waiting, number)
                    places[number] = []
                places[number].append(own)

        renew(np.arange(count))
        left = count
        while waiting:
            lowest = heapq.heappop(waiting)
            hits = np.unique(np.concatenate(places.pop(lowest)))
            hits = hits[rank[hits] == lowest]
            if not len(hits):
                continue
            hits = hits[_every_second(np.concatenate(([True], after[hits[:-1]] != hits[1:])))]
            gone = after[hits]
            symbols[hits], rank[gone], after[hits] = self.merged[lowest], _NONE, after[gone]
            following = after[hits]
            inner = following < count
            before[following[inner]] = hits[inner]
            left -= len(hits)
            renew(np.unique(np.concatenate([hits, before[hits][before[hits] >= 0]])))
        return left

    def merge(self, tokens: list[str]) -> np.ndarray:
        """Symbols left of each non-empty pre-token once all merges are done."""
        raw = [t.encode("utf-8", "surrogatepass") for t in tokens]
        if long := [i for i, r in enumerate(raw) if len(r) >= LONG]:
            counts = np.zeros(len(raw), np.int64)
            counts[long] = [self.merge_long(raw[i]) for i in long]
            short = np.setdiff1d(np.arange(len(raw)), long)
            if len(short):
                counts[short] = self.merge([tokens[i] for i in short])
            return counts
        counts = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        active, sizes = np.arange(len(raw)), counts.copy()
        while len(active):
            owner = np.repeat(np.arange(len(active)), sizes)
            rank = np.full(len(symbols), _NONE)
            inner = np.flatnonzero(owner[1:] == owner[:-1])
            rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            hits = np.flatnonzero((rank == lowest[owner]) & (rank < _NONE))
            if len(hits):
                hits = hits[_every_second(np.concatenate(([True], np.diff(hits) > 1)))]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            sizes = sizes - np.bincount(owner[hits], minlength=len(active))
            counts[active] = sizes
            going = lowest < _NONE
            symbols = symbols[keep & going[owner]]
            active, sizes = active[going], sizes[going]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as that one token."""
        totals, pieces = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            totals.append(len(parts) - 1)
            pieces.append([t for part in parts for t in self.split.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        if fresh := list({t for own in pieces for t in own}.difference(known)):
            known.update(zip(fresh, self.merge(fresh).tolist()))
        counts = [n + sum(map(known.__getitem__, own)) for n, own in zip(totals, pieces)]
        for long in [t for t in fresh if len(t) > LONGEST_REMEMBERED]:
            del known[long]
        return counts


@functools.lru_cache(maxsize=2)
def load_merges(path: str) -> MergeTable:
    return MergeTable(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers`` library; the counts are those of its
    ``encode`` without added special tokens.  A null or empty text has no bytes and no tokens.  Further columns of
    ``docs`` are ignored.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges = load_merges(tokenizer_path)
        for texts in batches:
            counts: list[int] = []
            for at in range(0, len(texts), 500):
                counts += merges.count(texts.iloc[at: at + 500].tolist())
            yield pd.Series(counts, dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       counted(text).alias("n_tokens"))
