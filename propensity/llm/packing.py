"""Packing documents into training sequences of several context sizes.

A document is its token ids with one end token.  Each document is routed to the
shortest context size that holds it; what exceeds the longest context is cut off
in whole windows first.  Windows are filled from the longest tier down: the gap a
document leaves takes the longest waiting piece that fits, mostly from shorter
tiers, and only when none fits is a piece cut to close the gap.  So every window is full but the
last of a partition.  Windows of one tier are then dealt into step groups of
equally many tokens with even attention cost.

Each input partition is packed where it lies, in blocks of bounded size: nothing
is shuffled, and the left-over pieces of a block go on to the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from propensity.llm.byte_tokens import load_encoder

CONTEXTS = (2048, 1024, 512, 256)
#: Tokens that one block holds in memory while it is packed.
BLOCK_TOKENS = 4_000_000
#: Windows of the longest context in one step group (shorter ones: as many tokens).
GROUP_WINDOWS = 16
#: Sequence ids of one partition; partition p counts from p times this.
PARTITION_IDS = 1 << 40

PIECES = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context_size int, step_group long")


class _Pool:
    """Waiting pieces by length; a set bit of ``lengths`` marks a length that is there."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0

    def add(self, length: int, doc: int, start: int) -> None:
        self.pieces.setdefault(length, []).append((doc, start))
        self.lengths |= 1 << length

    def longest(self, most: int) -> int:
        """Length of the longest piece of at most ``most`` tokens, or 0."""
        return max(0, (self.lengths & ((1 << most + 1) - 1)).bit_length() - 1)

    def take(self, length: int) -> tuple[int, int]:
        stack = self.pieces[length]
        piece = stack.pop()
        if not stack:
            self.lengths ^= 1 << length
        return piece


def pack_lengths(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS,
                 last: bool = True) -> tuple[list[tuple[int, list[tuple[int, int, int]]]], list[tuple[int, int, int]]]:
    """Pack documents of the given token counts.

    Returns windows ``(context size, [(document, start, length), ...])`` and the
    pieces left over.  All windows are full; with ``last`` the left-over pieces
    form one more window, the only one that may need padding.
    """
    longest, pool, windows = contexts[0], _Pool(), []
    for doc, count in enumerate(lengths):
        whole = count - count % longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
        if count > whole:
            pool.add(count - whole, doc, whole)
    left: list[tuple[int, int, int]] = []
    for tier, size in enumerate(contexts):
        shorter = contexts[tier + 1] if tier + 1 < len(contexts) else 0
        while (length := pool.longest(size)) > shorter:
            window, gap = [(*pool.take(length), length)], size - length
            while gap and pool.lengths:
                if fits := pool.longest(gap):
                    window.append((*pool.take(fits), fits))
                    gap -= fits
                else:
                    length = pool.lengths.bit_length() - 1
                    doc, start = pool.take(length)
                    window.append((doc, start, gap))
                    pool.add(length - gap, doc, start + gap)
                    gap = 0
            if gap:
                left = window
            else:
                windows.append((size, window))
    if last and left:
        windows.append((longest, left))
        left = []
    return windows, left


def step_groups(windows: list[tuple[int, list[tuple]]], group_windows: int = GROUP_WINDOWS, last: bool = True,
                longest: int = CONTEXTS[0]) -> list[int | None]:
    """Group number of each window: one context size and equally many tokens per group, attention cost evened out.

    Windows hold pieces with their length in third place; attention cost is the sum of its squares.  Each context size forms
    as many whole groups as it can, into which windows are dealt from the costliest down, forwards and backwards in
    turn.  A group holds ``group_windows`` windows of the ``longest`` context, or as many tokens in shorter ones.  What is over has no group yet, or with ``last`` a group of its own, the only one that may hold fewer tokens.
    """
    groups: list[int | None] = [None] * len(windows)
    first = 0
    for size in sorted({w[0] for w in windows}, reverse=True):
        own = [i for i, w in enumerate(windows) if w[0] == size]
        each = group_windows * longest // size
        # The last window may be padded, so it belongs to the last group.
        count = (len(own) - last) // each
        over = own[count * each:]
        for k, i in enumerate(sorted(own[:count * each], key=lambda i: -sum(p[2] ** 2 for p in windows[i][1]))):
            turn, at = divmod(k, count)
            groups[i] = first + (at if turn % 2 == 0 else count - 1 - at)
        first += count
        if last:
            for i in over:
                groups[i] = first
            first += 1
    return groups


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row per piece: ``id, start, length, ids_crc32, doc_tokens, sequence_id, offset, context_size, step_group``.

    ``contexts`` are the context sizes, longest first.  ``start`` counts the document's tokens before the piece,
    ``offset`` the sequence's.  ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit numbers;
    ``doc_tokens`` includes the end token.  A null or empty text is its end token alone.  Every row is packed, also
    those that share an id or have none; an empty table gives no rows.  Further columns of ``docs`` are ignored.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_path)
        next_id = next_group = TaskContext.get().partitionId() * PARTITION_IDS
        # A waiting document: its id, the ids not yet packed, how many came before them, its token count.
        waiting: list[tuple[int | None, np.ndarray, int, int]] = []

        # Full windows that wait for their step group.
        ready: list[tuple[int, list[tuple]]] = []

        def place(last: bool) -> pd.DataFrame:
            nonlocal next_id, next_group, waiting, ready
            windows, left = pack_lengths([len(w[1]) for w in waiting], contexts, last)
            for size, window in windows:
                pieces = []
                for doc, start, length in window:
                    key, ids, before, total = waiting[doc]
                    pieces.append((key, before + start, length, zlib.crc32(ids[start: start + length]), total))
                ready.append((size, pieces))
            rows, groups = [], step_groups(ready, last=last, longest=contexts[0])
            for (size, pieces), group in zip(ready, groups):
                if group is not None:
                    offset = 0
                    for piece in pieces:
                        rows.append((*piece, next_id, offset, size, next_group + group))
                        offset += piece[2]
                    next_id += 1
            ready = [window for window, group in zip(ready, groups) if group is None]
            next_group = 1 + max((r[-1] for r in rows), default=next_group - 1)
            waiting = [(waiting[d][0], waiting[d][1][s: s + n].copy(), waiting[d][2] + s, waiting[d][3])
                       for d, s, n in left]
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            return out.astype({"id": "Int64"})

        held = 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                waiting.append((None if pd.isna(key) else int(key), ids, 0, len(ids)))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield place(last=False)
                    held = 0
        if waiting or ready:
            yield place(last=True)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, PIECES)
