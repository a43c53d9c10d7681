"""Short digests of whole texts that stay alike when a text is edited.

Every three bytes in a row are hashed to one of 256 buckets and counted.  The digest tells for each bucket in which quartile
of all buckets its count lies, and holds the text's length in quarter powers of two.  An edit changes few counts by much, so two
digests are compared bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 256
#: Bytes of a text that are hashed at once.
STRETCH = 1 << 20
#: What one quarter power of two in length adds to the difference.
LENGTH_WEIGHT = 16
#: Difference of independent digests: two random quartiles are 1.25 apart on average.
UNRELATED = 1.25 * BUCKETS
#: Every other bit of a long, the lowest included.
EVEN_BITS = 0x5555_5555_5555_5555
_MIX = np.uint32(2_654_435_761)  # 2 ** 32 over the golden ratio


def digest(text: str) -> str:
    """130 hexadecimal digits: two bits for each bucket, then the length."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, STRETCH):
        own = data[at:at + STRETCH + 2].astype(np.uint32)
        triplets = own[:-2] << np.uint32(16) | own[1:-1] << np.uint32(8) | own[2:]
        counts += np.bincount(triplets * _MIX >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    levels = (counts[:, None] > quartiles).sum(1).reshape(-1, 4)
    packed = (levels << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    length = ((len(data) + 1) ** 4).bit_length() - 1
    return packed.tobytes().hex() + f"{length:02x}"


def _digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(digest)


def text_digest(text: Column | str) -> Column:
    """Digest of a text column; equal texts have equal digests.  A null text counts as empty."""
    return F.pandas_udf(_digests, "string")(F.coalesce(text, F.lit("")))


def _steps(side: Column | str, at: int) -> list[Column]:
    """32 buckets from the ``at``-th on as three numbers, whose bits say if a bucket's quartile is at least 1, 2 and 3."""
    pairs = F.conv(F.substring(side, at // 2 + 1, 16), 16, -10).cast("long")
    high, low = F.shiftrightunsigned(pairs, 1).bitwiseAND(EVEN_BITS), pairs.bitwiseAND(EVEN_BITS)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]


def likeness(left: Column | str, right: Column | str) -> Column:
    """How alike two digests are: 1 if equal, around 0 for unrelated texts.  Null if either is null."""
    apart = sum(F.bit_count(a.bitwiseXOR(b)) for at in range(0, BUCKETS, 32) for a, b in zip(_steps(left, at), _steps(right, at)))
    lengths = [F.conv(F.substring(side, BUCKETS // 2 + 1, 2), 16, 10).cast("int") for side in (left, right)]
    apart = apart + LENGTH_WEIGHT * F.abs(lengths[0] - lengths[1])
    return F.when(F.isnotnull(left) & F.isnotnull(right), 1 - F.least(apart / UNRELATED, F.lit(1.0)))


def fingerprint_texts(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the digest of each row's whole text in a further column, which replaces one of that name."""
    return docs.withColumn(name, text_digest(F.col(text_col)))
