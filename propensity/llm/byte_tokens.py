"""Token ids of a byte-level BPE tokenizer, read from its JSON file.

``load_encoder`` returns a function from text to ids that gives what the
``tokenizers`` library gives without added special tokens: a special token's
string inside a text becomes that token.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np

#: How the tokenizer splits a text before merging (contractions, letters, digits, other, white space).
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary, mapped back to the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_byte_bpe(path: str) -> dict:
    """The parts of a byte-level BPE tokenizer file: vocabulary, merges and special tokens.

    Raises ``ValueError`` for any other kind of tokenizer.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    if (model["type"], split.get("type"), split.get("add_prefix_space"), spec["normalizer"]) != (
            "BPE", "ByteLevel", False, None):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return {"vocab": model["vocab"], "merges": merges,
            "special": {t["content"]: t["id"] for t in spec["added_tokens"]}}


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encoder of one tokenizer file, kept for the life of the process."""
    import tiktoken
    import tokenizers

    spec = read_byte_bpe(path)
    letters, vocab = byte_letters(), spec["vocab"]
    made = [vocab[a + b] for a, b in spec["merges"]]
    if made != sorted(made):
        raise ValueError(f"the ids of {path} do not follow its merge order")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in spec["special"]}
    quick = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=spec["special"])
    plain = tokenizers.Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the split pattern gives up on some very long runs of white space
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
