"""Words of UTF-8 texts of any length, without decoding them."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text whose words are held at once.
STRETCH = 1 << 20

# Letters and digits stay, with A-Z in lower case; bytes from 128 on belong to letters of other scripts.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + STRETCH
        chunk = text[at:end].translate(_WORD_BYTES)
        while end < len(text) and chunk[-1] != 32:  # up to the end of a word
            more = text[end:end + STRETCH].translate(_WORD_BYTES)
            cut = more.find(b" ") + 1 or len(more)
            chunk, end = chunk + more[:cut], end + cut
        yield chunk.split()
        at = end
