"""Word and shingle hashes of one text, computed on its UTF-8 bytes.

A word is a run of bytes that a byte class allows; both classes used here
treat every byte of a non-ASCII character alike, so words never split a
character.  Word hashes are 64-bit polynomials over random byte values, read
off one running sum, so a text costs a fixed number of array operations
however many words it has.  They are the same in every process.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_SHINGLE_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_CODES = np.arange(256)
#: Bytes of a word when words are separated by ASCII white space.
NOT_SPACE = ~np.isin(_CODES, [0x20, *range(0x09, 0x0E)])
#: Bytes of a word made of ASCII digits, lower-case ASCII letters and non-ASCII characters.
LETTERS_DIGITS = np.isin(_CODES, [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES).astype(np.uint8)


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(1 << 16, 1 << (n - 1).bit_length())
            self.up, self.down = (self._upto(size, factor) for factor in (_BASE, _BASE_INVERSE))
        return self.up, self.down

    @staticmethod
    def _upto(size: int, factor: int) -> np.ndarray:
        factors = np.full(size, factor, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(text: str | None, lower: bool = False) -> np.ndarray:
    """The text's UTF-8 bytes (none for null), A-Z lower-cased if asked."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    return _LOWER[data] if lower else data


def spans(data: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of allowed bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = allowed[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    up, down = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive word hashes, in order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total += words[i : i + count] * _SHINGLE_FACTORS[i]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z lower-cased.

    A text of fewer words than ``size``, but not none, has its whole word
    sequence as its one shingle.  Null and texts without words have none.
    """
    data = text_bytes(text, lower=True)
    words = span_hashes(data, *spans(data, NOT_SPACE))
    return np.unique(shingle_hashes(words, min(size, len(words)) or 1)) if len(words) else words


class Words:
    """The words of a group of texts, hashed together.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i`` in
    ``hashes``, ``starts`` and ``ends``; the latter two are offsets in
    ``data``, the texts' bytes with a space after each.
    """

    def __init__(self, texts: list[str | None], allowed: np.ndarray, lower: bool) -> None:
        parts = [(text or "").encode("utf-8", "replace") for text in texts]
        self.data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        self.starts, self.ends = spans(self.data, allowed)
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.text_starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words within one text, and its first word's index."""
        every = shingle_hashes(self.hashes, size)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        inside = np.flatnonzero(text[: len(every)] == text[size - 1 :]) if len(every) else np.zeros(0, np.int64)
        return every[inside], inside

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")
