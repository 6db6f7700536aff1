"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of letters, digits and combining marks, compared in lower case.
Texts are joined and handled in pieces of bounded length, so memory does not depend
on how long or how many they are.
"""
import functools
import unicodedata
from typing import NamedTuple

import numpy as np

PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


WORD, SYMBOL, SPACE = 1, 2, 0
_STOPS = np.zeros(0x110000, bool)
_STOPS[[ord(c) for c in ".!?:\n"]] = True


class Words(NamedTuple):
    """One entry per word: its hash, the index of its text, and its place in that text (end exclusive).

    ``capital`` and ``upper``: the first and the second letter is a capital.  ``digit``:
    it starts with a digit.  ``opens``: it is the first word of its text or sentence.
    """
    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    capital: np.ndarray
    upper: np.ndarray
    digit: np.ndarray
    opens: np.ndarray


@functools.cache
def _tables():
    """For each code point: its kind (WORD, SYMBOL or SPACE), and its lower case."""
    chars = [chr(i) for i in range(0x110000)]
    kind = np.fromiter((WORD if c.isalnum() else SPACE if c.isspace() else SYMBOL for c in chars), np.uint8, len(chars))
    lower = np.arange(len(chars), dtype=np.uint32)
    for i, c in enumerate(chars[:0x20000]):
        if kind[i] == SYMBOL and i > 0x2FF and unicodedata.category(c)[0] == "M":
            kind[i] = WORD
        if c.isupper() and len(c.lower()) == 1:
            lower[i] = ord(c.lower())
    return kind, lower


@functools.cache
def _powers(n: int):
    """Powers of the base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, _U), np.full(n - 1, b, _U)]).cumprod(dtype=_U) for b in (_BASE, inverse))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _pieces(texts):
    """Lists of (text index, offset, part) with about PIECE characters; parts end between words."""
    batch, size = [], 0
    for i, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = min(len(text), at + PIECE)
            while end < len(text) and text[end - 1].isalnum():
                end += 1
            batch.append((i, at, text[at:end]))
            size += end - at
            at = end
            if size >= PIECE:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def _words_of(batch, symbols: bool) -> Words:
    kinds, lower = _tables()
    chars = codes("\n".join(part for _, _, part in batch))
    kind = kinds[chars]
    if not symbols:
        kind = np.where(kind == WORD, kind, SPACE)
    edges = np.flatnonzero(np.diff(kind, prepend=SPACE, append=SPACE))
    kept = kind[edges[:-1]] != SPACE
    start, end = edges[:-1][kept], edges[1:][kept]
    size = 1 << max(20, int(len(chars)).bit_length())
    powers, inverses = _powers(size)
    sums = np.concatenate([np.zeros(1, _U), np.cumsum((lower[chars].astype(_U) + _U(1)) * powers[:len(chars)], dtype=_U)])
    value = mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(_U))
    begins = np.cumsum([0] + [len(part) + 1 for _, _, part in batch[:-1]])
    which = np.searchsorted(begins, start, "right") - 1
    shift = np.array([offset for _, offset, _ in batch])[which] - begins[which]
    capital = chars != lower[chars]
    stops = np.concatenate([[0], np.cumsum(_STOPS[chars], dtype=np.int32)])
    opens = stops[start] > stops[np.concatenate([start[:0], [0], end[:-1]])[:len(start)]]
    opens[:1] |= start[:1] + shift[:1] == 0
    second = np.minimum(start + 1, end - 1)
    return Words(value, np.array([i for i, _, _ in batch])[which], start + shift, end + shift, capital[start],
                 capital[second] & (second > start), (chars[start] >= 48) & (chars[start] < 58), opens)


def words(texts, symbols: bool = False) -> Words:
    """All words of ``texts`` in order; a null text has none.  With ``symbols``, runs of other visible signs count too."""
    found = [_words_of(batch, symbols) for batch in _pieces(texts)]
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(_U), none, none, none, *[none.astype(bool)] * 4)
    return Words(*[np.concatenate(column) for column in zip(*found)])


def windows(hashes: np.ndarray, text: np.ndarray, size: int):
    """Hash of every window of ``size`` words, and the index of its first word.

    Windows stay within a text.  A text of fewer words has one window of all its words.
    """
    n = len(hashes)
    first = np.searchsorted(text, text, "left")
    length = np.searchsorted(text, text, "right") - first
    short = length < size
    position = np.arange(n) - first
    starts = np.flatnonzero(np.where(short, position == 0, position + size <= length))
    value = np.zeros(len(starts), _U)
    for j in range(size):
        at = np.minimum(starts + j, max(n - 1, 0))
        value = value * _U(_BASE) + np.where(j < length[starts], hashes[at], _U(0))
    return mix(value), starts


def wide_windows(hashes: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` words that begin at ``start``, at a cost that does not grow with ``size``."""
    powers, inverses = _powers(1 << max(20, len(hashes).bit_length()))
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(hashes * powers[:len(hashes)], dtype=_U)])
    return mix((sums[start + size] - sums[start]) * inverses[start])


def batches_of(texts, characters: int = 1 << 20):
    """Consecutive slices of ``texts`` with about so many characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]
