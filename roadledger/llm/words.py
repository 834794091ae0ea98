"""Hashes of words and word sequences for whole batches of texts."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
#: Makes ASCII text fit for split(): every character outside words becomes a space.
_BREAKS = "".join(chr(i) if WORD.match(chr(i)) else " " for i in range(128))
PUNCTUATION = string.punctuation + "«»‹›“”„‘’‚…–—¿¡。、，！？"
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Word to 64-bit hash; forgets everything when it has grown large."""

    def __init__(self, form: Callable[[str], str] = str):
        self.form = form

    def __missing__(self, word: str) -> int:
        if len(self) >= 400_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(self.form(word).encode("utf-8", "surrogatepass"))
        return value


def bare(word: str) -> str:
    """The word in lower case without punctuation around it."""
    return word.lower() if word.isalnum() else word.lower().strip(PUNCTUATION)


_hash_of = _Hashes().__getitem__
_hash_of_bare = _Hashes(bare).__getitem__


def plain_words(text: str | None) -> list[str]:
    """Lower-case runs of letters, digits and underscores."""
    if not text:
        return []
    text = text.lower()
    return text.translate(_BREAKS).split() if text.isascii() else WORD.findall(text)


def hash_words(lists: Iterable[list[str]], plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (``plain``: of their :func:`bare` forms) one after another, and where each list begins (with a final end)."""
    parts, ends = [np.empty(0, np.uint64)], [0]
    hash_of = _hash_of_bare if plain else _hash_of
    for words in lists:
        parts.append(np.fromiter(map(hash_of, words), np.uint64, len(words)))
        ends.append(ends[-1] + len(words))
    return np.concatenate(parts), np.array(ends)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = values.astype(np.uint64) + _MIX
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the number of the text each lies in.

    A text with fewer words counts as one run of all its words; a text without
    words has none.
    """
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(hashes))
    room = starts[1:][owner] - at
    first = at == starts[:-1][owner]
    chosen = at[(room >= size) | (first & (room > 0))]
    out = np.zeros(len(chosen), np.uint64)
    for step in range(size):
        inside = step < room[chosen]
        out[inside] = mixed(out[inside] * np.uint64(31) + hashes[chosen[inside] + step])
    return out, owner[chosen]


def slices(batch, column: str = "text", most: int = 4_000_000):
    """The rows of a record batch in slices of about ``most`` bytes of text, one row at least.

    Arrays made from one slice then stay within a few times that size.
    """
    sizes = [len(t) if t else 0 for t in batch.column(column).to_pylist()]
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)
