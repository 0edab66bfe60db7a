"""Encoding texts piece by piece, each distinct piece once.

Byte-pair tokenizers never merge across the place before a single space that a
word follows, so a text's ids are those of its pieces in a row.  Words repeat
far more often than texts, so a task encodes each piece when it first meets it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces a task remembers, and characters it encodes at once: both bound its memory, not its results.
REMEMBERED = 400_000
CHARS_AT_ONCE = 2_000_000

BEFORE_WORD = re.compile(r"(?= \S)")
#: A space that white space or the end follows; texts without one can be cut at every space.
LOOSE_SPACE = r" (?:[\s\pZ\x{b}\x{1c}-\x{1f}\x{85}]|\z)"

Encoder = Callable[[list[str]], list[list[int]]]


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]`` in a row."""
    return flat[np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]


class PieceEncoder:
    """Turns texts into arrays of ids; ``encode`` maps pieces to lists of ids, of which about ``remembered`` are kept."""

    def __init__(self, encode: Encoder, remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.start, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self) -> None:
        new = list(islice(self.number, len(self.size), None))
        if new:
            found = self.encode(new)
            size = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for f in found for i in f), np.int32, int(size.sum()))
            self.start = np.r_[self.start, len(self.ids) + np.cumsum(size) - size]
            self.size, self.ids = np.r_[self.size, size], np.r_[self.ids, ids]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.number) > self.remembered:
            self._forget()
        number = self.number.__getitem__
        column = pa.array(texts, pa.large_string())
        loose = pc.match_substring_regex(column, LOOSE_SPACE).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(column.filter(pa.array(~loose)), " ")
        words = cut.flatten().dictionary_encode()
        known = np.fromiter((number(" " + w) for w in words.dictionary.to_pylist()), np.int64, len(words.dictionary))
        pieces, begin = known[words.indices.to_numpy()], cut.offsets.to_numpy()
        for at in begin[:-1].tolist():
            pieces[at] = number(words[at].as_py())
        tight = iter(np.split(pieces, begin[1:-1]))
        numbers = [np.fromiter(map(number, BEFORE_WORD.split(t)), np.int64) if x else next(tight) for t, x in zip(texts, loose, strict=True)]
        self._learn()
        return [gather(self.ids, self.start[n], self.size[n]) for n in numbers]


def chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``CHARS_AT_ONCE`` characters with the place of the first; null as empty."""
    first, chars, run = 0, 0, []
    for text in texts:
        run.append(text or "")
        chars += len(run[-1])
        if chars >= CHARS_AT_ONCE:
            yield first, run
            first, chars, run = first + len(run), 0, []
    if run:
        yield first, run
