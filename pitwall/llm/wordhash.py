"""Hashes of words and word runs, computed over whole Arrow text columns at once.

A block is a group of texts of about a megabyte.  The bytes of a block are
cut into words and hashed with array operations, so there is no Python
step per word.  Hashes depend only on the words, never on the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_STEP)) | _U(1)
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse for positions below n; only block-sized tables are kept."""
    if len(_powers["up"]) >= n:
        return _powers["up"], _powers["down"]
    size = max(n, BLOCK_BYTES + 1)
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        steps = np.full(size, base, _U)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size <= BLOCK_BYTES + 1:
        _powers["up"], _powers["down"] = tables
    return tables[0], tables[1]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of each block; a null text counts as empty.

    A text longer than a block is a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offs, offs[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end, raw[offs[row]:offs[end]], offs[row:end + 1] - offs[row]
        row = end


class Words(NamedTuple):
    hashes: np.ndarray  # one per word, in order
    first: np.ndarray   # index of each text's first word; one more entry at the end
    begin: np.ndarray   # byte position of each word in the block


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words (runs of anything but ASCII white space) of each text of a block.

    ``lower`` takes A-Z as a-z; other letters are left as they are.
    """
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    is_word = np.ones(256, bool)
    is_word[list(WHITE_SPACE)] = False
    values[~is_word] = 0
    inside = is_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    first = np.searchsorted(begin, offsets)
    if not len(begin):
        return Words(np.zeros(0, _U), first, begin)
    up, down = _power_table(len(data))
    sums = np.add.reduceat(values[data] * up[:len(data)], begin)
    return Words(mix(sums * down[begin]), first, begin)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words of one text (empty when it has fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, _U)
    factors = mix(np.arange(1, length + 1, dtype=_U) * _U(0xD6E8FEB86659FD93)) | _U(1)
    total = np.full(n, length, _U)
    for j in range(length):
        total += words[j:j + n] * factors[j]
    return mix(total)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingle hashes; a text of fewer words, but not none, is one shingle."""
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else np.zeros(0, _U)
