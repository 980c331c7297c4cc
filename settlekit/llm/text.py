"""Shared text helpers: table access, learning folds, and hashes of words.

A word is a run of bytes other than space and the controls 9 to 13, with A-Z
lower-cased.  Hashing works on whole byte arrays, so no Python object is made
for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

SLICE_BYTES = 1 << 19
GROUP_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[IS_SPACE] = 0
_powers: dict[int, np.ndarray] = {}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the checksum of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of ``key``; all rows where there are fewer."""
    total = rows.count()
    if total <= max_rows:
        return rows
    share = int(max_rows / total * 1_000_000)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share)


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        size = 1 << max(length - 1, SLICE_BYTES).bit_length()
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed permutation of all values)."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def slices(data: np.ndarray):
    """Cut at white space into slices of about ``SLICE_BYTES``, never inside a word."""
    start = 0
    while start < len(data):
        stop = min(start + SLICE_BYTES, len(data))
        while stop < len(data) and not IS_SPACE[data[stop]]:
            spaces = np.flatnonzero(IS_SPACE[data[stop:stop + SLICE_BYTES]])
            stop = stop + int(spaces[0]) if len(spaces) else min(stop + SLICE_BYTES, len(data))
        yield data[start:stop]
        start = stop


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of a byte array."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word of a text, in order.

    A word's hash is a polynomial in its bytes; one running sum over the slice
    gives it for all words at once.
    """
    found = []
    for data in slices(text_bytes(text)):
        starts, ends = word_bounds(data)
        if not len(starts):
            continue
        rising = _power_table(_BASE, len(data))
        falling = _power_table(pow(_BASE, -1, 2**64), len(data))
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[LOWER[data]] * rising[:len(data)], out=total[1:])
        found.append(mix((total[ends] - total[starts]) * falling[starts]))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def text_groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[slice]:
    """Runs of rows with about ``chars`` characters."""
    start, size, row = 0, 0, -1
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield slice(start, row + 1)
            start, size = row + 1, 0
    if start <= row:
        yield slice(start, row + 1)
