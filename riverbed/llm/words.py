"""Words of Arrow text columns as whole-number codes, for tasks that work in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task works on at once.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """``distinct[codes[starts[i]:starts[i + 1]]]`` are the words of text ``i`` in order."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts take about ``size`` bytes each; a longer text comes alone."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + size)))
        yield batch.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Runs of anything but ASCII white space; a null text has none. ``lower`` changes A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes = np.asarray(coded.indices)
    is_word = np.asarray(pc.binary_length(coded.dictionary), dtype=np.int64) > 0
    starts = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    if not is_word.all():  # white space at an end of a text leaves an empty string
        keep = is_word[codes]
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return Words(coded.dictionary, codes, starts)


def spaced_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with one space before each and one after the last; where each word's space stands."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")
    body = np.frombuffer(joined[0].as_buffer(), np.uint8)
    sizes = np.asarray(pc.binary_length(words), dtype=np.int64) + 1
    return np.concatenate([[32], body, [32]]).astype(np.uint8), np.cumsum(sizes) - sizes


def group_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[starts[i]:starts[i + 1]]``, 0 for empty groups."""
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[starts])


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i], ..., starts[i] + sizes[i] - 1`` of all groups in one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
