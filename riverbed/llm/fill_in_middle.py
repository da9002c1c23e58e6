"""Texts rearranged so that a model learns to fill in a missing middle.

Two cuts, counted in characters, divide a text into prefix, middle and suffix. To find their
bytes, the text is divided into chunks where a rolling hash of its own bytes says so. A chunk
is examined once for all texts of a task that share it: its characters are counted, and its
first and last bytes kept to find marks that reach over its ends. Adding up the chunks'
counts leads to the chunk that holds a cut.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table
from riverbed.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: Bytes under the rolling hash, a power of two, and bytes of an average chunk.
WINDOW = 16
CHUNK = 1024
MULTIPLIER = 0x9E3779B1
#: Chunks that a task remembers at once.
CACHE_BYTES = 16 << 20


class Summary(NamedTuple):
    chars: int
    marked: bool
    head: bytes
    tail: bytes


def summary(chunk: bytes) -> Summary:
    raw = np.frombuffer(chunk, np.uint8)
    return Summary(int(np.count_nonzero((raw & 0xC0) != 0x80)), any(m in chunk for m in MARKS), chunk[:2], chunk[-2:])


class ChunkCache:
    """Summaries by whole chunk, so that a chunk only ever gets that of an equal one."""

    def __init__(self, limit: int = CACHE_BYTES):
        self.known, self.size, self.limit = {}, 0, limit

    def get(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = summary(chunk)
            if self.size > self.limit:
                self.known, self.size = {}, 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found


def chunk_ends(text: np.ndarray) -> np.ndarray:
    """Where chunks end in these bytes: a place depends on the ``WINDOW`` bytes before it, and no character is cut."""
    if len(text) <= WINDOW:
        return np.zeros(0, np.int64)
    rolling, power, width = text.astype(np.uint32) + np.uint32(1), MULTIPLIER, 1
    while width < WINDOW:
        rolling = rolling[:-width] * np.uint32(power) + rolling[width:]
        power, width = power * power & 0xFFFFFFFF, 2 * width
    mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(MULTIPLIER)
    ends = np.flatnonzero(mixed[:-1] >> np.uint32(16) < (1 << 16) // CHUNK) + WINDOW
    return ends[(text[ends] & 0xC0) != 0x80]


def byte_of(chunk: bytes, chars: int, own: Summary) -> int:
    """Where the character number ``chars`` of a chunk begins."""
    if own.chars == len(chunk) or not chars:
        return chars
    starts = np.flatnonzero((np.frombuffer(chunk, np.uint8) & 0xC0) != 0x80)
    return int(starts[chars]) if chars < len(starts) else len(chunk)


class Measured:
    """A text in chunks, with its number of characters and whether it holds a mark."""

    def __init__(self, chunks: list[bytes], cache: ChunkCache):
        self.chunks, self.summaries = chunks, [cache.get(c) for c in chunks]
        self.chars_before, self.bytes_before, self.marked, tail = [0], [0], False, b""
        for chunk, own in zip(chunks, self.summaries):
            edge = tail + own.head
            self.marked = self.marked or own.marked or any(m in edge for m in MARKS)
            tail = own.tail if len(chunk) > 1 else edge[-2:]
            self.chars_before.append(self.chars_before[-1] + own.chars)
            self.bytes_before.append(self.bytes_before[-1] + len(chunk))
        self.chars = self.chars_before[-1]

    def byte_at(self, chars: int) -> int:
        if chars == self.chars:
            return self.bytes_before[-1]
        k = bisect_right(self.chars_before, chars) - 1
        return self.bytes_before[k] + byte_of(self.chunks[k], chars - self.chars_before[k], self.summaries[k])


def chunked_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of every text."""
    sizes = np.asarray(pc.binary_length(texts), dtype=np.int64)
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_buffer()
    body, raw, stops = np.frombuffer(whole, np.uint8), memoryview(whole), np.cumsum(sizes)
    starts, ends = stops - sizes, chunk_ends(body)
    first, last = np.searchsorted(ends, starts + WINDOW), np.searchsorted(ends, stops)
    for start, stop, i, j in zip(starts.tolist(), stops.tolist(), first.tolist(), last.tolist()):
        edges = [start, *ends[i:j].tolist(), stop]
        yield [bytes(raw[a:b]) for a, b in zip(edges, edges[1:]) if a < b]


def rearrange(plain_from: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache()
        for part in (p for b in batches for p in slices(b, "text")):
            rows, outputs = [], []
            chances = zip(*(part.column(f"h{i}").to_pylist() for i in range(4)))
            for chunks, (h1, h2, h3, h4) in zip(chunked_texts(part.column("text")), chances):
                text, measured = b"".join(chunks), Measured(chunks, cache)
                n = measured.chars
                if not n or measured.marked or h3 % 100 >= plain_from:
                    rows.append((n, "plain", None, None))
                    outputs.append(text)
                    continue
                a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
                i, j = measured.byte_at(a), measured.byte_at(b)
                before, after = (PREFIX, text[:i]), (SUFFIX, text[j:])
                spm = h4 % 100 < suffix_first
                rows.append((n, "spm" if spm else "psm", a, b - a))
                outputs.append(b"".join((*after, *before, MIDDLE, text[i:j]) if spm else (*before, *after, MIDDLE, text[i:j])))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.record_batch([part.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)),
                                   pa.array(outputs, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the characters of the whole text. Form ``psm`` is prefix, suffix and middle,
    each after its mark; ``spm`` begins with the suffix. ``plain`` hundredths of the texts
    stay as they are, and so do texts that are null (as an empty one), empty or hold a mark;
    ``suffix_first`` hundredths of the others are ``spm``. All choices follow from ``seed``
    and ``doc_id``, so repeated rows are cut alike; a null id counts as an empty one.
    """
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(chosen, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *numbers).mapInArrow(
        rearrange(100 - plain, suffix_first),
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How every text of the ``documents`` table is rearranged, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
