"""SentencePiece encoding and decoding of texts in batches.

Distinct words are encoded once for a batch of texts, all words of equal length together.
Position by position, the hashes of the substrings that end there are looked up among the
sorted hashes of the vocabulary, and the best piece is kept as a back pointer. In a
byte-pair vocabulary a split is right exactly if every two neighbouring pieces would stay
apart when merged in order, so a piece counts as best where it fits the one before it.
The result is the same as the original tokenizer's.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import read_table
from riverbed.llm.words import ragged, slices

SPACE = "▁"
BASE = np.uint64(0x100000001B3)
NONE = -1
#: A word longer than this times the number of words of its length is merged on its own.
LONG = 8
#: Text that is encoded at once; in more text, words repeat more often and are searched once.
SLICE_BYTES = 8 << 20


class Vocabulary(NamedTuple):
    """Pieces by id, with the order of merges; ``key_*`` are sorted by hash."""

    pieces: list[bytes]
    rank: np.ndarray  # when a piece is made; NONE for a single character
    left: np.ndarray  # the two pieces it is made of
    right: np.ndarray
    pair_keys: np.ndarray  # left * size + right, sorted
    pair_ranks: np.ndarray
    hashes: dict[int, tuple[np.ndarray, np.ndarray]]  # length: sorted hashes, ids
    ids: dict[bytes, int]
    order: dict[int, int]  # id: when it may be made
    byte_ids: np.ndarray
    unknown: re.Pattern  # characters without a piece


def hash_prefixes(rows: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each row of bytes, the empty one first."""
    out = np.zeros((rows.shape[0], rows.shape[1] + 1), np.uint64)
    for j in range(rows.shape[1]):
        out[:, j + 1] = out[:, j] * BASE + rows[:, j].astype(np.uint64) + np.uint64(1)
    return out


def merge_pieces(word: str, ids: dict[bytes, int], order: dict[int, int]) -> list[int]:
    """The pieces of a word by merging its best pair again and again, leftmost first."""
    parts = [c.encode() for c in word]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap: list[tuple[int, int, bytes, bytes]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts):
            made = ids.get(parts[i] + parts[after[i]])
            if made is not None:
                heapq.heappush(heap, (order[made], i, parts[i], parts[after[i]]))

    for i in range(len(parts) - 1):
        offer(i)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if parts[i] != a or j >= len(parts) or parts[j] != b:
            continue
        parts[i], parts[j], after[i] = a + b, b"", after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [ids[p] for p in parts if p]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-pair SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    usual = [i for i in range(size) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    pieces = [b""] * size
    for i in usual:
        pieces[i] = model.id_to_piece(i).encode()
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    for b, i in enumerate(byte_ids):
        pieces[i] = bytes([b])
    ids = {pieces[i]: i for i in usual}
    steps = {s: k for k, s in enumerate(sorted({-model.get_score(i) for i in usual}))}
    order = {i: steps[-model.get_score(i)] for i in usual}

    rank, left, right = (np.full(size, NONE, np.int64) for _ in range(3))
    pairs: dict[int, int] = {}
    for i in usual:
        text = pieces[i].decode()
        if len(text) == 1:
            continue
        rank[i] = order[i]
        last = merge_pieces(text, {p: k for p, k in ((t, ids.get(t)) for t in parts_of(text)) if k is not None and k != i}, order)
        if len(last) == 2:
            left[i], right[i] = last
        for cut in range(1, len(text)):
            a, b = ids.get(text[:cut].encode()), ids.get(text[cut:].encode())
            if a is not None and b is not None:
                pairs[a * size + b] = order[i]
    keys = np.array(sorted(pairs), np.int64)
    hashes = {}
    by_length: dict[int, list[int]] = {}
    for i in usual:
        if rank[i] == NONE or left[i] != NONE:
            by_length.setdefault(len(pieces[i]), []).append(i)
    for length, own in by_length.items():
        found = hash_prefixes(np.frombuffer(b"".join(pieces[i] for i in own), np.uint8).reshape(-1, length))[:, -1]
        at = np.argsort(found)
        hashes[length] = found[at], np.array(own)[at]
    single = "".join(re.escape(p.decode()) for p in ids if len(p.decode()) == 1)
    return Vocabulary(pieces, rank, left, right, keys, np.array([pairs[k] for k in keys.tolist()]), hashes, ids,
                      order, byte_ids, re.compile(f"([^{single}])"))


def parts_of(text: str) -> set[bytes]:
    return {text[i:j].encode() for i in range(len(text)) for j in range(i + 1, len(text) + 1)}


def stay_apart(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the text of ``a`` and ``b`` in order leaves exactly these two pieces.

    Goes back in time: undoes the later merge of the two inner neighbours, and looks whether
    they would have merged with each other before that.
    """
    apart, todo = np.ones(len(a), bool), np.arange(len(a))
    a, b, limit = a.copy(), b.copy(), np.full(len(a), np.iinfo(np.int64).max)
    size = len(v.pieces)
    while len(todo):
        key = a * size + b
        at = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
        merged = (v.pair_keys[at] == key) & (2 * v.pair_ranks[at] < limit)
        apart[todo[merged]] = False
        made_a, made_b = v.rank[a], v.rank[b]
        undo_a = made_a > made_b
        go_on = ~merged & (np.maximum(made_a, made_b) != NONE)
        # Of equal merges the left one comes first, and the one across lies between the two.
        limit = np.where(undo_a, 2 * made_a, 2 * made_b + 1)[go_on]
        a, b = np.where(undo_a, v.right[a], a)[go_on], np.where(undo_a, b, v.left[b])[go_on]
        todo = todo[go_on]
    return apart


def encode_equal(v: Vocabulary, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of words of equal length, one row of bytes each: all ids in order, and how many each word has."""
    count, length = rows.shape
    begun = hash_prefixes(rows)
    powers = np.cumprod(np.concatenate([[1], np.full(length, BASE)]).astype(np.uint64))
    last = np.full((count, length + 1), NONE, np.int32)
    sizes = sorted((k for k in v.hashes if k <= length), reverse=True)
    for end in range(1, length + 1):
        for size in (s for s in sizes if s <= end):
            start = end - size
            open_ = np.flatnonzero((last[:, end] == NONE) & ((last[:, start] != NONE) | (start == 0)))
            if not len(open_):
                continue
            hashes, ids = v.hashes[size]
            wanted = begun[open_, end] - begun[open_, start] * powers[size]
            at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hit = hashes[at] == wanted
            found, piece = open_[hit], ids[at[hit]]
            if start and len(found):
                fits = stay_apart(v, last[found, start].astype(np.int64), piece)
                found, piece = found[fits], piece[fits]
            last[found, end] = piece
    widths = np.array([len(p) for p in v.pieces])
    at, word, path, owner = np.full(count, length), np.arange(count), [], []
    while len(word):
        piece = last[word, at[word]]
        path.append(piece)
        owner.append(word)
        at[word] -= widths[piece]
        word = word[at[word] > 0]
    path, owner = np.concatenate(path[::-1]), np.concatenate(owner[::-1])
    return path[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=count)


def encode_words(v: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, and the places where each word's begin."""
    sizes = np.asarray(pc.binary_length(words), dtype=np.int64)
    text = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")[0].as_buffer(), np.uint8)
    begins = np.cumsum(sizes) - sizes
    # Pieces of nothing but spaces are all merged at the same time, and characters without a piece never.
    special = np.asarray(pc.match_substring_regex(words, f"^{SPACE}{SPACE}|[^\\x21-\\x7E{SPACE}]"))
    special = np.array([i for i in np.flatnonzero(special) if (w := words[i].as_py()).startswith(SPACE * 2) or v.unknown.search(w)], np.int64)
    plain = np.ones(len(words), bool)
    plain[special] = False
    counts, places, found = np.zeros(len(words), np.int64), [], []
    alone = list(special)
    by_size = np.argsort(sizes, kind="stable")
    by_size = by_size[plain[by_size]]
    for own in np.split(by_size, np.flatnonzero(np.diff(sizes[by_size])) + 1):
        if len(own) and sizes[own[0]] > LONG * len(own):
            alone.extend(own)
        elif len(own):
            ids, counts[own] = encode_equal(v, text[begins[own][:, None] + np.arange(sizes[own[0]])])
            found.append(ids)
            places.append(own)
    for i in alone:
        ids = [k for part in v.unknown.split(words[int(i)].as_py()) if part
               for k in (v.byte_ids[list(part.encode())].tolist() if v.unknown.match(part) else merge_pieces(part, v.ids, v.order))]
        counts[i] = len(ids)
        found.append(np.array(ids))
        places.append(np.array([i]))
    starts = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(starts[-1], np.int32)
    if len(found):
        own = np.concatenate(places)
        out[ragged(starts[own], counts[own])] = np.concatenate(found)
    return out, starts


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words with the spaces before them, as a text's pieces never reach over the end of a word.

    Also the number of words before each text. A text that isn't empty gets a space in front.
    """
    marked = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", SPACE), pc.replace_substring(texts, " ", SPACE), "")
    sizes = np.asarray(pc.binary_length(marked), dtype=np.int64)
    text = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(marked)], pa.int32()), marked), "")[0].as_buffer(), np.uint8)
    mark = np.frombuffer(SPACE.encode(), np.uint8)
    space = np.zeros(len(text) + 3, bool)
    space[:max(0, len(text) - 2)] = (text[:-2] == mark[0]) & (text[1:-1] == mark[1]) & (text[2:] == mark[2])
    opens = space[:len(text)].copy()
    opens[3:] &= ~space[:max(0, len(text) - 3)]
    firsts = np.cumsum(sizes) - sizes
    opens[firsts[sizes > 0]] = True
    begins = np.flatnonzero(opens)
    offsets = np.append(begins, len(text)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(text))
    return words, np.searchsorted(begins, np.append(firsts, len(text)))


def encode_texts(v: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Piece ids of every whole text; a null text has none."""
    words, firsts = spaced_words(pc.fill_null(texts, ""))
    if not len(words):
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1), pa.int32()), pa.array([], pa.int32()))
    coded = words.dictionary_encode()
    ids, starts = encode_words(v, coded.dictionary)
    codes = np.asarray(coded.indices)
    sizes = (starts[1:] - starts[:-1])[codes]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[firsts]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[ragged(starts[codes], sizes)]))


def decode_pieces(v: Vocabulary, encoded: pa.ListArray) -> pa.Array:
    """The texts that lists of piece ids stand for."""
    ids = np.asarray(encoded.flatten())
    widths = np.array([len(p) for p in v.pieces])
    begins = np.cumsum(widths) - widths
    every = np.frombuffer(b"".join(v.pieces), np.uint8)
    text = every[ragged(begins[ids], widths[ids])]
    firsts = np.concatenate([[0], np.cumsum(widths[ids])])[np.asarray(encoded.offsets) - encoded.offsets[0].as_py()]
    raw = pa.StringArray.from_buffers(len(encoded), pa.py_buffer(firsts.astype(np.int32)), pa.py_buffer(text.tobytes()))
    return pc.utf8_slice_codeunits(pc.replace_substring(raw, SPACE, " "), 1)


def codec(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for part in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
            ids = encode_texts(v, part.column("text"))
            same = pc.equal(decode_pieces(v, ids), pc.replace_substring(pc.fill_null(part.column("text"), ""), SPACE, " "))
            yield pa.record_batch([part.column("doc_id"), ids, pc.list_value_length(ids).cast(pa.int64()), same],
                                  ["doc_id", "pieces", "n_pieces", "restored"])

    return run


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` for every row of ``docs``.

    ``pieces`` are the ids of the whole text under the model at ``model_path``, which only
    the calling process reads; null and empty texts have none. ``restored`` tells that they
    decode to the text again. (The mark that stands for a space in pieces comes back as a space.)
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))  # as large as the model's file
    return docs.select("doc_id", "text").mapInArrow(
        codec(shared), f"doc_id {kind}, pieces array<int>, n_pieces long, restored boolean")


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of the whole ``documents`` table."""
    return encode_documents(read_table(spark, folder, "documents"), model_file())
