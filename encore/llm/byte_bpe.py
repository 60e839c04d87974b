"""Byte-level BPE encoding and decoding with numpy.

Texts are cut into pieces by a pattern.  Pieces of similar length fill the rows of a padded matrix of
byte tokens.  In each round every row merges its leftmost pair of lowest rank;
finished rows leave the matrix.  A hash table in arrays gives the rank of all pairs at once.
"""

from __future__ import annotations

import base64
import heapq
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_udf import text_function, texts_function

# How the vocabulary's texts are cut into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.iinfo(np.int32).max
_EMPTY = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20
_CELLS = 1 << 19
# Longer pieces are merged one by one: a row's work grows with the square of its length.
_LONGEST_ROW = 256
_CACHED_PIECES = 150_000
_BLOCK_CHARS = 1 << 20
# A text may be cut here without changing its pieces: none runs from a visible character into a space.
_CUT = re.compile(r"(?<=\S)(?= )")


class PairTable:
    """Rank of the token that two adjacent tokens merge to, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(a << 32 | b, rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None]
        keys, values = (np.array(x, t) for x, t in zip(zip(*pairs), (np.uint64, np.int32))) if pairs else (
            np.zeros(0, np.uint64), np.zeros(0, np.int32))
        bits = max(_SLOT_BITS, (2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, _EMPTY), np.full(1 << bits, _NONE, np.int32)
        slot = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == _EMPTY)
            taken, one_each = np.unique(slot[free], return_index=True)
            placed = free[one_each]
            self.keys[taken], self.values[taken] = keys[placed], values[placed]
            rest = np.delete(np.arange(len(keys)), placed)
            keys, values, slot = keys[rest], values[rest], slot[rest] + 1 & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MIX >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``_NONE`` where it doesn't merge or a token is negative padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        slot = self._slots(keys)
        there = self.keys[slot]
        found = np.where(there == keys, self.values[slot], _NONE)
        open_ = np.nonzero((there != keys) & (there != _EMPTY))
        while len(open_[0]):
            slot[open_] = slot[open_] + 1 & self.last
            there, wanted = self.keys[slot[open_]], keys[open_]
            found[open_] = np.where(there == wanted, self.values[slot[open_]], _NONE)
            open_ = tuple(x[(there != wanted) & (there != _EMPTY)] for x in open_)
        found[(left < 0) | (right < 0)] = _NONE
        return found


class ByteEncoder:
    """Encodes texts by the ranks of a vocabulary file and decodes token ids."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = PairTable(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of pieces, all rows merging one pair a round."""
        width = max(map(len, pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        length = np.array([len(p) for p in pieces])
        parts = np.where(np.arange(width) < length[:, None], self.of_byte[raw], -1)
        ranks = self.pairs.ranks(parts[:, :-1], parts[:, 1:])
        row, done = np.arange(len(pieces)), [None] * len(pieces)
        while len(row):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            best = ranks[np.arange(len(row)), at] if ranks.shape[1] else np.full(len(row), _NONE)
            going = best != _NONE
            if not going.all():
                for i in np.flatnonzero(~going):
                    done[row[i]] = parts[i, :length[i]]
                row, length, parts, ranks, at, best = (x[going] for x in (row, length, parts, ranks, at, best))
                if not len(row):
                    break
            rows, columns = np.arange(len(row)), np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), axis=1)
            parts[rows, at] = best
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            length -= 1
            # Only the pairs on both sides of the merged token have changed.
            for left in (at - 1, at):
                ok = np.flatnonzero((left >= 0) & (left < parts.shape[1] - 1))
                ranks[ok, left[ok]] = self.pairs.ranks(parts[ok, left[ok]], parts[ok, left[ok] + 1])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """Token ids of one long piece, from a heap of (rank, position)."""
        size, parts = len(piece), [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        rank = lambda i: self.ranks.get(parts[i] + parts[after[i]]) if after[i] < size else None
        heap = [(r, i) for i in range(size) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            if parts[i] is None or rank(i) != best:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = parts[i] + parts[gone], None, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [self.ranks[p] for p in parts if p is not None]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, in matrices of rows of similar length."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(raw) > _LONGEST_ROW:
                self.known[piece] = np.array(self._merge_long(raw), "<u4").tobytes()
            else:
                buckets.setdefault(len(raw) if len(raw) < 16 else 1 << len(raw).bit_length(), []).append((piece, raw))
        for width, members in buckets.items():
            step = max(1, _CELLS // width)
            for k in range(0, len(members), step):
                names, raws = zip(*members[k:k + step])
                for name, ids in zip(names, self._merge_rows(raws)):
                    self.known[name] = ids.astype("<u4").tobytes()

    def _encode_blocks(self, blocks: list[str]) -> list[bytes]:
        if len(self.known) > _CACHED_PIECES:
            self.known.clear()
        pieces = [self.pattern.findall(block) for block in blocks]
        self._learn(set().union(*pieces).difference(self.known))
        return [b"".join(map(self.known.__getitem__, of_block)) for of_block in pieces]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; none for null."""
        if sum(map(len, filter(None, texts))) <= 2 * _BLOCK_CHARS:
            return self._encode_blocks([text or "" for text in texts])
        return [b"".join(self._encode_blocks([block])[0] for block in _blocks(text or "")) for text in texts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _blocks(text: str):
    """Cut a long text where no piece is cut."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + _BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str = PATTERN) -> ByteEncoder:
    """One encoder for each vocabulary in a worker process, whatever number of tasks it runs."""
    return ByteEncoder(vocabulary, pattern)


def encode_texts(docs: DataFrame, vocabulary: str, pattern: str = PATTERN, text_col: str = "text",
                 out_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in a binary column, four bytes each, little-endian.

    ``vocabulary`` is the path of a rank file on the machine that plans the
    job; its few hundred kilobytes are broadcast.  Null and empty texts have no ids.
    """
    ranks = _broadcast(docs, vocabulary)

    def prepare():
        encoder = _encoder(ranks.value, pattern)
        return lambda texts: [(ids,) for ids in encoder.encode(texts)]

    return docs.withColumn(out_col, texts_function(prepare, "ids binary")(F.col(text_col))["ids"])


def decode_ids(docs: DataFrame, vocabulary: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's token ids stand for; null ids give none."""
    ranks = _broadcast(docs, vocabulary)

    def prepare():
        encoder = _encoder(ranks.value)
        return lambda ids: (encoder.decode(ids or b""),)

    return docs.withColumn(out_col, text_function(prepare, "text binary")(F.col(ids_col))["text"])


def _broadcast(docs: DataFrame, vocabulary: str):
    with open(vocabulary, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def token_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: token count and digests of its ids and of the decoded text."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
