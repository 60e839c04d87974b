"""Align the tokens that two tokenizers give for the same texts.

Byte offsets where tokens of both end cut a text into groups: the smallest stretches that both write with whole tokens.
Texts are read in byte ranges, and a token belongs to the range in which it ends.  A range alone gives a fragment:

- the open head: tokens up to the first common end, whose group began in an earlier range
- closed groups
- the open tail: tokens after the last common end

Two neighbouring fragments join to one, the tail of the first and the head of the second closing one more group.  Joining is
associative, so the ranges of a very long text are aligned in different tasks and joined as a tree.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.byte_level import ByteLevelEncoder, id_array
from encore.session import release, share_package, write_and_read

RANGE_BYTES = 1 << 16
_JOINED_AT_ONCE = 32
_HELD_LINKS = 1 << 20
_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
# In front of a blank between two visible characters: no token of either kind goes across.
_CUT = re.compile(rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|[\xe0\xe4-\xed][\x80-\xbf]{2})(?= [!-~\xc3-\xe0\xe4-\xf4])")


@dataclass
class Tokens:
    """Tokens of both kinds in order: their ids and the byte offsets of their ends."""
    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))

    def part(self, a: slice, b: slice) -> Tokens:
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])


@dataclass
class Groups:
    """Closed groups: their text, how many tokens and groups there are, and how often each pair of ids is linked."""
    text: list[str]
    size: np.ndarray
    links: list[np.ndarray]
    times: list[np.ndarray]

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.text + other.text, self.size + other.size, self.links + other.links, self.times + other.times)

    def compact(self) -> Groups:
        """The same with one text and one entry per pair of ids."""
        links, where = np.unique(np.concatenate(self.links), return_inverse=True)
        times = np.bincount(where, np.concatenate(self.times), len(links)).astype(np.int64)
        return Groups(["".join(self.text)], self.size, [links], [times])


_NO_TOKENS = Tokens(*(np.zeros(0, np.int64) for _ in range(4)))
_NO_GROUPS = Groups([], np.zeros(3, np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)])


@dataclass
class Fragment:
    """A stretch of text: open head, closed groups and open tail; without a common end, all tokens are the head."""
    head: Tokens
    closed: Groups | None
    tail: Tokens


class Aligner:
    """Tokenizes texts with both tokenizers and aligns them."""

    def __init__(self, definition: str, model: bytes):
        self.a = ByteLevelEncoder(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(len(self.b))
        pieces = [self.b.id_to_piece(i) for i in ids]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("Pieces of this model join words, so texts can't be cut between words.")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in zip(ids, pieces)]
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self.first_b = max(self.a.tokens) + 1
        self.a_lengths = np.array([len(self.a.tokens.get(i, b"")) for i in range(self.first_b)])
        # Every id as it stands in the text of a group: before another of its kind, and as the last one.
        self.written = [f"{i}{mark}" for i in range(self.first_b) for mark in ",|"] + [f"{i}{mark}" for i in ids for mark in ",;"]

    def tokens(self, text: str, start: int = 0) -> Tokens | None:
        """Tokens of a text that begins with a blank, at byte ``start``; None if they don't give the text back."""
        raw, a, b = text.encode(), self.a.encode(text), self.b.encode(text[1:])
        if b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return None
        a, b = a.astype(np.int64), id_array(b).astype(np.int64)
        return Tokens(a, start + np.cumsum(self.a_lengths[a]), b, start + np.cumsum(self.b_lengths[b]))

    def close(self, tokens: Tokens) -> Groups:
        """The groups of tokens that begin at a common offset and end at one."""
        a, b = tokens.a, tokens.b
        # The last token of the other kind that each one touches, and whether both end there.
        last = np.searchsorted(tokens.b_ends, tokens.a_ends)
        a_closes = tokens.b_ends[last] == tokens.a_ends
        b_closes = np.zeros(len(b), bool)
        b_closes[last[a_closes]] = True
        first = np.concatenate(([0], (last + a_closes)[:-1]))
        touched = last - first + 1
        stops = np.cumsum(touched)
        links = np.repeat(a, touched) << 32 | b[np.arange(stops[-1]) - np.repeat(stops - touched - first, touched)]
        # Tokens of the first kind, then those of the second, group by group.
        a_stops, b_stops = np.flatnonzero(a_closes) + 1, np.flatnonzero(b_closes) + 1
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.concatenate(([0], b_stops))[np.cumsum(a_closes) - a_closes]] = 2 * a + a_closes
        written[np.arange(len(b)) + a_stops[np.cumsum(b_closes) - b_closes]] = 2 * (b + self.first_b) + b_closes
        text = "".join(map(self.written.__getitem__, written.tolist()))
        return Groups([text], np.array([len(a), len(b), len(a_stops)]), [links], [np.ones(len(links), np.int64)])

    def fragment(self, tokens: Tokens) -> Fragment:
        common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
        if not len(common):
            return Fragment(tokens, None, _NO_TOKENS)
        a, b = (np.searchsorted(ends, common[[0, -1]], "right") for ends in (tokens.a_ends, tokens.b_ends))
        inner = tokens.part(slice(*a), slice(*b))
        return Fragment(tokens.part(slice(a[0]), slice(b[0])), self.close(inner) if len(inner.a) else _NO_GROUPS,
                        tokens.part(slice(a[1], None), slice(b[1], None)))

    def join(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """Both stretches as one; None stands for text that tokens don't give back, and spreads."""
        if left is None or right is None:
            return None
        if left.closed is None:
            return Fragment(left.head + right.head, right.closed, right.tail)
        if right.closed is None:
            return Fragment(left.head, left.closed, left.tail + right.head)
        between = left.tail + right.head
        middle = self.close(between) if len(between.a) else _NO_GROUPS
        return Fragment(left.head, left.closed + middle + right.closed, right.tail)


# The beginning of a text is a common end with nothing before it.
_BEGINNING = Fragment(_NO_TOKENS, _NO_GROUPS, _NO_TOKENS)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def byte_ranges(text: str, size: int) -> Iterator[tuple[int, int, int, str]]:
    """(from, to, start, words) of the byte ranges of a text with a blank in front.

    ``words`` begins at byte ``start`` and holds all words that reach into the range, so its tokens are those of
    the whole text.  A range that no word begins in is joined to the one before.
    """
    raw = b" " + text.encode()
    cuts = np.fromiter((cut.end() for cut in _CUT.finditer(raw)), np.int64)
    cuts = np.concatenate(([0], cuts, [len(raw)]))
    borders = np.arange(size, len(raw), size)
    _, kept = np.unique(np.searchsorted(cuts, borders, "right"), return_index=True)
    borders = [0, *borders[kept].tolist(), len(raw)]
    for begin, end in zip(borders, borders[1:]):
        start = int(cuts[np.searchsorted(cuts, begin, "right") - 1])
        yield begin, end, start, raw[start:cuts[np.searchsorted(cuts, end)]].decode()


def _batch(doc_ids: pa.Array, found: list[Fragment | None]) -> pa.RecordBatch:
    """Rows of whole documents."""
    closed = [_NO_GROUPS if f is None else f.closed.compact() for f in found]
    links, times = (np.concatenate([x[0] for x in each]) for each in ([c.links for c in closed], [c.times for c in closed]))
    ends = np.cumsum([0, *(len(c.links[0]) for c in closed)])
    fields = [pa.array(x.astype(np.int32)) for x in (links >> 32, links & 0xFFFFFFFF, times)]
    sizes = np.stack([c.size for c in closed]).T
    texts = pa.array(["".join(c.text)[:-1] for c in closed], pa.string())
    return pa.RecordBatch.from_arrays(
        [doc_ids, *map(pa.array, sizes), texts, pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))],
        ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def align_documents(docs: DataFrame, tokenizer: str, model: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) of every row of ``docs(doc_id, text)``, each with a blank in front.

    ``tokenizer`` (A) is the path of a byte-level tokenizer file and ``model`` (B) that of a sentencepiece model, both on the
    machine that plans the job.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of each group.  ``links`` counts, for each pair of
    ids, how often their tokens overlap.  Null and empty texts, and those that a tokenizer doesn't give back, have no tokens.
    The groups of one document are one value, so a text may have up to about 400 MB.
    """
    spark = docs.sparkSession
    share_package(spark)
    with open(tokenizer, encoding="utf-8") as a, open(model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            found, held, done = [], 0, 0
            for text in batch["text"]:
                tokens = aligner.tokens(f" {text}") if (text := text.as_py()) else None
                found.append(tokens and aligner.join(_BEGINNING, aligner.fragment(tokens)))
                held += len(tokens.a) if tokens else 0
                if held > _HELD_LINKS:
                    yield _batch(batch["doc_id"].slice(done, len(found)), found)
                    found, held, done = [], 0, done + len(found)
            if found:
                yield _batch(batch["doc_id"].slice(done), found)

    return docs.where(~is_long).mapInArrow(align, _SCHEMA).union(
        _align_long(docs.where(is_long), lambda: _aligner(*files.value), range_bytes))


def _align_long(docs: DataFrame, aligner: Callable[[], Aligner], range_bytes: int) -> DataFrame:
    """The same for long texts, whose byte ranges are shared out among tasks and then joined, some neighbours at a time."""
    fragment = "doc_id long, document long, place long, fragment binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, document, text in zip(batch["doc_id"], batch["document"], batch["text"]):
                for place, (begin, end, start, words) in enumerate(byte_ranges(text.as_py(), range_bytes)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()], pa.int64()), *(pa.array([x]) for x in (document.as_py(), place, begin, end, start, words))],
                        ["doc_id", "document", "place", "begin", "end", "start", "words"])

    def fragments(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner()
        for batch in frames:
            for row in range(len(batch)):
                begin, end, start, words = (batch[name][row].as_py() for name in ("begin", "end", "start", "words"))
                if tokens := own.tokens(words, start):
                    inside = [slice(*np.searchsorted(ends, (begin, end), "right")) for ends in (tokens.a_ends, tokens.b_ends)]
                    tokens = own.fragment(tokens.part(*inside))
                    if tokens.closed:
                        tokens.closed = tokens.closed.compact()
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name].slice(row, 1) for name in ("doc_id", "document", "place")), pa.array([pickle.dumps(tokens)])],
                    ["doc_id", "document", "place", "fragment"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        whole = reduce(aligner().join, map(pickle.loads, rows["fragment"]))
        if whole and whole.closed:
            whole.closed = whole.closed.compact()
        return rows[:1].assign(place=rows["place"].iloc[0] // _JOINED_AT_ONCE, fragment=[pickle.dumps(whole)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner()
        for batch in batches:
            for row in range(len(batch)):
                yield _batch(batch["doc_id"].slice(row, 1), [own.join(_BEGINNING, pickle.loads(batch["fragment"][row].as_py()))])

    # Written, so that the numbers that tell documents apart never change.
    ranges = write_and_read(docs.withColumn("document", F.monotonically_increasing_id()).mapInArrow(
        cut, "doc_id long, document long, place long, begin long, end long, start long, words string"), "byte-ranges")
    places = ranges.agg(F.max("place")).first()[0] or 0
    parts = write_and_read(ranges.repartition("document", "place").mapInArrow(fragments, fragment), "fragments")
    release(ranges)
    while places:
        joined = write_and_read(parts.groupBy("document", F.floor(F.col("place") / _JOINED_AT_ONCE)).applyInPandas(join, fragment), "fragments")
        release(parts)
        parts, places = joined, places // _JOINED_AT_ONCE
    return parts.mapInArrow(finish, _SCHEMA)


def alignment_report(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """One row per document: sizes and checksum of its groups, and how common its links are in the corpus.

    The count of a pair of ids is the number of documents that link it.  ``n_best`` is the number of links whose count is the highest of
    their first id, and ``count_sum`` the sum of the counts of all links.
    """
    aligned = write_and_read(align_documents(docs, tokenizer, model).select(
        F.monotonically_increasing_id().alias("document"), "doc_id", "n_a", "n_b", "n_groups",
        F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"), "links"), "alignments")
    links = aligned.select("document", F.inline("links"))
    # Written, so that its size is known before the join: it grows with the vocabularies, not with the corpus.
    counts = write_and_read(links.groupBy("a", "b").agg(F.count("*").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("a"))), "link-counts")
    sums = links.join(counts, ["a", "b"]).groupBy("document").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    found = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return aligned.join(sums, "document", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *map(found, ("n_links", "n_best", "count_sum")), "groups_sha256")
