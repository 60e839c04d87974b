"""Pack documents into token sequences of fixed length with as few sequences as possible.

Lengths are whole numbers up to the capacity, so the whole corpus is known to the planner as one
count per length.  The planner follows linear grouping:

1. Large lengths are sorted, cut into groups of equal cardinality, and rounded up to the longest of their group.
2. The best configurations of these few sizes (how many of each stand in one sequence) come from a linear program.
3. Actual documents take the places of the rounded ones, which leaves some room.
4. Small documents, and large ones that no whole configuration took, go where they fit best, longest first.

Documents of equal length are interchangeable.  The plan therefore lists runs: the i-th to j-th document of a length
go to successive sequences.  It grows with the capacity, not with the corpus, and tasks look up their documents in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.byte_level import byte_level_encoder
from encore.session import share_package, write_and_read

CAPACITY = 1024
END_ID = 2
GROUPS = 96
# Documents are large if fewer than this many fit in a sequence; each number is tried and the best plan kept.
LARGE = (2, 3, 6)
_LEAST_GAIN = 1e-7
_HELD_TOKENS = 1 << 21


def _best_configuration(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The configuration (how many of each size) with the largest total price that fits, and that price."""
    room = np.arange(capacity + 1) - sizes[:, None]
    value, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // sizes.min()):
        worth = np.where(room >= 0, prices[:, None] + value[room], -np.inf)
        choice = worth.argmax(axis=0)
        better = worth[choice, np.arange(capacity + 1)]
        choices.append(np.where(better > value, choice, -1))
        value = np.maximum(better, value)
    chosen, left = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[left] >= 0:
            chosen[choice[left]] += 1
            left -= sizes[choice[left]]
    return chosen, value[capacity]


def best_configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations and how often to use each, so that ``demand`` of all ``sizes`` is met by the least total.

    Starts from sequences with one size only and swaps in the configuration with the largest value at the current
    prices of the sizes, until none is worth more than the sequence it takes.
    """
    alone = capacity // sizes
    basis, inverse, used = np.diag(alone).astype(float), np.diag(1 / alone), demand / alone
    while True:
        new, value = _best_configuration(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + _LEAST_GAIN:
            return basis.T.astype(np.int64), used
        change = inverse @ new
        ratio = np.where(change > _LEAST_GAIN, used / np.maximum(change, _LEAST_GAIN), np.inf)
        out = ratio.argmin()
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        basis[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


@dataclass
class Layout:
    """Runs of documents, in descending order of length: where each run begins and where its first document goes.

    A run puts ``each`` documents of one length side by side in every sequence.
    """
    before: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray
    n_sequences: int

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these lengths and numbers within their length."""
        position = self.before[length] + number
        run = np.searchsorted(self.start, position, "right") - 1
        within = position - self.start[run]
        return (self.sequence[run] + within // self.each[run],
                self.offset[run] + within % self.each[run] * self.length[run])


class _Planner:
    """Places runs of equal documents in runs of sequences with equal room."""

    def __init__(self, capacity: int):
        self.capacity, self.n_sequences = capacity, 0
        self.rooms: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, how many)
        self.runs: list[tuple[int, int, int, int, int]] = []

    def open(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count

    def put(self, start: int, length: int, sequence: int, room: int, each: int = 1) -> None:
        self.runs.append((start, length, sequence, self.capacity - room, each))

    def fill(self, count: int, slots: list[list[tuple[int, int, int]]]) -> None:
        """Open ``count`` sequences; each slot is a list of runs (start, length, how many) of that many documents."""
        bins = [(self.open(count), count, self.capacity)]
        for slot in slots:
            after, runs = [], iter(slot)
            start, length, left = next(runs)
            for sequence, n, room in bins:
                while n:
                    if not left:
                        start, length, left = next(runs)
                    taken = min(n, left)
                    self.put(start, length, sequence, room)
                    after.append((sequence, taken, room - length))
                    start, left, sequence, n = start + taken, left - taken, sequence + taken, n - taken
            bins = after
        for sequence, n, room in bins:
            self.rooms[room].append((sequence, n))

    def best_fit(self, start: int, length: int, count: int) -> None:
        """Put documents of one length where the least room is left that holds them, else in new sequences."""
        while count:
            room = next((r for r in range(length, self.capacity + 1) if self.rooms[r]), None)
            if room is None:
                room, new = self.capacity, -(-count // (self.capacity // length))
                self.rooms[room].append((self.open(new), new))
            sequence, bins = self.rooms[room].pop()
            each = room // length
            full = min(bins, count // each)
            if full:
                self.put(start, length, sequence, room, each)
                self.rooms[room - each * length].append((sequence, full))
                start, count, sequence, bins = start + full * each, count - full * each, sequence + full, bins - full
            if bins and count:
                # Fewer than one sequence takes: all go side by side into the next one.
                self.put(start, length, sequence, room, each)
                self.rooms[room - count * length].append((sequence, 1))
                count, sequence, bins = 0, sequence + 1, bins - 1
            if bins:
                self.rooms[room].append((sequence, bins))


def plan_layout(counts: np.ndarray, groups: int = GROUPS, large: tuple[int, ...] = LARGE) -> Layout:
    """Where all documents go, given how many there are of each length (``counts[length]``)."""
    return min((_plan(counts, groups, fit) for fit in large), key=lambda layout: layout.n_sequences)


def _plan(counts: np.ndarray, groups: int, fit: int) -> Layout:
    """The plan in which documents are large if fewer than ``fit`` of them fill a sequence."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity, 0, -1)
    ends = np.cumsum(counts[lengths])
    before = np.zeros(capacity + 1, np.int64)
    before[lengths] = ends - counts[lengths]

    def runs(start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """(start, length, how many) of the documents at these positions in descending order of length."""
        while start < stop:
            k = np.searchsorted(ends, start, "right")
            n = min(stop, int(ends[k])) - start
            yield start, int(lengths[k]), n
            start += n

    planner = _Planner(capacity)
    # Whole sequences need no planning, and large documents are those between them and the small ones.
    whole, large = int(counts[capacity]), int(counts[capacity // fit + 1:].sum())
    rest = [(0, whole)]
    if large > whole:
        cuts = np.unique(np.linspace(whole, large, groups + 1).astype(np.int64))
        taken, stop = cuts[:-1].copy(), cuts[1:]
        sizes = lengths[np.searchsorted(ends, taken, "right")]
        chosen, used = best_configurations(sizes, (stop - taken).astype(float), capacity)
        for configuration, times in sorted(zip(chosen.tolist(), np.floor(used + _LEAST_GAIN).astype(int).tolist())):
            places = [g for g, n in enumerate(configuration) for _ in range(n)]
            # A size may be planned more often than there are documents.
            times = min([times, *((stop[g] - taken[g]) // configuration[g] for g in set(places))])
            if times > 0:
                slots = []
                for g in places:
                    slots.append(list(runs(int(taken[g]), int(taken[g] + times))))
                    taken[g] += times
                planner.fill(int(times), slots)
        rest += zip(taken.tolist(), stop.tolist())
    rest.append((large, int(ends[-1])))
    for start, stop in rest:
        for run in runs(start, stop):
            planner.best_fit(*run)
    found = np.array(sorted(planner.runs), np.int64).reshape(-1, 5).T
    return Layout(before, *found, planner.n_sequences)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, ids, part, length, number): the token ids of each document in pieces that fit.

    Longer documents are cut into pieces of ``capacity`` tokens after a first piece that takes the remainder.
    ``number`` counts the pieces of one length within a written part.
    """
    share_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_level_encoder(definition.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows, held = [], 0
            for k, text in enumerate(batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    rows.append((k, piece, start, ids[start:stop].tobytes(), part, stop - start, seen[stop - start]))
                    seen[stop - start] += 1
                held += len(ids)
                if held >= _HELD_TOKENS:
                    yield _piece_batch(batch["doc_id"], rows)
                    rows, held = [], 0
            if rows:
                yield _piece_batch(batch["doc_id"], rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, ids binary, part int, length int, number long")


def _piece_batch(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    document, *columns = zip(*rows)
    types = {"piece": pa.int32(), "start": pa.int64(), "ids": pa.binary(), "part": pa.int32(), "length": pa.int32(), "number": pa.int64()}
    arrays = [pa.array(values, kind) for values, kind in zip(columns, types.values())]
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(document)), *arrays], ["doc_id", *types])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, ids, sequence_id, offset) of every piece of ``docs(doc_id, text)``.

    ``tokenizer`` is the path of a byte-level tokenizer file on the machine that plans the job.  ``end_id`` closes every
    document; a null or empty text has nothing else.  ``ids`` are little-endian unsigned 32-bit integers.  Ids of documents
    may be null or repeat: each row is a document of its own.
    """
    pieces = write_and_read(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that its size is known before the join: a few numbers for each part of the pieces.
    counts = write_and_read(pieces.groupBy("part", "length").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    totals = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        totals[row["length"]] = row["n"]
    layout = plan_layout(totals)

    @F.pandas_udf("sequence_id long, offset int")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = layout.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(counts, ["part", "length"]).withColumn("place", place("length", F.col("number") + F.col("before")))
            .select("doc_id", "piece", "start", "ids", "place.*"))


def packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece of a document: its length and checksum, and where it stands."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", F.col("offset").cast("long").alias("offset"))
