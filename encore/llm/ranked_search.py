"""Rank all documents for many search items at once, by how often they hold the items' rare terms.

The score of a document is a sum over an item's terms, and items share terms.  So items are evaluated together:

1. Shared term sets are mined: the two sums that most items still need together become one new sum, again and again.
   The result is a graph in which every sum has two parts and may serve many items.
2. Tasks evaluate the graph for some documents at a time.  Each partial sum is computed once for all items that use it.
3. Each task keeps the best documents of each item, and a window ranks what all tasks kept.

Scores are whole numbers, so they don't depend on the order of the additions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm.byte_level import blocks
from encore.llm.words import split_words
from encore.session import release, share_package, write_and_read

BEST = 10
# Items are evaluated together until they have this many terms; further ones follow in another pass.
ITEM_TERMS = 100_000
# Of an item with more shared terms, only the commonest are looked at for sums to share.
_MINED_TERMS = 64
_CELLS = 1 << 22


def share_sums(items: list[set[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Sums of two parts, and the parts of each item.

    Parts below ``n_terms`` are terms; the k-th sum is part ``n_terms + k``.  The parts of an item hold each of its terms once.
    """
    holders = defaultdict(set)
    for k, terms in enumerate(items):
        for term in terms:
            holders[term].add(k)
    parts = [set(terms) for terms in items]
    common = [heapq.nlargest(_MINED_TERMS, sorted(t for t in terms if len(holders[t]) > 1), key=lambda t: len(holders[t])) for terms in items]
    together = Counter(pair for terms in common for pair in combinations(sorted(terms), 2))
    heap = [(-n, *pair) for pair, n in together.items() if n > 1]
    heapq.heapify(heap)
    sums = []
    while heap:
        counted, a, b = heapq.heappop(heap)
        both = holders[a] & holders[b]
        if len(both) != -counted:  # Earlier sums have taken some of these items.
            if len(both) > 1:
                heapq.heappush(heap, (-len(both), a, b))
            continue
        new = n_terms + len(sums)
        sums.append((a, b))
        holders[a] -= both
        holders[b] -= both
        holders[new] = both
        for k in both:
            parts[k] -= {a, b}
        together = Counter(part for k in both for part in parts[k] if len(holders[part]) > 1)
        for part, n in together.items():
            if n > 1:
                heapq.heappush(heap, (-n, part, new))
        for k in both:
            parts[k].add(new)
    return sums, [sorted(own) for own in parts]


def _item_blocks(items: DataFrame, size: int) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, for as many items at a time as have ``size`` terms; rows of one item follow each other."""
    block, held = {}, 0
    for item_id, text in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if held >= size and item_id not in block:
            yield block
            block, held = {}, 0
        terms = block.setdefault(item_id, set())
        held -= len(terms)
        terms.update(split_words(text))
        held += len(terms)
    yield block


def count_terms(docs: DataFrame, terms: Iterable[bytes]) -> DataFrame:
    """(doc_id, n_terms, terms, times) of every document with a term at all.

    ``n_terms`` counts all its terms with repeats.  The two lists give the places in ``terms`` of those it holds, and how often.
    """
    share_package(docs.sparkSession)
    places = docs.sparkSession.sparkContext.broadcast({term: k for k, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = places.value
        for batch in batches:
            rows, sizes, ends, held, times = [], [], [0], [], []
            for k, text in enumerate(batch["text"]):
                found = [np.zeros(0, np.int64)]
                size = 0
                for part in blocks(text.as_py() or ""):
                    words = split_words(part)
                    size += len(words)
                    found.append(np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words)))
                if size:
                    own, often = np.unique(np.concatenate(found), return_counts=True)
                    inside = slice(int(own[0] < 0), None)
                    rows.append(k)
                    sizes.append(size)
                    held.append(own[inside])
                    times.append(often[inside])
                    ends.append(ends[-1] + len(held[-1]))
            if rows:
                lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x).astype(t)))
                         for x, t in ((held, np.int32), (times, np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), pa.array(sizes), *lists],
                                                 ["doc_id", "n_terms", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<long>")


def term_weights(n_docs: int, held_by: np.ndarray) -> np.ndarray:
    """Weight of each term by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)


class _Best:
    """The best documents of each item so far: highest score first, then smallest id, documents without an id last."""

    def __init__(self, n_items: int, count: int):
        self.count, self.least = count, np.ones(n_items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # Item, score, whether there is no id, id.

    def add(self, scores: np.ndarray, unnamed: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some documents, one row per item."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate((self.rows, np.stack((item, scores[item, doc], unnamed[doc], ids[doc]))), axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        last = place == self.count - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows = rows[:, place < self.count]


def _search_block(docs: DataFrame, block: dict[object, set[bytes]], item_type: T.DataType, best: int) -> DataFrame:
    """The best documents of each item of a block, as found by each task."""
    terms = sorted(set().union(*block.values()))
    place = {term: k for k, term in enumerate(terms)}
    sums, parts = share_sums([{place[t] for t in own} for own in block.values()], len(terms))
    counted = write_and_read(count_terms(docs, terms), "term-counts")
    n_docs, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = np.zeros(len(terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    kind = to_arrow_type(item_type)
    plan = docs.sparkSession.sparkContext.broadcast((term_weights(n_docs, held_by), sums, parts, list(block)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sums, parts, item_ids = plan.value
        kept, n_parts = _Best(len(parts), best), len(weights) + len(sums)
        step = max(1, _CELLS // max(1, n_parts))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                held, often = (batch[name].flatten().to_numpy() for name in ("terms", "times"))
                length = 100 - 90 + 90 * batch["n_terms"].to_numpy() * n_docs // total
                doc = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
                partial = np.zeros((n_parts, len(batch)), np.int64)
                partial[held, doc] = weights[held] * (1_000_000_000 * often // (1000 * often + 8 * length[doc]))
                for k, (a, b) in enumerate(sums, len(weights)):
                    np.add(partial[a], partial[b], out=partial[k])
                scores = np.zeros((len(parts), len(batch)), np.int64)
                for own, score in zip(parts, scores):
                    partial[own].sum(axis=0, out=score)
                ids = batch["doc_id"]
                kept.add(scores, ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64), ids.fill_null(0).to_numpy())
        item, score, unnamed, ids = kept.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(item_ids, kind).take(pa.array(item)), pa.array(ids, mask=unnamed.astype(bool)), pa.array(score)], ["item_id", "doc_id", "score"])

    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = write_and_read(counted.mapInArrow(search, schema), "found-documents")
    release(counted)
    return found


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, item_terms: int = ITEM_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``best`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A term is a run of digits, letters and non-ASCII characters, without regard to the case of A-Z.  Equal scores rank by
    ascending id.  Every row of ``docs`` is a document; rows of ``items`` with the same id are one item.  Items
    without terms, and documents that hold none of an item's terms, give no rows.
    """
    kind = items.schema["item_id"].dataType
    found = reduce(DataFrame.union, [_search_block(docs, block, kind, best) for block in _item_blocks(items, item_terms)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
