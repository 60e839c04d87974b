"""Find benchmark passages inside documents.

Every run of 13 consecutive words of a benchmark item (an item of fewer words as
a whole) is a pattern of one Aho-Corasick automaton.  Each document is folded to
the same word form and scanned once; hits are mapped back to word positions and to
character offsets of the original text.
"""

from __future__ import annotations

import math
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import unused_name
from encore.llm.text_udf import text_function
from encore.llm.words import character_spans, phrase_key, split_words, word_ends
from encore.session import release, write_and_read

WINDOW_WORDS = 13
# Pattern text per automaton, which takes about 25 bytes per character.
SLICE_BYTES = 4 << 20

# Of a hit: the position of the word, and where it begins and ends in the text.
_OVERLAP = "n_words long, hits array<struct<word:int,start:int,end:int>>, item_ids array<string>"


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (pattern, item_id, size) rows; items without words have none."""
    def windows(text):
        words = split_words(text)
        size = min(window, len(words))
        return ([phrase_key(words[i:i + size]) for i in range(len(words) - size + 1)] if words else [], size)

    cut = text_function(lambda: windows, "patterns array<string>, size int")
    return (items.select(F.col(id_col).cast("string").alias("item_id"), cut(F.col(text_col)).alias("cut"))
            .select("item_id", F.explode("cut.patterns").alias("pattern"), F.col("cut.size").alias("size"))
            .distinct())


def _scanner(patterns: list[tuple[str, int, str | None]]):
    """Build the automaton and return the function that scans one text."""
    owners: dict[str, tuple[int, set]] = {}
    for pattern, size, item in patterns:
        owners.setdefault(pattern, (size, set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, found in owners.items():
        automaton.add_word(pattern, found)
    automaton.make_automaton()

    def scan(text):
        words = split_words(text)
        if not words or not owners:
            return len(words), [], []
        key = phrase_key(words)
        hits = list(automaton.iter(key))
        if not hits:
            return len(words), [], []
        last = np.searchsorted(word_ends(key), [end for end, _ in hits]) - 1
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, last + 1 - [size for _, (size, _) in hits], 1)
        np.add.at(change, last + 1, -1)
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        starts, ends = character_spans(text)
        items = set().union(*(items for _, (_, items) in hits)) - {None}
        places = zip(hit.tolist(), starts[hit].tolist(), ends[hit].tolist())
        return len(words), [dict(zip(("word", "start", "end"), place)) for place in places], sorted(items)

    return scan


def _overlap(n_words: Column, hits: Column, item_ids: Column) -> Column:
    """The overlap of a text from its hits in order; neighbouring hits form one span."""
    begins = F.filter(hits, lambda h, i: (i == 0) | (F.get(hits, i - 1)["word"] < h["word"] - 1))
    ends = F.filter(hits, lambda h, i: (i == F.size(hits) - 1) | (F.get(hits, i + 1)["word"] > h["word"] + 1))
    spans = F.zip_with(begins, ends, lambda a, b: F.struct(
        a["start"].alias("start"), b["end"].alias("end"), (b["word"] - a["word"] + 1).alias("n_words")))
    return F.struct(n_words.alias("n_words"), F.transform(hits, lambda h: h["word"]).alias("hit_words"),
                    item_ids.alias("item_ids"), spans.alias("spans"))


def mark_overlap(docs: DataFrame, items: DataFrame, text_col: str = "text", out_col: str = "overlap",
                 window: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with a struct column ``out_col`` (replacing one of that name).

    Its fields: ``n_words``; ``hit_words``, positions of words inside any occurring
    window; ``item_ids``, the items with occurring windows, sorted; ``spans``,
    disjoint character ranges of the original text, each with its number of words.  A null or wordless text has no words
    and no hits.  An item without an id still marks words but is not listed.
    Repeated items and repeated documents change nothing.

    The patterns are broadcast.  Their size is measured first: beyond
    ``slice_bytes`` they are cut into slices by hash, each broadcast alone and
    scanned for in a pass of its own, so memory stays bounded however large the
    benchmark is.  A pass writes only its hits, by the digest of the text, and the
    hits of all passes are merged: the result is the same for every number of slices.
    """
    spark = docs.sparkSession
    windows = write_and_read(benchmark_windows(items, window=window), "windows")
    total = windows.agg(F.sum(F.octet_length("pattern"))).first()[0] or 0
    slices = max(1, math.ceil(total / slice_bytes))
    # Items that share a window are spread over the slices too.
    part = F.pmod(F.xxhash64("pattern", "item_id"), F.lit(slices))

    def slice_finder(k: int):
        patterns = spark.sparkContext.broadcast(
            [tuple(r) for r in windows.where(part == k).select("pattern", "size", "item_id").collect()])
        return text_function(lambda: _scanner(patterns.value), _OVERLAP), patterns

    if slices == 1:
        find, _ = slice_finder(0)
        found = unused_name(docs, "found")
        marked = docs.withColumn(found, find(F.col(text_col)))
        return marked.withColumn(out_col, _overlap(*(F.col(found)[c] for c in ("n_words", "hits", "item_ids")))).drop(found)

    digest = F.sha2(F.col(text_col).cast("binary"), 256)
    passes = []
    for k in range(slices):
        find, patterns = slice_finder(k)
        hits = (docs.select(digest.alias("digest"), find(F.col(text_col)).alias("found")).where(F.size("found.hits") > 0)
                .groupBy("digest").agg(F.first("found").alias("found")))
        passes.append(write_and_read(hits, "overlap"))
        patterns.unpersist()
    merged = lambda field: F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("found")[field]))))
    own_digest, own_hits, own_items, own_size = (unused_name(docs, name) for name in ("digest", "hits", "items", "size"))
    found = write_and_read(reduce(DataFrame.unionByName, passes).groupBy("digest").agg(
        merged("hits").alias("hits"), merged("item_ids").alias("item_ids")), "overlap").toDF(own_digest, own_hits, own_items)
    release(*passes)
    count = text_function(lambda: lambda text: (len(split_words(text)),), "n_words long")
    none = lambda name: F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType))
    # The texts with hits grow with the corpus, so they are never broadcast.
    return (docs.withColumn(own_size, count(F.col(text_col)))
            .join(found.hint("merge"), digest == F.col(own_digest), "left")
            .withColumn(own_hits, none(own_hits)).withColumn(own_items, none(own_items))
            .withColumn(out_col, _overlap(F.col(own_size)["n_words"], F.col(own_hits), F.col(own_items)))
            .drop(own_digest, own_hits, own_items, own_size))


def without_passages(text_col: str = "text", overlap: str = "overlap", min_words: int = WINDOW_WORDS) -> Column:
    """The text without its benchmark passages of at least ``min_words`` words; marks and blanks around them stay.

    Shorter ones, such as an item of a single word, are ordinary language and stay.
    """
    text = F.col(text_col)
    cut = F.filter(F.col(overlap)["spans"], lambda s: s["n_words"] >= min_words)
    kept = F.transform(cut, lambda s, i: F.substring(
        text, s["end"] + 1, F.coalesce(F.get(cut, i + 1)["start"], F.length(text)) - s["end"]))
    return F.when(F.size(cut) == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), cut[0]["start"]), F.array_join(kept, "")))


def is_contaminated(overlap: str = "overlap"):
    """True where at least one word in twenty lies inside a benchmark passage."""
    n_hit = F.size(F.col(overlap)["hit_words"])
    return (n_hit > 0) & (20 * n_hit >= F.col(overlap)["n_words"])


def overlap_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how much of it stands in the benchmark, and in which items."""
    items_of = F.col("overlap.item_ids")
    return mark_overlap(docs.select("doc_id", "text"), items).select(
        "doc_id", F.col("overlap.n_words").alias("n_words"),
        F.size("overlap.hit_words").cast("long").alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.col("overlap.spans").alias("spans"))
