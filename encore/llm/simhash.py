"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per bit position set in over half of the hashes of a
text's shingles, so texts that share most shingles differ in few bits.  To
find all pairs within a few bits, fingerprints are cut into segments: two
fingerprints that close must nearly agree on some segment.  Each fingerprint is
stored under its own segment values and looked up under all values in a
small Hamming ball around them; complete distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components, local_components
from encore.llm.text_udf import text_function
from encore.session import share_package, write_and_read

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
_SEED = 42
_HASHES_AT_ONCE = 1 << 16
# Stored fingerprints that one task compares its look-ups with at a time.
_BLOCK = 2048


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of the ``size``-word shingles of ``text``; 0 without words.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    of fewer words is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    count, ones = max(1, len(words) - size + 1), np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for begin in range(0, count, _HASHES_AT_ONCE):
        hashes = np.array([digest(join(words[i:i + size]), _SEED)
                           for i in range(begin, min(count, begin + _HASHES_AT_ONCE))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit column."""
    def signed(text):
        value = simhash(text, size)
        return (value - (value >> 63 << 64),)

    return docs.withColumn(out_col, text_function(lambda: signed, "value long")(F.col(text_col))["value"])


def segment_plan(segments: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(offset, width, radius) of each segment.

    With ``max_bits = segments * r + a``, two fingerprints within ``max_bits`` differ in at
    most r bits on one of the first a + 1 segments, or in at most r - 1 bits on one
    of the others; a radius of -1 means that a segment need not be searched.
    """
    radius, rest = divmod(max_bits, segments)
    edges = [BITS * k // segments for k in range(segments + 1)]
    return [(edges[k], edges[k + 1] - edges[k], radius if k <= rest else radius - 1) for k in range(segments)]


def _flips(width: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` of the lowest ``width`` bits."""
    return [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _links(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Verified links of rows sorted by bucket, the stored ones first in each.

    Only a bucket's stored rows, of bounded number, stay in memory while its
    look-ups stream by.  Links are reduced to stars before they leave.
    """
    kept = None
    for frame in frames:
        bucket, lookup = frame["bucket"].to_numpy(), frame["lookup"].to_numpy()
        prints, node = frame["fingerprint"].to_numpy().view(np.uint64), frame["node"].to_numpy()
        if kept and len(bucket) and kept[0][0] == bucket[0]:
            bucket, prints, node = (np.concatenate(x) for x in zip(kept, (bucket, prints, node)))
            lookup = np.concatenate((np.zeros(len(kept[0]), lookup.dtype), lookup))
        if not len(bucket):
            continue
        new = np.concatenate(([True], bucket[1:] != bucket[:-1]))
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        stored = np.add.reduceat(lookup == 0, first)
        tail = slice(first[-1], first[-1] + stored[-1])
        kept = (bucket[tail], prints[tail], node[tail]) if stored[-1] else None
        rows = np.flatnonzero((lookup == 1) & (stored[group] > 0))
        pairs = stored[group[rows]]
        found = []
        for part in np.array_split(rows, max(1, int(pairs.sum() >> 20))):
            n = stored[group[part]]
            left = np.repeat(part, n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[group[part]], n)
            near = (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits) & (node[left] != node[right])
            if near.any():
                found.append(local_components(node[left[near]], node[right[near]]))
        if found:
            a, b = local_components(*(np.concatenate(x) for x in zip(*found)))
            yield pd.DataFrame({"a": a, "b": b})


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = 3) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: (fingerprint, node).  The links
    span the same components as all close pairs without listing every pair.
    More segments give fewer look-ups per fingerprint but larger buckets.
    A bucket with many stored fingerprints is cut into blocks and its look-ups
    are repeated for each, so no task holds a whole hot bucket.
    """
    share_package(prints.sparkSession)
    plan = [(k, *x) for k, x in enumerate(segment_plan(segments, max_bits)) if x[2] >= 0]
    value = lambda offset, width: F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
    stored = prints.select("fingerprint", "node", F.explode(F.array(*(
        F.struct(F.lit(k).alias("segment"), value(offset, width).alias("value"))
        for k, offset, width, _ in plan))).alias("key")).select("fingerprint", "node", "key.*")

    def ball(k, offset, width, radius):
        masks = F.array(*(F.lit(m).cast("long") for m in _flips(width, radius)))
        return F.transform(masks, lambda mask: F.struct(
            F.lit(k).alias("segment"), value(offset, width).bitwiseXOR(mask).alias("value")))

    lookups = (prints.select("fingerprint", "node", F.explode(F.concat(*(ball(*x) for x in plan))).alias("key"))
               .select("fingerprint", "node", "key.*"))

    # Buckets of over one block: fewer than (segments x fingerprints / block) rows.
    large = write_and_read(stored.groupBy("segment", "value").agg(F.count("*").alias("n")).where(F.col("n") > _BLOCK)
                           .select("segment", "value", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")), "buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    stored = (stored.join(large, ["segment", "value"], "left")
              .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")).withColumn("lookup", F.lit(0)))
    lookups = (lookups.join(large, ["segment", "value"], "left")
               .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn("lookup", F.lit(1)))
    rows = stored.unionByName(lookups).select(
        F.xxhash64("segment", "value", "block").alias("bucket"), "lookup", "fingerprint", "node")
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "lookup")
            .mapInPandas(lambda frames: _links(frames, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, segments: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents linked by close fingerprints.

    The component is the smallest document id reachable over links of at most
    ``max_bits`` differing bits.  Texts without words, null ones included, have
    fingerprint zero and link like any other.  Repeated rows come out repeated.
    Documents with equal fingerprints are folded to one node first.
    """
    prints = write_and_read(fingerprints(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), size=size)
        .select("doc_id", "fingerprint"), "fingerprints")
    nodes = write_and_read(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
                           .where("node is not null"), "nodes")
    components = connected_components(near_links(nodes, max_bits, segments))
    classes = write_and_read(nodes.join(components, "node", "left")
                             .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document with its fingerprint in hexadecimal and its group."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
