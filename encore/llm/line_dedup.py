"""Remove passages that already stood in an earlier document or earlier in the text.

A passage is a run of at least 50 words, wherever it begins and ends and however it is broken
into lines.  Every run of exactly 50 words is a window, and a word is cut if some window over it
stood before.  Listing all windows would take a row per word, so texts are winnowed: each window
selects its smallest word hash (the first of equal ones), and neighbouring windows that select the
same place form a block.  The words from that place on are the block's fingerprint.  Equal windows select
the same place inside themselves, so every repeat is guaranteed to share a fingerprint.  Places with equal
fingerprints are joined.  Equal blocks are settled whole; where the blocks around a fingerprint differ, which is
at the ends of repeated passages, the match is extended to single windows.
Everything is DataFrame code, and no pairs of documents are ever listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.columns import unused_name
from encore.session import release, write_and_read

MIN_WORDS = 50

# Words that a fingerprint covers.
_FINGERPRINT_WORDS = 16
# Bits that hold the position of any word.
_POSITION_BITS = 31
_BLANKS = " \t\n\x0b\f\r"

_DOC = ("doc_id", "text_hash")


def _word_hashes(text: str) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(_BLANKS)), r"\s+"), lambda word: F.xxhash64(word))


def _hash_of(first: Column, last: Column) -> Column:
    """The hash of the words from ``first`` to ``last``, in order."""
    return F.xxhash64(F.slice("words", first + 1, last - first + 1))


def _passage(first: Column, last: Column) -> list[Column]:
    """Two independent hashes of the same words: 96 bits, so that different passages never pass for equal ones."""
    return [_hash_of(first, last).alias("passage"), F.hash(F.slice("words", first + 1, last - first + 1)).alias("proof")]


def passage_blocks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Blocks of neighbouring windows that select the same smallest hash.

    ``docs`` holds (doc_id, text_hash, text).  A block has its first and last word, ``passage`` and ``proof``,
    hashes of its words in order, and ``fingerprint``, which equal windows share.
    """
    size = min(_FINGERPRINT_WORDS, min_words)
    # Places that a window can select.
    span = min_words - size + 1
    final, first, mark, least = F.size("words") - min_words, F.col("first"), F.col("mark"), F.col("least")
    # The hash stands above the position, so the least entry is the first of the smallest hashes.
    placed = F.transform("words", lambda word, i: F.shiftleft(word, _POSITION_BITS).bitwiseOR(i.cast("long")))
    smallest = lambda begin, length: F.array_min(F.slice("placed", begin + 1, length))
    # A block begins where the smallest hash of this window and the one before leaves or enters.
    changes = smallest(F.greatest(first, F.lit(1)) - 1, F.lit(span + 1)).isin(
        F.get("placed", first - 1), F.get("placed", first + (span - 1)))
    blocks = (docs.select(*_DOC, _word_hashes("text").alias("words")).where(final >= 0)
              .select(*_DOC, "words", placed.alias("placed"))
              .select(*_DOC, "words", "placed", F.explode_outer(F.sequence(F.lit(0), final)).alias("first"))
              .where((first == 0) | changes)
              .withColumn("least", smallest(first, F.lit(span)))
              .withColumn("mark", least.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"))
              .withColumn("larger", F.lit(0)))
    # It ends before a smaller hash enters: count the larger ones behind the mark by halving steps.
    step = 1 << (span - 1).bit_length()
    while step := step // 2:
        reach = F.col("larger") + step
        blocks = blocks.withColumn("larger", F.when(
            (reach < span) & F.coalesce(smallest(mark + 1, reach) > least, F.lit(True)), reach).otherwise(F.col("larger")))
    last = F.least(mark + F.col("larger") - (span - 1), final) + (min_words - 1)
    return (blocks.withColumn("last", last)
            .select(*_DOC, "first", "last", *_passage(first, F.col("last")),
                    _hash_of(mark, mark + (size - 1)).alias("fingerprint")))


def _judge(blocks: DataFrame, min_words: int, keep: str) -> DataFrame:
    """Blocks with ``repeated``: whether an equal one stood before, clear of this one's windows.

    Only those for which ``keep`` holds are written; ``blocks`` is then released.
    """
    place = F.struct(*_DOC, "first")
    earliest = write_and_read(blocks.groupBy("passage", "proof").agg(F.min(place).alias("origin"), F.max(place).alias("other"))
                              .where("origin < other").select("passage", "proof", "origin"), "passages")
    same_text = (F.col("doc_id").eqNullSafe(F.col("origin.doc_id"))
                 & (F.col("text_hash") == F.col("origin.text_hash")))
    clear = ~same_text | (F.col("first") >= F.col("origin.first") + min_words)
    judged = write_and_read(blocks.join(earliest, ["passage", "proof"], "left")
                            .withColumn("repeated", F.col("origin").isNotNull() & clear)
                            .where(keep).select(*_DOC, "first", "last", "repeated"), "judged")
    release(earliest, blocks)
    return judged


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, repeats): disjoint ranges of words that repeat an earlier passage.

    Earlier means a smaller document id, or a place before it in the same text that it does not
    overlap.  Fingerprints and passages are grouped by partial aggregates and joined to
    written tables, so one that stands in a large share of all documents is split over tasks.
    """
    blocks = write_and_read(passage_blocks(docs, min_words), "blocks")
    shared = write_and_read(blocks.groupBy("fingerprint").agg(
        F.count("*").alias("n"), (F.min("passage") < F.max("passage")).alias("mixed"))
        .where("n > 1").select("fingerprint", "mixed"), "fingerprints")
    found = write_and_read(blocks.join(shared, "fingerprint").drop("fingerprint"), "found")
    release(blocks, shared)
    judged = _judge(found, min_words, "repeated or mixed")
    # The first of equal blocks is never repeated itself, so the first place of every window is among these.
    unsure = (judged.where("not repeated").groupBy(*_DOC).agg(F.collect_set(F.struct("first", "last")).alias("blocks"))
              .withColumnsRenamed({name: f"own_{name}" for name in _DOC}).hint("merge"))
    windows = (docs.join(unsure, F.col("doc_id").eqNullSafe(F.col("own_doc_id")) & (F.col("text_hash") == F.col("own_text_hash")))
               .select(*_DOC, _word_hashes("text").alias("words"), "blocks")
               .select(*_DOC, "words", F.explode_outer("blocks").alias("block"))
               .select(*_DOC, "words", F.explode_outer(F.sequence("block.first", F.col("block.last") - (min_words - 1))).alias("first"))
               .withColumn("last", F.col("first") + (min_words - 1))
               .select(*_DOC, "first", "last", *_passage(F.col("first"), F.col("last"))))
    single = _judge(write_and_read(windows, "windows"), min_words, "repeated")
    later = judged.where("repeated").unionByName(single).drop("repeated")
    # Merge touching ranges: one begins a new island if it starts after all earlier ones ended.
    of_doc = Window.partitionBy(*_DOC).orderBy("first", "last")
    ended = F.max("last").over(of_doc.rowsBetween(Window.unboundedPreceding, -1))
    islands = (later.withColumn("new", F.coalesce(F.col("first") > ended + 1, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("new").over(of_doc.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*_DOC, "island").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return islands.groupBy(*_DOC).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("repeats"))


def _close_gap(before: Column, rest: Column, at_start: Column) -> Column:
    """``rest`` of a text, moved up to where a cut passage began; ``before`` are the blanks that stood before it.

    Whole lines go with one line break; where a line is cut in part, its other part keeps its place.
    """
    after = F.regexp_extract(rest, r"\A\s*", 0)
    body = F.substring(rest, F.length(after) + 1, F.length(rest))
    # The ends of the text count as line breaks, which are taken off again.
    at_end = body == ""
    left, right = F.concat(F.when(at_start, "\n").otherwise(""), before), F.concat(after, F.when(at_end, "\n").otherwise(""))
    blanks = (F.when(~F.contains(right, F.lit("\n")), left).when(~F.contains(left, F.lit("\n")), right)
              .otherwise(F.concat(F.regexp_replace(left, r"[^\n]*\z", ""), F.regexp_replace(right, r"\A[^\n]*\n", ""))))
    begin = F.when(at_start, 2).otherwise(1)
    length = F.length(blanks) - begin + 1 - F.when(at_end, 1).otherwise(0)
    return F.concat(F.substring(blanks, begin, F.greatest(length, F.lit(0))), body)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS, count_col: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; all rows and columns stay.

    The first place of a passage keeps it.  A text that only repeats others
    becomes empty, a null text stays null, and lines without words are cut only
    between repeated words.  ``count_col`` names a column to receive the number of lines
    that the cut passages stood on.
    """
    hashed, own_id, own_hash, own_cut, own_pieces, own_gaps = (
        unused_name(docs, name) for name in ("hash", "id", "of", "repeats", "pieces", "gaps"))
    keyed = docs.withColumn(hashed, F.xxhash64(text_col))
    repeats = write_and_read(repeated_passages(
        keyed.select(F.col(id_col).alias("doc_id"), F.col(hashed).alias("text_hash"), F.col(text_col).alias("text")),
        min_words), "repeats").toDF(own_id, own_hash, own_cut)
    # The ranges grow with the corpus, so they are never broadcast and the plan stays the same at every size.
    repeats = repeats.hint("merge")
    cut, pieces, gaps = F.col(own_cut), F.col(own_pieces), F.col(own_gaps)
    joined = keyed.join(repeats, F.col(id_col).eqNullSafe(F.col(own_id)) & (F.col(hashed) == F.col(own_hash)), "left")
    # Each word with the blanks before it, and the blanks at the end.
    joined = joined.withColumn(own_pieces, F.when(cut.isNotNull(), F.split(text_col, r"(?<=\S)(?=\s)")))
    between = lambda begin, end: F.array_join(F.slice(pieces, begin + 1, end - begin), "")
    next_cut = lambda k: F.coalesce(F.get(cut, k + 1)["first"], F.size(pieces))
    joined = joined.withColumn(own_gaps, F.transform(cut, lambda r, k: F.struct(
        F.regexp_extract(F.get(pieces, r["first"]), r"\A\s*", 0).alias("before"),
        between(r["last"] + 1, next_cut(k)).alias("rest"), (r["first"] == 0).alias("at_start"))))
    kept = F.concat(between(F.lit(0), cut[0]["first"]),
                    F.array_join(F.transform(gaps, lambda g: _close_gap(g["before"], g["rest"], g["at_start"])), ""))
    if count_col:
        lines = lambda r: F.size(F.split(F.btrim(between(r["first"], r["last"] + 1), F.lit(_BLANKS)), "\n"))
        joined = joined.withColumn(count_col, F.coalesce(F.aggregate(
            cut, F.lit(0), lambda n, r: n + lines(r)), F.lit(0)).cast("long"))
    return (joined.withColumn(text_col, F.when(cut.isNull(), F.col(text_col)).otherwise(kept))
            .select(*docs.columns, *([count_col] if count_col else [])))


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """One row per document: the text without repeated passages and the number of lines they stood on."""
    return drop_repeated_lines(docs.select("doc_id", "text"), count_col="n_removed")
