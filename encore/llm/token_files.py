"""Write documents as token ids to compressed binary files and read them back.

Documents are sorted by id and encoded into shards of a few million tokens.  Each shard is
a Re-Pair grammar with an index, so single documents or token ranges
can be decoded without the rest.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from encore.llm.files import new_name, open_store
from encore.llm.repair import Grammar
from encore.session import share_package, workspace, write_and_read

END_ID = 2
SHARD_TOKENS = 4 << 20
_FRAME_BYTES = 8 << 20
_BYTES_AT_ONCE = 16 << 20
_WORDS_IN_LINE = 200


def joined(values: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` of the given runs one after another, and where each begins; run k is from ``starts[k]`` to ``starts[k + 1]``."""
    lengths = np.diff(starts)[runs]
    begins = np.concatenate(([0], np.cumsum(lengths)))
    return values[np.repeat(starts[runs] - begins[:-1], lengths) + np.arange(begins[-1])], begins


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core.
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # Their strings in a text are ordinary text.
        self.n_ids = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Where letters and marks are cut apart anyway, a word and its closing marks are learned apart.
        self.lowers = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.closing_marks = None
        if len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a.,")) == 2:
            # Not after letters that become a letter and an accent, which would stay with the marks.
            letters = [letter for letter in map(chr, range(sys.maxunicode + 1)) if letter.isalpha()]
            normalizer = self.tokenizer.normalizer
            normal = normalizer.normalize_str(" ".join(letters)).split(" ") if normalizer else letters
            accented = "".join(letter for letter, own in zip(letters, normal, strict=True) if not own.isalpha())
            self.closing_marks = rf"([^\PL{accented}]|\pN)([{re.escape(punctuation)}]+)$"
        # Tokens that end a word, if the vocabulary marks them and leaves no letter without a token.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends = None
        if suffix and all(letter + suffix in vocabulary for letter in ByteLevel.alphabet()):
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's begin.

        Words of letters are given to the library many to a line, which takes far less time than one by one.
        """
        numbers, found, lengths = [], [], []
        alone = list(range(len(words)))
        if self.ends is not None:
            letters = [k for k in alone if words[k].isalpha()]
            alone = [k for k in alone if not words[k].isalpha()]
            lines = [letters[k:k + _WORDS_IN_LINE] for k in range(0, len(letters), _WORDS_IN_LINE)]
            texts = [" ".join([words[k] for k in line]) for line in lines]
            for line, encoded in zip(lines, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(encoded.ids, np.uint32)
                last = np.flatnonzero(self.ends[ids])
                if len(last) == len(line):
                    numbers += line
                    found.append(ids)
                    lengths.append(np.diff(last, prepend=-1))
                else:  # Some word was cut in two.
                    alone += line
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([words[k] for k in alone], add_special_tokens=False)]
        found.append(np.array(list(chain.from_iterable(encoded)), np.uint32))
        lengths.append(np.array(list(map(len, encoded)), np.int64))
        place = np.empty(len(words), np.int64)
        place[numbers + alone] = np.arange(len(words))
        return joined(np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(lengths)))), place)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin; null has none."""
        texts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " "), " ")
        of_text = texts.flatten().dictionary_encode()
        words = of_text.dictionary
        if self.closing_marks:
            words = pc.replace_substring_regex(words, self.closing_marks, r"\1 \2")
        words = pc.split_pattern(words, " ")
        parts = words.flatten()
        if self.lowers:  # Other letters may combine differently once they are lower-case.
            parts = pc.if_else(pc.string_is_ascii(parts), pc.ascii_lower(parts), parts)
        parts = parts.dictionary_encode()
        ids, starts = joined(*self._encode_words(parts.dictionary.to_pylist()), parts.indices.to_numpy())
        ids, starts = joined(ids, starts[words.offsets.to_numpy()], of_text.indices.to_numpy())
        return ids, starts[texts.offsets.to_numpy()]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer in a worker process, whatever number of tasks it runs."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)`` in ascending id order; return the list of shards.

    ``tokenizer`` is the path of a tokenizer file on the machine that plans the job.  ``end_id`` closes
    every document; a null text has nothing else.  Documents of equal id are
    ordered by text.  The list has (part, shard, path, n_tokens) of finished files only.
    """
    share_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = _encoder(definition.value), TaskContext.get().partitionId(), 0
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def finish() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([ids for ids, _, _ in held])
            tokens = np.concatenate([own for _, own, _ in held])
            starts = np.concatenate(([0], np.cumsum(np.concatenate([lengths for _, _, lengths in held]))))
            grammar = Grammar.compress(tokens, starts, max(encoder.n_ids, end_id + 1))
            path = new_name(folder, ".tokens")
            with store.open_output_stream(open_store(path)[1]) as out:
                out.write(np.array([len(doc_ids)], "<i8").tobytes() + doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
                          + doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes() + grammar.to_bytes())
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                                               "path": [path], "n_tokens": [len(tokens)]})

        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            group = np.cumsum(size) // _BYTES_AT_ONCE
            for low, high in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]):
                ids, starts = encoder.encode(batch["text"][low:high])
                tokens = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                first = 0
                while first < high - low:
                    # A shard ends with the document that fills it.
                    room = shard_tokens - sum(len(own) for _, own, _ in held)
                    end = int(np.searchsorted(starts[1:] - starts[first], room)) + 1
                    full, end = end <= high - low, min(end, high - low)
                    held.append((batch["doc_id"][low + first:low + end], tokens[starts[first]:starts[end]], np.diff(starts[first:end + 1])))
                    first = end
                    if full:
                        yield finish()
                        held, shard = [], shard + 1
        if held:
            yield finish()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("doc_id").alias("_key"))
               .repartitionByRange("_key").sortWithinPartitions("_key", "text").select("doc_id", "text"))
    return write_and_read(ordered.mapInArrow(write, "part int, shard int, path string, n_tokens long"), "shards")


def load_shard(path: str) -> tuple[list[int | None], Grammar]:
    """The document ids and the grammar of one token file."""
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        data = file.read()
    n = int(np.frombuffer(data, "<i8", 1)[0])
    named, ids = np.frombuffer(data, np.uint8, n, 8), np.frombuffer(data[8 + n:8 + 9 * n], "<i8")
    return [i if known else None for i, known in zip(ids.tolist(), named)], Grammar.from_bytes(data[8 + 9 * n:])


def read_token_files(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files of ``shards``.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, the closing id included.
    """
    share_package(shards.sparkSession)
    # Totals by part first, so that one task orders no more rows than there are parts.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0))
    placed = shards.withColumn("within", within).join(parts, "part").select("path", (F.col("base") + F.col("within")).alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in frame.itertuples(index=False):
                ids, grammar = load_shard(path)
                counts = grammar.counts()
                first = start + np.cumsum(counts) - counts
                # Documents are expanded in runs of bounded size.
                run = (np.cumsum(counts) - counts) * 4 // _FRAME_BYTES
                for k in np.unique(run):
                    own = np.flatnonzero(run == k)
                    tokens = grammar.expand(grammar.symbols[grammar.starts[own[0]]:grammar.starts[own[-1] + 1]])
                    texts = np.split(tokens.astype("<u4"), np.cumsum(counts[own])[:-1])
                    yield pd.DataFrame({"doc_id": pd.array([ids[i] for i in own], "Int64"), "start": first[own],
                                        "n_tokens": counts[own], "ids": [t.tobytes() for t in texts]})

    return placed.repartition(max(1, shards.count()), "path").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document, read back from the files: its place, length and checksum."""
    shards = write_token_files(docs.select("doc_id", "text"), tokenizer, workspace(docs.sparkSession, "tokens"))
    return read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
