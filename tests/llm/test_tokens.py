import base64
import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from encore.llm.byte_bpe import PATTERN, ByteEncoder, decode_ids, encode_texts
from encore.llm.jobs import BYTE_VOCABULARY, WORD_TOKENIZER, tokenizer_path
from encore.llm.repair import Grammar
from encore.llm.token_files import WordEncoder, read_token_files, write_token_files
from tests.llm.rows import document_rows, document_table

rng = random.Random(3)
ODD_TEXTS = [
    None, "", " ", "\n \n\n\t x  y", "a\x1c b \x85c", "don't we'll 'S <|endoftext|>", "x" * 3000, "é" * 200 + " a",
    "".join(chr(rng.randrange(1, 0x3000)) for _ in range(400)), "".join(rng.choice("abcé 東\n's1") for _ in range(4000)),
    "zzaa" * 90, "\0 \0\0 a\0",
]


def rows():
    return document_rows() + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id")]


def test_byte_tokens_equal_the_library_and_decode(spark):
    vocabulary = tokenizer_path(BYTE_VOCABULARY)
    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(document_table(spark, rows()), vocabulary)
    got = decode_ids(encoded, vocabulary).collect()
    assert len(got) == len(rows()) and got[0]["hash"] == "x"
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert encode_texts(document_table(spark, []), vocabulary).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    with open(tokenizer_path(BYTE_VOCABULARY), "rb") as file:
        encoder = ByteEncoder(file.read())
    text = "  ".join(t or "" for t in ODD_TEXTS)
    whole = encoder.encode([text])
    monkeypatch.setattr("encore.llm.byte_bpe._BLOCK_CHARS", 50)
    assert encoder.encode([text, None]) == [whole[0], b""]


@pytest.mark.parametrize("shard_tokens", [500, 1 << 22])
def test_token_files_round_trip(spark, shard_tokens, tmp_path):
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    shards = write_token_files(document_table(spark, rows()), tokenizer, str(tmp_path), shard_tokens=shard_tokens)
    got = sorted(read_token_files(shards).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = write_token_files(document_table(spark, []), tokenizer, str(tmp_path / "none"))
    assert read_token_files(empty).count() == 0


def test_distinct_words_reach_the_library_many_at_a_time():
    with open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    library, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    # Words made up for the test, with capitals, marks and letters that lower-casing cuts in two.
    words = {"".join(rng.choice("aBcdéßñ東") for _ in range(9)) for _ in range(5000)}
    texts = [" ".join(sorted(words)), ". ".join(sorted(words)) + "...", "x İİ y\nİ, z1", None]
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(starts)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(given) < len(words) / 10


def test_grammar_keeps_sequences_and_finds_ranges():
    values = np.array([1, 1, 1, 1, 1, 2, 3] * 40 + list(range(50)) * 3, np.uint32)
    starts = np.array([0, 0, 5, 100, 280, len(values)])
    grammar = Grammar.from_bytes(Grammar.compress(values, starts, 60, min_count=2).to_bytes())
    assert len(grammar.symbols) < len(values) / 3
    assert grammar.expand(grammar.symbols).tolist() == values.tolist()
    assert grammar.counts().tolist() == np.diff(starts).tolist()
    for k in range(len(starts) - 1):
        own = values[starts[k]:starts[k + 1]].tolist()
        for a, b in ((0, len(own)), (3, 4), (len(own) // 2, len(own))):
            assert grammar.slice(k, a, b).tolist() == own[a:b]
