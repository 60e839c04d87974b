import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm.byte_bpe import PATTERN, ByteEncoder
from encore.llm.jobs import BYTE_VOCABULARY, tokenizer_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, language int"


def words(start, n):
    return " ".join(f"{w}{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyz'[i // 100 % 6]}"
                    for i, w in ((i, ("stone", "river", "green")[i % 3]) for i in range(start, start + n)))


CLEAN = " ".join(f"{w}ing" for w in words(0, 420).split())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    question, shared = words(500, 40), words(0, 60)
    texts = {
        1: words(100, 80), 2: words(100, 80), 3: words(100, 80).upper(), 4: f"{words(200, 30)}\n{shared}",
        5: f"{shared}\n{words(240, 30)}", 6: f"{words(300, 20)} {question}", 7: None, 8: "123 ...", 9: "short", 10: "",
        11: words(330, 45) + " " + words(520, 12), 12: "Ωκεανός και ουρανός " * 5, 13: f"{CLEAN}\n{words(510, 20)}. {CLEAN[:20]}",
    }
    rows = [(i, t, "en" if i % 2 else None, None, None, "x", 1) for i, t in texts.items()]
    rows += [(None, words(400, 30), "en", "s", 1, None, None), rows[8]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
        kept.append({r.doc_id: r.text for r in docs.collect()})
    languages, lines, copies, clean = kept
    assert set(languages) == {None, 1, 2, 3, 4, 5, 6, 9, 11, 13}
    assert set(lines) == set(languages) and lines[2] == "" and lines[5] == words(240, 30) and lines[4] == languages[4]
    # 3 is a near copy of 1; 2 has no words left and stays alone.
    assert set(copies) == {None, 1, 2, 4, 5, 6, 9, 11, 13}
    assert set(clean) == {None, 1, 2, 4, 5, 9, 11, 13}
    # Too little of 13 stands in the benchmark to drop it, but the passage itself goes.
    assert clean[13] == f"{CLEAN}\n. {CLEAN[:20]}" and clean[11] == languages[11]


def test_unlabelled_texts_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, tables).collect()
    assert {r.doc_id for r in kept} == {None, 1, 2, 3, 4, 5, 6, 9, 11, 12, 13}


def test_run_gives_tokens_of_what_is_left(spark, tables):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    with open(tokenizer_path(BYTE_VOCABULARY), "rb") as file:
        ranks = ByteEncoder(file.read()).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert np.frombuffer(got[5].ids, "<u4").tolist() == library.encode_ordinary(words(240, 30))
    assert got[2].n_tokens == 0 and set(got) == {None, 1, 2, 4, 5, 9, 11, 13}


def test_empty_corpus(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
