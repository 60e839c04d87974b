from pyspark.sql import functions as F

from encore.llm.language import LanguageFilters, language_report
from tests.llm.rows import document_rows, document_table


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").agg(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.min("score"), F.max("score")).first()
    assert got[0] > 0.97 and 0 <= got[1] and got[2] <= 1


def test_odd_texts_and_missing_labels(spark):
    rows = document_rows() + [(5000, "123 ...")]
    table = document_table(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa"))
    got = language_report(table).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or "")) for r in got)
    unlabelled = language_report(table.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}
    assert language_report(table.where("false")).count() == 0


def test_more_languages_than_bits_of_a_mask():
    import numpy as np

    codes = np.arange(1, 7001, dtype=np.uint64)
    filters = LanguageFilters.build({f"l{k:02}": codes[k * 100:k * 100 + 100] for k in range(70)})
    assert filters.counts(codes[6500:6600])[65] == 100
    assert filters.counts(codes[6500:6600]).sum() < 110
