"""Language identification with one Bloom filter per language, stored bit-sliced.

The characteristic letter n-grams of each language go into its filter.  All filters share one
array of masks, one bit per language, so the bitwise and of a few masks names
every language that holds an n-gram.  A text's n-grams are counted per language,
corrected for false positives, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.text_udf import text_function
from encore.session import share_package

UNKNOWN = "und"
NGRAM = 3
# Labelled texts per language that the filters are learned from, about.
SAMPLE_TEXTS = 2000
# An n-gram belongs to a language if it stands in this share of its texts.
MIN_SHARE = 0.05
# Most frequent n-grams per language that are kept.
MAX_NGRAMS = 20_000

_SLOT_BITS = 18
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_LETTERS_AT_ONCE = 1 << 18


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_ngrams(text: str | None, size: int = NGRAM) -> Iterator[np.ndarray]:
    """Codes of the n-grams of lower-cased letters, blanks at word ends, in parts of bounded size."""
    letters = _is_letter()
    for begin in range(0, len(text or ""), _LETTERS_AT_ONCE):
        part = text[begin:begin + _LETTERS_AT_ONCE + size - 1].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le"), np.uint32)
        codes = np.where(letters[codes], codes, 32).astype(np.uint64)
        codes = codes[(codes != 32) | np.concatenate(([True], codes[:-1] != 32))]
        grams = codes[:max(0, len(codes) - size + 1)].copy()
        for i in range(1, size):
            grams = grams << np.uint64(21) | codes[i:len(codes) - size + 1 + i]
        if (codes != 32).any():
            yield grams if len(grams) else codes[:1]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: ``masks[slot, word]`` has bit l % 64 of word l // 64 set for language l."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        masks = np.zeros((1 << _SLOT_BITS, max(1, -(-len(ngrams) // 64))), np.uint64)
        for k, codes in enumerate(ngrams.values()):
            for slots in cls._slots(codes):
                masks[slots, k // 64] |= np.uint64(1 << k % 64)
        return cls(list(ngrams), masks)

    @staticmethod
    def _slots(codes: np.ndarray) -> list[np.ndarray]:
        return [codes * mixer >> np.uint64(64 - _SLOT_BITS) for mixer in _MIXERS]

    def false_positives(self) -> np.ndarray:
        """Share of foreign n-grams that each language's filter lets through."""
        filled = [(self.masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() for k in range(len(self.languages))]
        return np.array(filled) ** len(_MIXERS)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language holds."""
        first, *rest = self._slots(codes)
        held = self.masks[first]
        for slots in rest:
            held &= self.masks[slots]
        # Few different masks occur, so languages are counted by distinct mask.
        counts = np.zeros(len(self.languages))
        for word in range(held.shape[1]):
            masks, times = np.unique(held[:, word], return_counts=True)
            for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                counts[k] = times[(masks >> np.uint64(k % 64) & np.uint64(1)).astype(bool)].sum()
        return counts


def learn_filters(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS,
                  min_share: float = MIN_SHARE, max_ngrams: int = MAX_NGRAMS) -> LanguageFilters:
    """Filters of all labelled languages, learned from about ``sample_texts`` texts of each.

    The sample is drawn by a hash of the text, so it is the same for every
    partitioning.  What reaches the driver is bounded by ``max_ngrams`` per language.
    """
    share_package(docs.sparkSession)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageFilters.build({})
    steps = 1 << 20
    limit = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(steps, sample_texts * steps // n + 1))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < limit[F.col("lang")])

    def text_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                of_text = [np.unique(np.concatenate(parts)) for t in texts if (parts := list(letter_ngrams(t)))]
                codes, texts_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *of_text]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "n": texts_with, "texts": 0})
                yield pd.DataFrame({"lang": [lang], "code": [-1], "n": [0], "texts": [len(of_text)]})

    counted = sample.mapInPandas(text_counts, "lang string, code long, n long, texts long")
    total = F.sum("texts").over(Window.partitionBy("lang"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    kept = (counted.groupBy("lang", "code").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
            .withColumn("total", total).where(F.col("n") >= F.greatest(F.lit(1), F.col("total") * min_share))
            .withColumn("rank", rank).where(F.col("rank") <= max_ngrams).select("lang", "code").toPandas())
    ngrams = {lang: kept.loc[kept["lang"] == lang, "code"].to_numpy(np.int64).view(np.uint64) for lang in sorted(sizes)}
    return LanguageFilters.build(ngrams)


def predict_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text",
                     out_col: str = "language") -> DataFrame:
    """``docs`` with a struct column (lang, score) predicted from the whole text alone.

    ``und`` with score 0 stands for a null text, one without letters, or filters
    without languages.  The score is the corrected share of the text's n-grams that the language
    holds; ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def prepare():
        model = shared.value
        wrong = model.false_positives()

        def one(text):
            total, counts = 0, np.zeros(len(wrong))
            for codes in letter_ngrams(text):
                total += len(codes)
                counts += model.counts(codes)
            if not total or not len(wrong):
                return UNKNOWN, 0.0
            share = np.clip((counts / total - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)
            best = int(share.argmax())
            return model.languages[best], float(share[best])

        return one

    return docs.withColumn(out_col, text_function(prepare, "lang string, score double")(F.col(text_col)))


def is_held_out(id_col: str = "doc_id") -> Column:
    """One document in three, by the checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """One row per document with its predicted language, learned from those not held out."""
    filters = learn_filters(docs.where(~is_held_out()))
    return predict_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", is_held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
