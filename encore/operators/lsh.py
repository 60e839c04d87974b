"""Approximate neighbour candidates by random-hyperplane hashing of rating vectors.

The exact similarity graph joins every pair of listeners of every track,
which is quadratic in a popular track's audience.  Here each user instead
gets a 64-bit SimHash signature: bit b is the sign of the user's ratings
projected on a random +-1 hyperplane, the hyperplane of track t taken from
bit b of a seeded 64-bit hash of t.  Users with similar rating vectors
share most bits.

The signature is cut into bands.  Users who agree on all bits of any band
are candidates, however many they are.  Wider bands give fewer
candidates and a lower recall.  Candidate pairs are scored exactly, with
the co-rated cosine of the exact model, so every reported similarity is a
true one; only recall is approximate.

``similar_users`` compares signatures and scores candidates block by block, so no table of
candidates is made.  ``candidate_pairs`` lists them; a crowded band value is cut into
blocks by the salted join, so no task holds it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.neighbors import DEFAULT_BLOCK_ROWS, salted_join
from encore.operators.rating_tiles import compare_users

SIGNATURE_BITS = 64
# Bits that two users must share in one band to be compared.
DEFAULT_BAND_BITS = 3


def simhash_signatures(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """One 64-bit signature per user: user_id, signature (bigint)."""
    h = F.xxhash64(F.lit(seed), F.col("track_id"))
    r = F.col("rating").cast("double")
    sums = [F.sum(F.when(F.shiftright(h, b).bitwiseAND(1) == 1, r).otherwise(-r)).alias(f"_s{b}")
            for b in range(SIGNATURE_BITS)]
    projected = ratings.groupBy("user_id").agg(*sums)
    bits = [F.when(F.col(f"_s{b}") >= 0, F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
            for b in range(SIGNATURE_BITS)]
    signature = bits[0]
    for b in range(1, SIGNATURE_BITS):
        signature = signature.bitwiseOR(F.shiftleft(bits[b], b))
    return projected.select("user_id", signature.alias("signature"))


def candidate_pairs(signatures: DataFrame, band_bits: int = DEFAULT_BAND_BITS,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Unordered user pairs (user_a < user_b) that agree on all ``band_bits`` bits of some band."""
    bands = F.array(*[
        F.xxhash64(F.lit(shift), F.shiftrightunsigned("signature", shift).bitwiseAND((1 << band_bits) - 1))
        for shift in range(0, SIGNATURE_BITS - band_bits + 1, band_bits)])
    left = signatures.select(F.col("user_id").alias("user_a"), F.explode(bands).alias("band"))
    right = left.withColumnRenamed("user_a", "user_b")
    near = salted_join(left, right, "band", "user_a", "user_b", block_rows)
    return near.where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct()


def similar_users(ratings: DataFrame, k: int, min_common: int, band_bits: int = DEFAULT_BAND_BITS, seed: int = 0) -> DataFrame:
    """Edges (user_id, other_id, cosine, n_common) to at least each user's k nearest among the users who agree with them on some band."""
    return compare_users(ratings, min_common=min_common, k=k, signatures=simhash_signatures(ratings, seed), band_bits=band_bits)
