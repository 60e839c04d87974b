"""encore: a Spark-native collaborative-filtering toolkit for listening data.

The package turns raw scrobble logs into per-user 1-5 ratings, finds similar
listeners by cosine similarity over co-rated tracks, factorises the rating
matrix by alternating least squares, ranks recommendations and measures
their error.  Every step is a DataFrame-to-DataFrame function, so the work
stays distributed and Catalyst plans it.

Layout:

* ``encore.sources``   -- parsing raw log lines and ratings CSV lines, CSV writing
* ``encore.functions`` -- column expressions (text cleanup, hashing, binning)
* ``encore.operators`` -- reusable DataFrame operators
* ``encore.plans``     -- end-to-end jobs over a folder of tables
* ``encore.streaming`` -- Structured Streaming versions of the ingest and counts
"""

__all__ = ["session"]
