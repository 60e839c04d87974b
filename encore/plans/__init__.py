"""End-to-end jobs over a folder of input tables.

Every job is a function ``(spark, tables_dir, **params) -> DataFrame`` that
reads the tables it needs from ``tables_dir`` and returns its result lazily
(jobs that write a table or file as part of their work write it to a fresh
folder under the session's checkpoint root and return what they wrote).

Modules:

* ``preparation`` -- log parsing, cleaning, play counts, ratings, the ratings CSV
* ``knn``         -- the neighbour model: split, similarity, predictions, lists
* ``als``         -- the zero-filled alternating least squares model
* ``serving``     -- answering batches of recommendation requests
* ``approximate`` -- sketches and sampling for very large inputs
"""
