"""Every exact job agrees with its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from encore.plans import als, als_sql
from tests.compare import assert_same_rows


ALS_CASES = [
    (als.als_rank1_fit, als_sql.ALS_RANK1_FIT_SQL),
    (als.als_rank1_history, als_sql.ALS_RANK1_HISTORY_SQL),
    (als.als_rated_scores, als_sql.ALS_RATED_SCORES_SQL),
    (als.penalize_seen, als_sql.PENALIZE_SEEN_SQL),
    (als.als_top_track, als_sql.ALS_TOP_TRACK_SQL),
    (als.als_top_unseen, als_sql.ALS_TOP_UNSEEN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ALS_CASES, ids=[job.__name__ for job, _ in ALS_CASES])
def test_rank1_job_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), sql, tables)
