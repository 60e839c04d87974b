"""Physical-plan checks: the preparation and neighbour jobs stay JVM-side and shuffle sanely."""

from __future__ import annotations

import pytest

from encore.plans import knn, preparation

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    preparation.clean_plays, preparation.play_counts, preparation.bin_ratings,
    preparation.scan_ratings_export, preparation.dedupe_ratings, preparation.ingest_listen_log,
    knn.user_cosine, knn.top_neighbors, knn.knn_k_sweep, knn.knn_recommend_job, knn.log_to_knn_top5,
], ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_top_k_uses_group_limit_and_partitioned_windows(spark, sf0001):
    plan = _plan(knn.top_neighbors(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(preparation.play_counts(spark, sf0001))
    assert "played_at" not in plan and "received_at" not in plan
    export = _plan(preparation.scan_ratings_export(spark, sf0001))
    assert "PushedFilters" in export
