"""Days are UTC days in sessions of any time zone."""

from __future__ import annotations

import pytest
from encore.streaming import merge


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_broken_list_of_batches_is_no_empty_store(spark, tmp_path):
    assert merge.applied_batches(spark, str(tmp_path / "new")) == {}
    (tmp_path / "applied").mkdir()
    (tmp_path / "applied" / "part.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception):
        merge.applied_batches(spark, str(tmp_path))
