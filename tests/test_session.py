from __future__ import annotations

import datetime as dt

from roadledger.functions import iso_day_of_week
from roadledger.session import checkpoint_root, cluster_settings, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_cluster_settings_scale_with_input():
    small = cluster_settings(10 * 1024**3)
    large = cluster_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 409_600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_iso_weekday(spark):
    days = [dt.datetime(2024, 1, d, 12, 0) for d in range(1, 8)]  # 2024-01-01 was a Monday
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_day_of_week("t")).collect()] == [1, 2, 3, 4, 5, 6, 7]
