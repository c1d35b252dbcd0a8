"""Whole tables are replaced in one step."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from farelane.sources import Lake


def rows(spark, n, part):
    return spark.range(n).select("id", F.lit(part).alias("part"))


def failing(df):
    """Fails on its last row, after others were written."""
    last = df.count() - 1
    return df.withColumn("id", F.when(F.col("id") < last, F.col("id")).otherwise(
        F.raise_error(F.lit("made to fail")).cast("long")))


def test_readers_have_one_whole_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.replace(rows(spark, 50, "a"), "things", partition_by=["part"])
    before = lake.read("things")
    with pytest.raises(Exception, match="made to fail"):
        lake.replace(failing(rows(spark, 100, "b")), "things", partition_by=["part"])
    assert lake.read("things").count() == before.count() == 50
    assert len(glob.glob(os.path.join(lake.root, "things", "*"))) == 1

    lake.replace(rows(spark, 7, "c"), "things", partition_by=["part"])
    # A reader that began with the old version can go on.
    assert before.count() == 50 and {r.part for r in lake.read("things").collect()} == {"c"}
    assert spark.table(lake.table_name("things")).count() == 7
    lake.remove_replaced("things")
    assert [lake.path("things")] == glob.glob(os.path.join(lake.root, "things", "*"))


def test_another_session_finds_the_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.replace(rows(spark, 3, "a"), "things", partition_by=["part"])
    again = Lake(spark, lake.root, database="other_catalog")
    assert again.exists("things") and again.read("things").count() == 3 and not again.exists("nothing")
    # It removes nothing that it didn't write.
    again.replace(rows(spark, 4, "a"), "things", partition_by=["part"])
    again.remove_replaced("things")
    assert lake.read("things").count() == 4 and len(glob.glob(os.path.join(lake.root, "things", "*"))) == 2


def test_partitions_are_replaced_and_emptied(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "c")], "id long, part string"), "things",
                 partition_by=["part"])
    kept = set(glob.glob(os.path.join(lake.path("things"), "part=c", "*.parquet")))
    lake.overwrite_partitions(rows(spark, 1, "a"), "things", ["part"], emptied=[{"part": "b"}, {"part": None}])
    assert sorted(map(tuple, lake.read("things").collect())) == [(0, "a"), (4, "c")]
    assert kept == set(glob.glob(os.path.join(lake.path("things"), "part=c", "*.parquet")))
