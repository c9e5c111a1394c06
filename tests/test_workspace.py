"""Intermediate tables: read back as written, and gone once replaced."""

import pytest

from crease.sources.workspace import Workspace


def test_tables_are_read_back_and_removed(spark):
    work = Workspace(spark, "steps")
    first = work.write("first", spark.range(10).repartition(3))
    second = work.write("second", first.where("id > 6"))
    work.remove("first")
    assert sorted(r["id"] for r in second.collect()) == [7, 8, 9]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(first.inputFiles()[0].rsplit("/", 1)[0]).count()


def test_only_own_tables_are_removed(spark):
    work, other = Workspace(spark, "steps"), Workspace(spark, "steps")
    kept = other.write("table", spark.range(3))
    with pytest.raises(KeyError):
        work.remove("table")
    assert kept.count() == 3


def test_empty_tables_keep_their_columns(spark):
    empty = Workspace(spark, "steps").write("none", spark.range(0).selectExpr("id", "'a' AS name"))
    assert empty.columns == ["id", "name"] and empty.isEmpty()
