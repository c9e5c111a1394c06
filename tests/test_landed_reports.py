"""Releases, frozen editions and supplied schemas.  All landed lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from builders import over
from crease.operators import  teams
from crease.plans import archive
from crease.sources.tables import read_table

LINES = "batch_id long, file_name string, line_no long, line string, received_at timestamp"


def test_editions_are_created_once(spark):
    root = tempfile.mkdtemp(prefix="editions-")

    def report(*rows):
        return spark.createDataFrame(rows, "season long, name string, pos long")

    def publish(**reports):
        return {tuple(r) for r in archive.publish_editions(spark, reports, root).collect()}

    assert publish(runs=report((2008, "a", 1), (2008, "a", 1), (None, "b", 1))) == {
        (2008, "runs", 2, "published"), (None, "runs", 1, "published")}
    assert publish(runs=report((2008, "changed", 1), (2009, "c", 1), (None, "d", 1)),
                   wickets=report((2008, "e", 1))) == {
        (2008, "runs", 2, "refused"), (None, "runs", 1, "refused"), (2009, "runs", 1, "published"),
        (2008, "wickets", 1, "published")}
    assert [r.name for r in archive.read_edition(spark, root, "runs", 2008).collect()] == ["a", "a"]
    assert [r.name for r in archive.read_edition(spark, root, "runs", None).collect()] == ["b"]
    report((2010, "half", 1)).write.parquet(f"{root}/rows/stopped/runs")  # no record of it
    assert (2010, "runs", 1, "published") in publish(runs=report((2010, "whole", 1)))
    assert [r.name for r in archive.read_edition(spark, root, "runs", 2010).collect()] == ["whole"]
