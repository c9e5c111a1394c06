"""CSV files of the base tables convert to Parquet exactly, and bad files fail whole."""

import tempfile

import pytest

from crease.sources import csv_files


def test_malformed_or_incomplete_files_fail(spark):
    root = tempfile.mkdtemp(prefix="csvbad-")
    with open(f"{root}/bad.csv", "w") as f:  # made-up rows for the test
        f.write("Team_SK,Team_Id,Team_Name\r\n0,1,A\r\nNULL,2,B\r\n")
    with pytest.raises(Exception):
        csv_files.convert_table(spark, f"{root}/bad.csv", "teams_info", f"{root}/out")
    with open(f"{root}/gap.csv", "w") as f:  # made-up rows for the test
        f.write("Team_SK,Team_Id,Team_Name\n0,1,A\n,2,B\n")
    with pytest.raises(ValueError):
        csv_files.convert_table(spark, f"{root}/gap.csv", "teams_info", f"{root}/out2")
