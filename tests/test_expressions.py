"""Column expressions: exact half-up ratios, overs notation, figures."""

from pyspark.sql import functions as F

from crease.functions.expressions import figures, half_up, overs_text, ratio_or_zero


def test_half_up_rounds_exact_quotients(spark):
    rows = [(23, 40), (1, 3), (2, 3), (5, 2), (0, 7), (7, 0), (None, 3), (-23, 40), (1, 8)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(half_up("n", "d")).collect()]
    assert got == [0.58, 0.33, 0.67, 2.5, 0.0, None, None, -0.58, 0.13]


def test_half_up_with_scale_matches_percentages(spark):
    df = spark.createDataFrame([(5, 2), (1, 3), (102, 9)], "n long, d long")
    got = [r[0] for r in df.select(half_up("n", "d", scale=100)).collect()]
    assert got == [250.0, 33.33, 1133.33]


def test_ratio_or_zero_is_zero_when_a_term_is_zero_or_missing(spark):
    df = spark.createDataFrame([(0, 5), (5, 0), (None, 5), (30, 4)], "n long, d long")
    got = [r[0] for r in df.select(ratio_or_zero("n", "d")).collect()]
    assert got == [0.0, 0.0, 0.0, 7.5]


def test_overs_text_and_figures(spark):
    df = spark.createDataFrame([(22, 3, 24), (120, 0, 7), (0, None, 5)], "b long, w long, r long")
    got = df.select(overs_text("b"), figures("w", "r")).collect()
    assert [tuple(r) for r in got] == [("3.4", "3/24"), ("20", "0/7"), ("0", None)]


def test_every_delivery_expression_is_built_in(spark):
    df = spark.createDataFrame([(1, 2)], "n long, d long").select(half_up("n", "d").alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F.col("x") is not None
