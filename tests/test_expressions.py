"""Rounding, title case and date parsing rules on small hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwise.functions.expressions import is_bad_date, mean_round, parse_iso_date, pct, title_case


def test_pct_rounds_half_away_and_exactly(spark):
    row = spark.range(1).select(
        pct(F.lit(23), F.lit(80)).cast("double").alias("churn"),
        pct(F.lit(57), F.lit(80)).cast("double").alias("kept"),
        pct(F.lit(96), F.lit(101)).cast("double").alias("retained"),
        pct(F.lit(1), F.lit(0)).alias("none"),
    ).first()
    assert (row.churn, row.kept, row.retained, row.none) == (28.8, 71.3, 95.0, None)


def test_mean_rounds_once(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert df.agg(mean_round(F.col("x"), 0).cast("double")).first()[0] == 2.0
    neg = spark.createDataFrame([(-1,), (-2,)], "x int")
    assert neg.agg(mean_round(F.col("x"), 0).cast("double")).first()[0] == -2.0


def test_median_interpolates_then_rounds(spark):
    df = spark.createDataFrame([(2,), (3,)], "t int")
    q = df.agg(F.round(F.percentile("t", 0.5).cast("decimal(20,1)"), 0).cast("double")).first()[0]
    assert q == 3.0


def test_title_case_splits_on_any_non_alphanumeric(spark):
    df = spark.createDataFrame(
        [("TV",), ("paid-social",), ("e_mail x2y",), ("\tpaid search ",), ("",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Tv", "Paid-Social", "E_Mail X2y", "\tPaid Search ", "", None]


def test_strict_iso_dates(spark):
    texts = ["2021-02-28", "2021-02-30", "31/01/2021", "2021-1-5", "20210105", "N/A", "2020-00-10", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select(parse_iso_date("d").cast("string"), is_bad_date("d")).collect()
    assert [r[0] for r in rows] == ["2021-02-28"] + [None] * 7
    assert [r[1] for r in rows] == [False, True, True, True, True, True, True, False]
