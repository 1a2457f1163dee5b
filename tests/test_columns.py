from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import clean_id, frac_cmp, idiv, ratio_round, utc_date


def test_ratio_round_halves_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (201, 200), (2, 3), (-2, 3), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(ratio_round("n", "d", out_scale=2, in_scale=0)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("1.01"), Decimal("0.67"), Decimal("-0.67"),
                   None, None]


def test_ratio_round_percent_of_decimals(spark):
    df = spark.createDataFrame([(Decimal("3.43"), Decimal("0.41"))], "s decimal(10,2), m decimal(10,2)")
    got = df.select(ratio_round("m", "s", times=100)).first()[0]
    assert got == Decimal("11.95")


def test_idiv_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (10, -3), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(idiv("a", "b")).collect()] == [3, -3, -3, None]


def test_frac_cmp_is_exact_and_sign_aware(spark):
    df = spark.createDataFrame([(70004, 100000), (7, 10), (-7, -10), (7, -10), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(frac_cmp(F.col("n") * 100, "d", "<=", 70)).collect()]
    assert got == [False, True, True, True, None]


def test_clean_id_trims_blanks_and_tabs(spark):
    df = spark.createDataFrame([(" \tsku01\t ",), (None,)], "x string")
    assert [r[0] for r in df.select(clean_id("x")).collect()] == ["SKU01", None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2025-03-01 23:30:00' AS t")
    assert str(df.select(utc_date("t")).first()[0]) == "2025-03-01"
