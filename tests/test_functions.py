"""Column builders on small hand-made values, including junk ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import (
    decimal_numeral,
    integer_numeral,
    marker_count,
    percent_half_up,
    percent_text,
    split_words,
    star_class,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decimal_numeral(spark):
    values = [" 21", "-1", "20.5", "abc", "", None, "35.0", "1.", ".5", "007", "1 2", "N/A", "42.380"]
    got = _one(spark, values, decimal_numeral)
    want = [Decimal("21"), Decimal("-1"), Decimal("20.5"), None, None, None, Decimal("35"), None, None,
            Decimal("7"), None, None, Decimal("42.38")]
    assert [None if g is None else g.normalize() for g in got] == [None if w is None else w.normalize() for w in want]


def test_integer_numeral(spark):
    values = ["007", "20.5", " 21", "-7", "x", "", None, "99999999999999999999"]
    assert _one(spark, values, integer_numeral) == [7, None, 21, -7, None, None, None, None]


def _rate(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(38,10), d decimal(38,10)")
    return [tuple(r) for r in df.select(percent_half_up(F.col("n"), F.col("d")),
                                        percent_text(F.col("n"), F.col("d"))).collect()]


def test_percent_rounds_half_away_from_zero_exactly(spark):
    pairs = [(Decimal(1), Decimal(800)), (Decimal(10), Decimal(12)), (Decimal(1), Decimal(3)),
             (Decimal(2), Decimal(3)), (Decimal(-1), Decimal(800)), (Decimal(5), Decimal(0)),
             (None, Decimal(1)), (Decimal(0), Decimal(7)), (Decimal("1.005"), Decimal(100))]
    assert _rate(spark, pairs) == [
        (0.13, "0.13%"), (83.33, "83.33%"), (33.33, "33.33%"), (66.67, "66.67%"), (-0.13, "-0.13%"),
        (None, None), (None, None), (0.0, "0.00%"), (1.01, "1.01%"),
    ]


def test_star_class_exact_match(spark):
    values = ["五星级/豪华", "四星级/高档", "三星级/舒适", "二星及其他", " 四星级/高档", "五星级", "NULL", "", None]
    assert _one(spark, values, star_class) == ["五星级", "四星级", "三星级", "二星级", "其他", "其他", "其他",
                                                 "其他", "其他"]


def test_split_words_only_on_ascii_space(spark):
    got = _one(spark, ["a  b\tc \n d ", "", None, "   "], split_words)
    assert got == [["a", "b\tc", "\n", "d"], [], None, []]


def test_marker_count_is_exact_text(spark):
    df = spark.createDataFrame([("NULL", " NULL", "null", "", None)],
                               "a string, b string, c string, d string, e string")
    assert df.select(marker_count(df.columns)).first()[0] == 1


def test_percent_is_exact_with_many_decimals(spark):
    # 100 * 0.0000000001 / 0.0000000008 = 12.5 exactly, a tie that rounds up.
    pairs = [(Decimal("0.0000000001"), Decimal("0.0000000008")),
             (Decimal("-0.0000000001"), Decimal("0.0000000008")),
             (Decimal("12345678901234567.5"), Decimal("98765432109876543.21"))]
    got = _rate(spark, pairs)
    assert got[0] == (12.5, "12.50%") and got[1] == (-12.5, "-12.50%")
    assert got[2] == (12.5, "12.50%")


def test_percent_matches_exact_fractions_on_random_pairs(spark):
    import random
    from fractions import Fraction

    rnd = random.Random(11)
    pairs = []
    for _ in range(400):
        n = Decimal(rnd.randint(-10**7, 10**7)) / Decimal(10 ** rnd.randint(0, 4))
        d = Decimal(rnd.choice([-1, 1]) * rnd.randint(1, 10**6)) / Decimal(10 ** rnd.randint(0, 3))
        pairs.append((n, d))
    got = _rate(spark, pairs)

    def expected(n, d):
        x = Fraction(n) * 10000 / Fraction(d)
        q = (abs(x.numerator) * 2 + x.denominator) // (2 * x.denominator)
        return -q if x < 0 else q

    for (n, d), (pct, text) in zip(pairs, got):
        h = expected(n, d)
        assert pct == h / 100
        assert text == ("-" if h < 0 else "") + f"{abs(h) // 100}.{abs(h) % 100:02d}%"


def test_split_words_matches_a_plain_split_on_random_lines(spark):
    import random

    rnd = random.Random(2)
    alphabet = ["a", "B", " ", " ", "\t", "\n", "é", ","]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(300)]
    got = _one(spark, lines, split_words)
    assert got == [[w for w in line.split(" ") if w] for line in lines]


def test_rates_of_very_large_values(spark):
    pairs = [tuple(map(Decimal, p)) for p in (("1e21", "3e21"), ("2e27", "1e27"), ("1e21", "7"), ("1e21", "0"), ("-1e20", "8e20"))]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            got = _rate(spark, pairs)
            assert got[:2] == [(33.33, "33.33%"), (200.0, "200.00%")] and got[3] == (None, None) and got[4] == (-12.5, "-12.50%")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
