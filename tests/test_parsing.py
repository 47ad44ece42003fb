"""Parsing and recoding edge cases, under both ANSI settings."""

import pytest

from lodgeprep.functions.parsing import (parse_double, parse_integer, parse_money,
                                         round_half_up, whole_number)
from lodgeprep.functions.recode import (flag_to_label, month_name, month_title, recode,
                                        replace_values, rescale_score)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr).collect()]


def test_parse_integer_truncates_and_rejects(spark, ansi):
    vals = ["2.9", "-2.9", " 4 ", "\t7\n", ".5", "-0.0", "3000000000", "abc", "1,200", "",
            None, "NaN", "1e3", "+8"]
    got = one_col(spark, vals, parse_integer("x", "int"))
    assert got == [2, -2, 4, 7, 0, 0, None, None, None, None, None, None, None, 8]


def test_parse_integer_keeps_long_ids(spark, ansi):
    got = one_col(spark, ["600000000000257295", "123456789012345678.9"],
                  parse_integer("x", "bigint"))
    assert got == [600000000000257295, 123456789012345678]


def test_parse_double_finite_only(spark, ansi):
    got = one_col(spark, ["1.5", " -22.96978 ", "Infinity", "NaN", "1" * 400, "1d", "x"],
                  parse_double("x"))
    assert got == [1.5, -22.96978, None, None, None, None, None]


def test_money_and_rounding(spark, ansi):
    assert one_col(spark, ["$1,234.50", "$0.00", " $5 ", "$", None], parse_money("x")) == \
        [1234.5, 0.0, 5.0, None, None]
    assert one_col(spark, ["2.5", "-2.5", "1.49", "0.5"], round_half_up("x")) == [3, -3, 1, 1]


def test_whole_number_ids(spark, ansi):
    assert one_col(spark, [" 42 ", "4.0", "Wifi}", None], whole_number("x")) == [42, None, None,
                                                                                 None]


def test_rescale_score(spark, ansi):
    got = one_col(spark, ["100", "91", "90.9", "20", "4.8", None, "x"], rescale_score("x"))
    assert got == [10, 9, 8, 1, -1, None, None]


def test_flags_and_policies(spark, ansi):
    assert one_col(spark, ["t", "f", "", None, "T"], flag_to_label("x", "yes")) == \
        ["yes", "no", "yes", "yes", "T"]
    assert one_col(spark, ["t", None], flag_to_label("x", None)) == ["yes", None]
    pol = recode("x", {"strict_14_with_grace_period": "within_15_days", "flexible": "flexible"},
                 "10%_of_cancellation_charges")
    assert one_col(spark, ["strict_14_with_grace_period", "flexible", "moderate", None], pol) == \
        ["within_15_days", "flexible", "10%_of_cancellation_charges",
         "10%_of_cancellation_charges"]
    assert one_col(spark, ["a", "b", None], replace_values("x", {"a": "A"})) == ["A", "b", None]


def test_months(spark, ansi):
    vals = ["4.0", "04", " 4", "12.7", "13", "0", "-1", "apr", "Mar", None]
    assert one_col(spark, vals, month_name("x")) == \
        ["april", "april", "april", "december", "13", "0", "-1", "apr", "Mar", None]
    assert one_col(spark, vals, month_title("x")) == \
        ["April", "April", "April", "December", None, None, None, None, None, None]


def test_parsers_agree_with_decimal_semantics(spark, ansi):
    # Made-up numeric texts: random signs, digits, fractions, padding and junk suffixes.
    import random
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    rnd = random.Random(17)
    texts = []
    for _ in range(600):
        whole = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 12)))
        frac = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(0, 6)))
        t = rnd.choice(["", "-", "+"]) + whole + (("." + frac) if rnd.random() < 0.6 else "")
        t = rnd.choice(["", " ", "\t"]) + t + rnd.choice(["", " ", "x", "\n"])
        texts.append(t)

    def expected(t):
        s = t.strip(" \t\n")
        try:
            body = s.lstrip("+-")
            if not body or body == "." or not all(ch.isdigit() or ch == "." for ch in body) \
                    or body.count(".") > 1:
                return None, None
            d = Decimal(s)
        except InvalidOperation:
            return None, None
        trunc = int(d)
        half = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        def fits(v):
            return -2**31 <= v < 2**31
        return (trunc if fits(trunc) else None), (half if fits(half) else None)

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = df.select("x", parse_integer("x", "int"), round_half_up("x")).collect()
    for t, trunc, half in got:
        assert (trunc, half) == expected(t), t
