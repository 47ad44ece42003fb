"""Generic operators on small made-up frames, odd rows included."""

import os

import pytest
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import parse_double
from lodgeprep.operators import impute, profiling, rows, schema
from lodgeprep.sources import files


@pytest.fixture
def listings(spark):
    # Made-up listing rows: repeats, NULLs, empty text, junk numbers and a placeholder.
    data = [("1", "A", "2.5", "$0.00", "999999999", None),
            ("1", "A", "2.5", "$0.00", "999999999", None),
            ("2", None, "x", "$1,200.00", "30", ""),
            ("3", "C", None, None, None, "within a day"),
            ("4", "", " 3 ", "$10", "1125", "within an hour"),
            ("5", "E", "1.5", "$20.50", None, "within an hour")]
    return spark.createDataFrame(data, "id string, name string, beds string, price string, "
                                       "nights string, response string")


def test_projection_and_conformance(spark, listings):
    with pytest.raises(ValueError):
        schema.select_columns(listings, ["id", "nope"])
    typed = schema.conform_schema(listings, "id bigint, beds int, price double")
    assert typed.columns == listings.columns
    assert [r[0] for r in typed.select("beds").collect()] == [2, 2, None, None, 3, 1]
    assert [r[0] for r in typed.select("price").collect()] == [None] * 6
    cast = schema.cast_columns(listings, {"beds_d": "double"}, sources={"beds_d": "beds"})
    assert [r[0] for r in cast.select("beds_d").collect()] == [2.5, 2.5, None, None, 3.0, 1.5]


def test_align_and_union(spark):
    a = spark.createDataFrame([("1", "x")], "id string, v string")
    b = spark.createDataFrame([(2, "y")], "id bigint, v string")
    u = rows.union_feeds([a, schema.align_types(b, a)], ["id", "v"])
    assert sorted(map(tuple, u.collect())) == [("1", "x"), ("2", "y")]


def test_row_selection_and_counts(spark, listings):
    assert rows.drop_missing(listings, ["name"]).count() == 5
    assert rows.missing_rows(listings, "beds").count() == 1
    nights = parse_double("nights")
    assert rows.valid_rows(listings, nights, [999999999]).count() == 2
    assert profiling.row_count(listings).first()[0] == 6
    assert profiling.distinct_row_count(listings).first()[0] == 5
    assert rows.drop_duplicates(listings).count() == 5


def test_fills(spark, listings):
    filled = impute.fill_constants(listings, {"response": "within an hour", "name": "?"})
    assert filled.where(F.col("response").isNull() | F.col("name").isNull()).count() == 0
    blank = impute.fill_blank(listings, {"response": "n/a"})
    assert sorted(r[0] for r in blank.select("response").collect()) == \
        ["n/a", "n/a", "n/a", "within a day", "within an hour", "within an hour"]
    marked = impute.fill_strings(listings, "NA")
    assert marked.where(F.col("beds") == "NA").count() == 1
    price = parse_double("price", strip="$,")
    mean = impute.fill_mean(listings, "price", price, rounding="none", sentinels=[0])
    # Non-zero parsed prices: 1200, 10, 20.5 -> mean 410.1666...
    got = sorted(r[0] for r in mean.select("price").collect())
    assert got[-1] == 1200.0 and abs(got[0] - 10.0) < 1e-9
    assert sum(1 for v in got if abs(v - 1230.5 / 3) < 1e-9) == 3
    trunc = impute.fill_mean(listings, "price", price, rounding="trunc", sentinels=[0])
    assert sorted(r[0] for r in trunc.select("price").collect()).count(410.0) == 3
    mode = impute.fill_mode(listings, "response")
    assert mode.where(F.col("response") == "within an hour").count() == 4
    sentinel = listings.select(impute.replace_sentinels(parse_double("nights"), [999999999], 0.0))
    assert sorted(r[0] for r in sentinel.collect()) == [0.0, 0.0, 0.0, 0.0, 30.0, 1125.0]


def test_fill_mean_without_values_stays_null(spark):
    df = spark.createDataFrame([(None,), ("x",)], "v string")
    out = impute.fill_mean(df, "v", parse_double("v"))
    assert [r[0] for r in out.collect()] == [None, None]


def test_fill_by_group_ties_and_fallback(spark):
    # Made-up groups: one with values, one without (global mean), one NULL group.
    df = spark.createDataFrame([(2, 1.0), (2, 2.0), (3, None), (None, None), (None, 3.0)],
                               "g int, v double")
    out = impute.fill_by_group(df, "v", "g")
    got = sorted((r["g"] if r["g"] is not None else -1, r["v"]) for r in out.collect())
    # Group 2 mean 1.5 rounds half up to 2; group 3 takes the global mean 2.0; NULL group 3.0.
    assert got == [(-1, 3.0), (-1, 3.0), (2, 1.0), (2, 2.0), (3, 2.0)]


def test_csv_reader_quotes_and_line_breaks(spark, tmp_dir):
    path = os.path.join(tmp_dir, "feed.csv")
    with open(path, "w") as fh:
        # Made-up rows: a quoted line break, doubled quotes, a short row and an empty field.
        fh.write('id,name,price\n1,"two\nlines","$5"\n2,"say ""hi""",\n3,short\n')
    df = files.read_csv(spark, path)
    got = sorted(map(tuple, df.collect()))
    assert got == [("1", "two\nlines", "$5"), ("2", 'say "hi"', None), ("3", "short", None)]


def test_profile_operators(spark, listings):
    nulls = {r[0]: r[1] for r in profiling.null_counts(listings).collect()}
    assert nulls == {"id": 0, "name": 1, "beds": 1, "price": 1, "nights": 2, "response": 2}
    vc = {(r[0], r[1]): r[2] for r in profiling.value_counts(listings, ["response"]).collect()}
    assert vc[("response", None)] == 2 and vc[("response", "within an hour")] == 2
    top = profiling.top_values(listings, "response", 2).collect()
    assert [(r["rank"], r["response"]) for r in top] == [(1, "within an hour"), (2, "")]
    prof = {r["column_name"]: r for r in profiling.profile(listings).collect()}
    assert prof["name"]["distinct_values"] == 4 and prof["name"]["nulls"] == 1
    assert prof["id"]["position"] == 1 and prof["id"]["rows"] == 6


def test_mean_counts_values_beyond_exact_decimals(spark):
    df = spark.createDataFrame([(1e29,), (2.0,), (None,)], "v double")
    assert df.agg(impute.exact_mean(F.col("v"))).first()[0] == (1e29 + 2) / 2
    assert df.where("v < 3").agg(impute.exact_mean(F.col("v"))).first()[0] == 2.0


def test_rare_duplicates_are_dropped_like_all_others(spark):
    # Made-up rows: copies, a row with very many copies, NULLs in either column, and rows that differ in the long text only.
    data = [(i, str(i), None, "long") for i in range(50)] + [(1, "1", None, "long"), (2, None, "2", "long")] * 2
    data += [(7, "a", "b", "same")] * 500 + [(7, "a", "b", t) for t in ("other", None, None, "")] + [(None,) * 4] * 3
    df = spark.createDataFrame(data, "id int, a string, b string, text string").repartition(4)
    for frame in (df, df.limit(0)):
        found = rows.drop_rare_duplicates(frame, ["id", "a", "b"])
        assert found.schema == frame.schema
        assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.drop_duplicates(frame).collect()))


def test_rows_without_a_copy_are_not_shuffled(spark, monkeypatch):
    seen = []
    drop = rows.drop_duplicates
    monkeypatch.setattr(rows, "drop_duplicates", lambda df: seen.append(df) or drop(df))
    df = spark.range(1000).selectExpr("id", "repeat('x', 100) AS text")
    assert rows.drop_rare_duplicates(df.union(df.where("id < 5")), ["id"]).count() == 1000
    assert 10 <= seen[0].count() < 50
