"""Sources and sinks: round trips, refusal to overwrite, file counts, folders per month."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import multiset
from lodgeprep.plans import publish
from lodgeprep.plans.cleaning import clean_listings
from lodgeprep.sources import files, feeds


def test_csv_round_trip_keeps_text(spark, tmp_dir):
    # Made-up text values with quotes, commas, line breaks, padding and accents.
    rows = [(1, 'say "hi", ok', "  padded  "), (2, "line\nbreak\r\nmore", "ação"),
            (3, None, ""), (4, "'single'", "back\\slash")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    back = publish.export_csv(df, f"{tmp_dir}/csv", "id bigint, a string, b string")
    def norm(v):
        return None if v == "" else v
    assert sorted((r[0], norm(r[1]), norm(r[2])) for r in back.collect()) == \
        sorted((r[0], norm(r[1]), norm(r[2])) for r in rows)


def test_writes_refuse_existing_targets(spark, tmp_dir, folder):
    latest = feeds.listing_latest(spark, folder)
    path = f"{tmp_dir}/raw"
    publish.ingest_table(latest, path)
    with pytest.raises(Exception):
        publish.ingest_table(latest, path)
    again = publish.ingest_table(latest, path, files=3, mode="overwrite")
    assert multiset(again.collect()) == multiset(latest.collect())
    assert len(files.data_files(spark, path)) == 3


def test_exact_file_count(spark, tmp_dir, folder):
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    for n in (1, 4):
        path = f"{tmp_dir}/out{n}"
        files.write_files(clean, path, n)
        assert len(files.data_files(spark, path)) == n
        assert multiset(spark.read.parquet(path).collect()) == multiset(clean.collect())


def test_partitioned_by_month(spark, tmp_dir, folder):
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    back = publish.publish_partitioned(clean, f"{tmp_dir}/bymonth", "month", publish.CLEAN_SCHEMA)
    assert multiset(back.select(*clean.columns).collect()) == multiset(clean.collect())
    one = back.where(F.col("month") == "march")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "march" in plan
    assert one.count() == clean.where(F.col("month") == "march").count()
    assert back.where(F.col("month").isNull()).count() == clean.where(F.col("month").isNull()).count()


def test_publish_refuses_then_republishes(spark, tmp_dir, folder):
    table = "clean_" + os.path.basename(tmp_dir).replace("-", "_")
    zones = publish.Zones(f"{tmp_dir}/zones", "listings_test", table)
    latest = feeds.listing_latest(spark, folder)
    hist = os.path.join(folder, "listing_history.parquet")
    first = publish.publish_listings(spark, latest, hist, zones)
    expected = multiset(first.collect())
    with pytest.raises(FileExistsError):
        publish.publish_listings(spark, latest, hist, zones)
    assert multiset(spark.table(f"listings_test.{table}").collect()) == expected
    again = publish.publish_listings(spark, latest, hist, zones, mode="overwrite")
    assert multiset(again.collect()) == expected
    assert multiset(spark.sql(f"SELECT * FROM listings_test.{table}").collect()) == expected


def test_quoted_reader_rejects_one_column(spark, tmp_dir):
    path = f"{tmp_dir}/one.csv"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("'only'\n 'a' \n")
    with pytest.raises(ValueError):
        publish.read_quoted_csv(spark, path)


def test_parallel_ranges_have_similar_row_counts(spark, tmp_dir):
    # Made-up ids with NULLs, most of them close together and one far off.
    ids = [None, -5, 10**12, *range(400)]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    back = publish.ingest_partitioned(df, f"{tmp_dir}/ranges", partitions=4, files=None)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    sizes = [r["count"] for r in back.groupBy(F.col("_metadata.file_name")).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 200


def test_each_range_is_read_by_its_own_filter(spark, tmp_dir):
    spark.range(1000).write.parquet(f"{tmp_dir}/source")
    seen = []
    source = spark.read.parquet(f"{tmp_dir}/source")
    keep = publish.ingest_table
    try:
        publish.ingest_table = lambda df, *rest: seen.append(df) or keep(df, *rest)
        assert publish.ingest_partitioned(source, f"{tmp_dir}/copy", partitions=4).count() == 1000
    finally:
        publish.ingest_table = keep
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThan(id") == 3 and seen[0].rdd.getNumPartitions() >= 4
    assert len(files.data_files(spark, f"{tmp_dir}/copy")) == 1


def test_a_stopped_ingestion_leaves_the_old_copy(spark, tmp_dir, folder):
    zones = publish.Zones(f"{tmp_dir}/zones", "listings_test", "never_registered")
    latest = feeds.listing_latest(spark, folder)
    old = publish.publish_listings(spark, latest, "", zones, steps=("ingest",))
    broken = latest.withColumn("name", F.raise_error(F.lit("the source went away")).cast("string"))
    with pytest.raises(Exception, match="went away"):
        publish.publish_listings(spark, broken, "", zones, mode="overwrite", steps=("ingest",))
    assert multiset(old.collect()) == multiset(latest.collect())


def test_map_order(spark, tmp_dir, folder):
    clean = clean_listings(feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder))
    stats = publish.publish_in_map_order(clean, f"{tmp_dir}/map").collect()
    back = spark.read.parquet(f"{tmp_dir}/map")
    assert multiset(back.collect()) == multiset(clean.collect())
    n = clean.count()
    assert len(stats) <= 16 and sum(r["rows"] for r in stats) == n and max(r["rows"] for r in stats) <= n / 8 + 1
    points = [tuple(r) for r in clean.select("latitude", "longitude").dropna().collect()]
    hits = [sum(r["min_latitude"] <= a <= r["max_latitude"] and r["min_longitude"] <= b <= r["max_longitude"]
                for r in stats if r["min_latitude"] is not None) for a, b in points]
    assert min(hits) >= 1 and sum(hits) / len(hits) <= 5
    with pytest.raises(Exception):
        publish.publish_in_map_order(clean, f"{tmp_dir}/map")


def test_every_file_gets_rows(spark, tmp_dir):
    df = spark.range(32, numPartitions=7)
    files.write_files(df, f"{tmp_dir}/sixteen", 16)
    back = spark.read.parquet(f"{tmp_dir}/sixteen")
    assert back.groupBy(F.col("_metadata.file_name")).count().count() == 16
    assert back.count() == 32


def test_one_file_is_made_of_parts_written_side_by_side(spark, tmp_dir):
    df = spark.range(1000, numPartitions=7).withColumn("task", F.spark_partition_id())
    one = files.compact(df)
    assert one.rdd.getNumPartitions() == 1
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()  # no shuffled rows
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, df.collect()))
    assert one.select("task").distinct().count() == 7
    files.write_files(df.limit(0), f"{tmp_dir}/empty", 1)
    assert spark.read.parquet(f"{tmp_dir}/empty").columns == df.columns
    broken = df.withColumn("id", F.raise_error(F.lit("computed in vain")).cast("long"))
    with pytest.raises(FileExistsError):
        files.write_files(broken, f"{tmp_dir}/empty", 1)


def test_empty_month_text_stays(spark, tmp_dir):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "may")], "id bigint, month string")
    back = publish.publish_partitioned(df, f"{tmp_dir}/months", "month", "id bigint, month string")
    assert multiset(back.collect()) == multiset(df.collect())


def test_publishes_from_csv_and_keeps_versions_apart(spark, tmp_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    history, latest = feeds.listing_history(spark, folder), feeds.listing_latest(spark, folder)
    files.write_csv(history, f"{tmp_dir}/history.csv")
    zones = publish.Zones(f"{tmp_dir}/zones", "listings_csv", "t_" + os.path.basename(tmp_dir).replace("-", "_"))
    for _ in range(2):
        table = publish.publish_listings(spark, latest, f"{tmp_dir}/history.csv", zones, mode="overwrite")
    assert table.count() == clean_listings(history, latest).count()
    versions = [os.path.join(zones.clean, x) for x in os.listdir(zones.clean)]
    assert {spark.read.parquet(x).count() for x in versions} == {table.count()}


def test_register_finds_new_columns(spark, tmp_dir):
    from lodgeprep.sources.catalog import register_table
    name = "n_" + os.path.basename(tmp_dir).replace("-", "_")
    for k, ddl in enumerate(["id bigint", "id bigint, v string"]):
        path = f"{tmp_dir}/zone{k}"
        spark.createDataFrame([(1, "a")[: k + 1]], ddl).write.parquet(path)
        table = register_table(spark, path, "listings_columns", name, f"{tmp_dir}/db")
    assert [tuple(r) for r in table.collect()] == [(1, "a")]


def test_register_refreshes_after_rewrite(spark, tmp_dir):
    from lodgeprep.sources.catalog import register_table
    path = f"{tmp_dir}/zone"
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.parquet(path)
    name = "t_" + os.path.basename(tmp_dir).replace("-", "_")
    first = register_table(spark, path, "listings_refresh", name, f"{tmp_dir}/db")
    assert [tuple(r) for r in first.collect()] == [(1, "a")]
    spark.createDataFrame([(2, "b"), (3, "c")], "id bigint, v string").write.mode(
        "overwrite").parquet(path)
    again = register_table(spark, path, "listings_refresh", name, f"{tmp_dir}/db")
    assert sorted(tuple(r) for r in again.collect()) == [(2, "b"), (3, "c")]
    assert spark.table(f"listings_refresh.{name}").count() == 2


def test_clean_zone_refuses_existing_folder(spark, folder, tmp_dir):
    from lodgeprep.plans.cleaning import clean_listings_job
    out = f"{tmp_dir}/clean"
    first = multiset(clean_listings_job(spark, folder, out).collect())
    with pytest.raises(Exception):
        clean_listings_job(spark, folder, out)
    assert multiset(spark.read.parquet(out).collect()) == first
    again = clean_listings_job(spark, folder, out, mode="overwrite")
    assert multiset(again.collect()) == first
