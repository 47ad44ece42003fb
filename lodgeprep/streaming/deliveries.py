"""Structured Streaming jobs over the latest feed's weekly deliveries.

Deliveries land as Parquet files in a landing folder (at-least-once: a record can arrive twice,
as an exact copy with the same ``delivery_id``, and any time late). Each job reads the folder as a
stream with a checkpoint, so a stopped job resumes exactly where its last committed micro-batch
ended.

Each micro-batch appends one folder of rows: the records themselves, or what the job needs of them.
A folder counts once Spark has marked it complete, and one folder counts for each micro-batch, so a
repeated micro-batch adds nothing. Nothing is ever rewritten; totals are computed from the rows.

A copy carries the delivery time of its record. So a micro-batch looks for copies only among the
earlier rows of the delivery days that it touches, however late it arrives.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgeprep.columns import CORE34
from lodgeprep.functions.parsing import parse_double
from lodgeprep.plans.cleaning import STANDARD_NUMERIC, apply_rules, standard_rules

#: Partition column of the appended rows.
DAY = "delivered_on"


def read_deliveries(spark: SparkSession, landing: str, schema: StructType,
                    files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream: all waiting files per micro-batch, or at most so many."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def utc_day(timestamp: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def clean_deliveries(records: DataFrame, keys: Sequence[str] = ("delivery_id", "batch_id")) -> DataFrame:
    """The standard per-column cleaning of delivered records (no cross-record de-duplication).

    Records without a name or host name are dropped; integer columns are read as numbers via
    their decimal text. Output: ``keys`` and the 34 clean columns.
    """
    text = records.where(F.col("name").isNotNull() & F.col("host_name").isNotNull()).select(
        *keys, *[F.col(c).cast("string").alias(c) for c in CORE34])
    return apply_rules(text, [*keys, *CORE34], standard_rules(),
                       STANDARD_NUMERIC)


def run_until_done(query: StreamingQuery, stop_after_batches: int | None = None) -> None:
    """Waits until the query has consumed all input, or stops it after N committed micro-batches."""
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            time.sleep(0.05)
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The complete folder of each number under ``root`` (folders ``part=<number>-<any name>``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(p), key=lambda x: x.getPath().getName()) if fs.exists(p) else []:
        number = status.getPath().getName().removeprefix("part=").split("-")[0]
        if number.isdecimal() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(number), status.getPath().toString())
    return found


def new_part(root: str, number: int) -> str:
    """A new folder for this number; an earlier, broken-off one stays and never counts."""
    return f"{root}/part={number}-{uuid.uuid4().hex[:12]}"


def read_parts(spark: SparkSession, root: str, parts: list[str], schema: StructType) -> DataFrame:
    """The rows of some folders under ``root``."""
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*parts).drop("part")


def append(stream: DataFrame, root: str, checkpoint: str, keep: Callable[[DataFrame], DataFrame],
           once: bool = True, stop_after_batches: int | None = None) -> DataFrame:
    """Appends ``keep(micro-batch)`` for all waiting input; returns all rows appended so far.

    With ``once``, a record counts only the first time that its ``delivery_id`` arrives; ``keep``
    then works on single rows and leaves delivery_id and delivered_at in them.
    """
    spark = stream.sparkSession
    schema = keep(stream).schema
    if once:
        schema = StructType(schema.fields).add(DAY, "date")

    def sink(batch: DataFrame, epoch: int) -> None:
        if not once:
            keep(batch).write.parquet(new_part(root, epoch))
            return
        rows = keep(batch.dropDuplicates(["delivery_id"])).withColumn(DAY, utc_day("delivered_at"))
        # A micro-batch has few delivery days, and only their folders are read.
        days = [r[0] for r in batch.select(utc_day("delivered_at")).distinct().collect()]
        parts = [path for n, path in committed(spark, root).items() if n < epoch]
        earlier = read_parts(spark, root, parts, schema)
        seen = earlier.where(F.col(DAY).isin(days)).select("delivery_id")
        rows.join(seen, "delivery_id", "left_anti").write.partitionBy(DAY).parquet(new_part(root, epoch))

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_done(query, stop_after_batches)
    return read_parts(spark, root, list(committed(spark, root).values()), schema).drop(DAY)


# ---------------------------------------------------------------------------------------------
# The delivery jobs.


def stream_clean(spark: SparkSession, landing: str, schema: StructType, output: str,
                 checkpoint: str, stop_after_batches: int | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Cleans each delivered record once, appending to the clean zone at ``output``."""
    def keep(df: DataFrame) -> DataFrame:
        return clean_deliveries(df, ["delivery_id", "batch_id", "delivered_at"])

    stream = read_deliveries(spark, landing, schema, files_per_trigger)
    return append(stream, output, checkpoint, keep,
                  stop_after_batches=stop_after_batches).select("delivery_id", "batch_id", *CORE34)


def record_columns(schema: StructType) -> list[str]:
    """A delivered record's listing columns first, then delivery_id, batch_id, delivered_at."""
    tail = ["delivery_id", "batch_id", "delivered_at"]
    return [f.name for f in schema.fields if f.name not in tail] + tail


def stream_dedupe(spark: SparkSession, landing: str, schema: StructType, output: str,
                  checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Writes every distinct delivery once."""
    cols = record_columns(schema)
    return append(read_deliveries(spark, landing, schema, files_per_trigger), output, checkpoint,
                  lambda df: df.select(*cols)).select(*cols)


def stopped_listings(records: DataFrame, days: int = 28) -> DataFrame:
    """One row for each time that a listing stopped: ``days`` passed after a delivery without another one.

    ``records`` (id, delivered_at) has each delivery once. Time goes on up to the latest delivery of all
    listings, so one that may still arrive in time hasn't stopped.
    """
    times = records.groupBy("id", "delivered_at").agg(F.count("*").alias("n"))
    by_time = Window.partitionBy("id").orderBy("delivered_at")
    now = records.agg(F.max("delivered_at")).scalar()
    end = F.col("delivered_at") + F.expr(f"make_dt_interval({days})")
    return (times.withColumn("deliveries", F.sum("n").over(by_time))
            .withColumn("following", F.lead("delivered_at").over(by_time))
            .where((now > end) & (F.col("following").isNull() | (F.col("following") > end)))
            .select("id", F.col("delivered_at").alias("last_delivered"), "deliveries"))


def stream_stopped(spark: SparkSession, landing: str, schema: StructType, output: str, checkpoint: str,
                   stop_after_batches: int | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Listings that stopped arriving. The stream keeps when each listing was delivered, once for each
    delivery, so neither copies, nor their order, nor a restart change the result."""
    seen = append(read_deliveries(spark, landing, schema, files_per_trigger), output, checkpoint,
                  lambda df: df.select("id", "delivery_id", "delivered_at"), stop_after_batches=stop_after_batches)
    return stopped_listings(seen)


def newest_key(columns: list[str]) -> Column:
    """Ordering of observations of one listing: newest scrape, then latest delivery, then id."""
    return F.struct(F.coalesce("last_scraped", F.lit("")).alias("_k1"),
                    F.col("delivered_at").alias("_k2"), F.col("delivery_id").alias("_k3"),
                    *[F.col(c) for c in columns])


def newest_per_listing(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: the newest observation (max of ``newest_key``), as one aggregate."""
    best = df.groupBy("id").agg(F.max(newest_key(columns)).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in columns])


def stream_latest_state(spark: SparkSession, landing: str, schema: StructType, root: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Current row per listing from the delivery stream: newest scrape wins, late ones ignored.

    Each micro-batch appends its newest row per listing, and the state is the newest of those. It
    is a maximum, so copies and late records need no special handling.
    """
    cols = record_columns(schema)
    rows = append(read_deliveries(spark, landing, schema, files_per_trigger), root, checkpoint,
                  lambda df: newest_per_listing(df, cols), once=False)
    return newest_per_listing(rows, cols)


def stream_null_counts(spark: SparkSession, landing: str, schema: StructType, root: str,
                       checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """NULL count per column over distinct deliveries."""
    cols = [f.name for f in schema.fields]

    def keep(df: DataFrame) -> DataFrame:
        flags = F.struct(*[F.col(c).isNull().alias(c) for c in cols])
        return df.select("delivery_id", "delivered_at", flags.alias("missing"))

    rows = append(read_deliveries(spark, landing, schema, files_per_trigger), root, checkpoint, keep)
    totals = rows.agg(F.count("*").alias("records"),
                      *[F.count_if(F.col("missing")[c]).alias(f"nulls_{c}") for c in cols])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("records"), F.col(f"nulls_{c}").alias("nulls"))
        for c in cols])))


def stream_weekly_prices(spark: SparkSession, landing: str, schema: StructType, root: str,
                         checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Distinct deliveries per 7-day window of ``delivered_at`` and neighbourhood, mean price.

    Windows start at multiples of 7 days from the Unix epoch, and count late records too.
    """
    def keep(df: DataFrame) -> DataFrame:
        price = parse_double("price", strip="$,").try_cast("decimal(38,10)")
        return df.select("delivery_id", "delivered_at", "neighbourhood", price.alias("price"))

    rows = append(read_deliveries(spark, landing, schema, files_per_trigger), root, checkpoint, keep)
    window = F.window("delivered_at", "7 days").start.alias("window_start")
    return rows.groupBy(window, "neighbourhood").agg(
        F.count("*").alias("records"),
        (F.sum("price").cast("double") / F.nullif(F.count("price"), F.lit(0))).alias("mean_price"))


def stream_batch_audit(spark: SparkSession, landing: str, schema: StructType, facts: str,
                       checkpoint: str, late_days: int = 7,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Per weekly batch: records received, distinct deliveries, listings, late records, span.

    Each micro-batch appends one short row per delivery with its copy count, so distinct counts
    stay exact across micro-batches. A delivery is late when its scrape date is more than
    ``late_days`` before the UTC date it was delivered.
    """
    def keep(df: DataFrame) -> DataFrame:
        late = F.datediff(utc_day("delivered_at"), F.try_to_date(F.col("last_scraped"))) > late_days
        return df.groupBy("batch_id", "delivery_id").agg(
            F.count(F.lit(1)).alias("copies"), F.first("id").alias("id"),
            F.max(late).alias("late"), F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"))

    rows = append(read_deliveries(spark, landing, schema, files_per_trigger), facts, checkpoint,
                  keep, once=False)
    per_delivery = rows.groupBy("batch_id", "delivery_id").agg(
        F.sum("copies").alias("copies"), F.first("id").alias("id"), F.max("late").alias("late"),
        F.min("first_delivered").alias("first_delivered"),
        F.max("last_delivered").alias("last_delivered"))
    return per_delivery.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("id").alias("listings"),
        F.count_if(F.col("late")).alias("late"),
        F.min("first_delivered").alias("first_delivered"),
        F.max("last_delivered").alias("last_delivered"))
