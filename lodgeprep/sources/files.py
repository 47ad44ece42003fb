"""File sources and sinks: CSV in two dialects, Parquet, and output file-count control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeprep.sources.workspace import new_folder, work_dir


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Reads headed CSV with quoted line breaks and doubled quotes; every column text by default.

    Empty fields become NULL, short rows are padded and extra fields dropped. A multi-line file
    cannot be split, so large inputs should arrive as many files (each is one task).
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_dialect(spark: SparkSession, path: str, quote: str = "'", trim: bool = True,
                     schema: StructType | str | None = None) -> DataFrame:
    """Reads comma-separated text quoted with ``quote`` and padded with blanks, all as text.

    Quoted values may span lines. White space around values is trimmed when ``trim``; empty
    values become NULL. A header
    with a single column means the file is not in this dialect and is rejected.
    """
    reader = (spark.read.option("header", True).option("sep", ",").option("quote", quote)
              .option("multiLine", True)
              .option("escape", "\\").option("ignoreLeadingWhiteSpace", trim)
              .option("ignoreTrailingWhiteSpace", trim).option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if len(df.columns) < 2:
        raise ValueError(f"{path}: header has a single column; not comma-separated input")
    return df


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Reads a feed from headed CSV (a name in .csv, .csv.gz or .csv.bz2) or else from Parquet."""
    name = path.rstrip("/").removesuffix(".gz").removesuffix(".bz2")
    return read_csv(spark, path) if name.endswith(".csv") else spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Writes Parquet. By default fails on an existing path; callers ask for ``overwrite``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes headed CSV in the dialect ``read_csv`` reads: '"' quotes, doubled inside values.

    White space is never trimmed, so text reads back exactly (an empty text may read as NULL).
    """
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def compact(df: DataFrame, files: int = 1) -> DataFrame:
    """Deals the rows out to exactly ``files`` partitions, none empty while there are enough rows.

    Everything before still runs in full parallel; only the write uses ``files`` tasks. For one file the
    rows are first written as Parquet parts in the work folder: the one task then reads them packed by
    column, a fraction of what shuffled rows take. For more files the rows are numbered, from the row
    count of each task of a checkpoint.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if files == 1:
        parts = new_folder(df.sparkSession, "parts")
        df.write.option("compression", "zstd").parquet(parts)
        return df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(1)
    work_dir(df.sparkSession)
    rows = df.checkpoint()
    counts = dict(rows.select(F.spark_partition_id().alias("p")).groupBy("p").count().collect())
    before = [0]
    for p in range(max(counts, default=0)):
        before.append(before[-1] + counts.get(p, 0))
    own = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    number = F.get(F.lit(before), F.spark_partition_id()) + own
    return rows.repartitionById(files, F.pmod(number, F.lit(files)).cast("int"))


def write_files(df: DataFrame, path: str, files: int, mode: str = "errorifexists") -> None:
    """Writes Parquet as exactly ``files`` data files (fewer only when there are fewer rows)."""
    if mode in ("error", "errorifexists") and path_exists(df.sparkSession, path):
        raise FileExistsError(f"target exists (pass mode='overwrite'): {path}")
    compact(df, files).write.mode(mode).option("maxRecordsPerFile", 0).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the session uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible data files of a written folder (metadata files excluded)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))
