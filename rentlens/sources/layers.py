"""The dated raw, staging and business layers and their sinks.

Every write is a parallel Spark write. Day partitions are replaced with
dynamic partition overwrite, so rerunning a day rewrites that day only.
Single named files (the business CSV) are written by one task into a fresh
folder and renamed into place with the Hadoop FileSystem API.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COL = "snapshot_date"
# CSV options that keep spaces around values and the microseconds of timestamps.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def latest_snapshot_date(df: DataFrame, as_of: str | dt.date, date_col: str = SNAPSHOT_COL) -> dt.date | None:
    """Greatest ``date_col`` not after ``as_of``; one scalar reaches the driver."""
    row = df.where(F.col(date_col) <= F.lit(as_date(as_of))).agg(F.max(date_col).alias("d")).first()
    return row["d"] if row else None


def latest_snapshot(df: DataFrame, as_of: str | dt.date, date_col: str = SNAPSHOT_COL) -> DataFrame:
    """Every row of the newest snapshot on or before ``as_of``.

    The day is found first and then applied as a literal filter, so a layer
    partitioned by day reads only that day's files.
    """
    day = latest_snapshot_date(df, as_of, date_col)
    if day is None:
        return df.where(F.lit(False))
    return df.where(F.col(date_col) == F.lit(day))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                      max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df``.

    Every task writes its own rows (no repartition by day, so a day holding
    most rows is still written by many tasks); files are capped at
    ``max_records_per_file`` rows.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partition_cols).format(fmt).save(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], replaced: DataFrame) -> None:
    """Write ``df`` as :func:`write_partitioned` does, and empty those partitions
    of ``replaced`` for which ``df`` has no rows.

    ``replaced`` holds the partition columns, one row or more for each partition
    that ``df`` stands for.
    """
    write_partitioned(df, path, partition_cols)
    spark = df.sparkSession
    name = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for row in replaced.select(*partition_cols).subtract(df.select(*partition_cols)).collect():
        values = [None if value is None else str(value) for value in row]
        folder = "/".join([path.rstrip("/"), *map(name, partition_cols, values)])
        if path_exists(spark, folder):
            spark.createDataFrame([], df.drop(*partition_cols).schema).write.mode("overwrite").parquet(folder)


def with_run_date_parts(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    d = as_date(run_date)
    return df.withColumns({"year": F.lit(d.year), "month": F.lit(d.month), "day": F.lit(d.day)})


def write_dated(df: DataFrame, root: str, run_date: str | dt.date) -> bool:
    """Write a run's output under year=/month=/day= of ``run_date``.

    Nothing is written when ``df`` is empty, so earlier output survives.
    Returns whether a write happened.
    """
    if df.isEmpty():
        return False
    write_partitioned(with_run_date_parts(df, run_date), root, ["year", "month", "day"])
    return True


def read_dated(spark: SparkSession, root: str, run_date: str | dt.date) -> DataFrame:
    """Rows written for ``run_date`` by :func:`write_dated` (partition-pruned)."""
    d = as_date(run_date)
    return (spark.read.parquet(root)
            .where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
            .drop("year", "month", "day"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one CSV file with a header at ``folder/file_name``.

    Fields holding the separator, quotes or line breaks are quoted and inner
    quotes doubled. The upstream plan runs in parallel; only the final write
    is one task, since the output is one file. The file is renamed into place,
    replacing an earlier file of the same name.
    """
    spark = df.sparkSession
    tmp = f"{folder.rstrip('/')}/_write-{uuid.uuid4().hex}"
    (df.repartition(1).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("nullValue", "").option("emptyValue", "").options(**EXACT_TEXT)
     .csv(tmp))
    fs, tmp_path, jvm = _fs(spark, tmp)
    parts = [s.getPath() for s in fs.listStatus(tmp_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {tmp}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_opts = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename_opts, 1)
    opts[0] = rename_opts.OVERWRITE
    fc.rename(parts[0], target, opts)
    fs.delete(tmp_path, True)
    return f"{folder.rstrip('/')}/{file_name}"


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy one file byte by byte, replacing an earlier ``target``."""
    fs, from_path, jvm = _fs(spark, source)
    to_fs, to_path, _ = _fs(spark, target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, from_path, to_fs, to_path, False, True, conf)
    return target


def read_listing_csv(spark: SparkSession, path: str, schema=None, multi_line: bool = True) -> DataFrame:
    """Read listing CSV files with a header and doubled-quote escaping.

    With ``schema`` the types are declared (no inference pass); without it
    every column is read as text, so codes such as '02134' keep their zeros.
    ``multi_line`` allows quoted line breaks at the cost of splitting files.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_single_parquet(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one named Parquet file, renamed into place from a
    fresh folder (for consumers that expect a single file)."""
    spark = df.sparkSession
    tmp = f"{folder.rstrip('/')}/_write-{uuid.uuid4().hex}"
    df.repartition(1).write.mode("errorifexists").parquet(tmp)
    fs, tmp_path, jvm = _fs(spark, tmp)
    parts = [s.getPath() for s in fs.listStatus(tmp_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one Parquet part in {tmp}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_opts = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename_opts, 1)
    opts[0] = rename_opts.OVERWRITE
    fc.rename(parts[0], target, opts)
    fs.delete(tmp_path, True)
    return f"{folder.rstrip('/')}/{file_name}"


def read_csv_with_schema(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_single_csv` with a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').options(**EXACT_TEXT)
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))


def file_manifest(df: DataFrame, day_col: str = SNAPSHOT_COL) -> DataFrame:
    """Files holding each day of a layer read from storage (uses ``_metadata``)."""
    return (df.select(day_col, F.col("_metadata.file_path").alias("file_path"))
            .groupBy(day_col).agg(F.count_distinct("file_path").alias("files")))
