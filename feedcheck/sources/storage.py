"""Writing tables: save modes, per-date directories, completion markers.

Outputs are date-partitioned Parquet (``<root>/extraction_date=<date>``). A save mode applies to
the date being written, not to the whole table, so writing one day never erases another.
File-system calls go through Hadoop's ``FileSystem`` so the same code runs on HDFS or object
stores; nothing here touches the machine-local disk.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


class JobArgumentError(ValueError):
    """An argument that must stop a job before it writes anything."""


def check_save_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise JobArgumentError(f"save mode must be one of {', '.join(SAVE_MODES)}: {mode!r}")
    return mode


def check_extraction_date(text: str) -> str:
    """A real calendar day spelt ``yyyy-MM-dd``; anything else is refused (it becomes a path)."""
    if not isinstance(text, str) or not _DATE.match(text):
        raise JobArgumentError(f"extraction date must be yyyy-MM-dd: {text!r}")
    try:
        dt.date.fromisoformat(text)
    except ValueError as exc:
        raise JobArgumentError(f"extraction date is not a real day: {text!r}") from exc
    return text


# ---------------------------------------------------------------- file system

def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file that is not a marker."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))


def data_files(spark: SparkSession, path: str) -> list[int]:
    """Sizes in bytes of the files in a folder, markers left out."""
    fs, jpath = _jvm_fs(spark, path)
    return [s.getLen() for s in fs.listStatus(jpath) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a directory this library created in the same run (staging, superseded state)."""
    fs, jpath = _jvm_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _jvm_fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small marker file (markers start with ``_``, which Spark's readers skip)."""
    fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``); a job that needs
    to write intermediate state refuses to run without it rather than using a local temp folder.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/feedcheck/{job}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- sinks

def parquet_sink(df: DataFrame, path: str, mode: str = "error", partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(check_save_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, mode: str = "error", header: bool = True,
             partition_by: tuple[str, ...] = ()) -> None:
    """CSV with a header; timestamps in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, NULL as an empty cell."""
    writer = (df.write.mode(check_save_mode(mode)).option("header", header)
              .option("timeZone", "UTC").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def date_dir(root: str, date: str) -> str:
    return f"{root.rstrip('/')}/extraction_date={check_extraction_date(date)}"


def write_date(df: DataFrame, root: str, date: str, mode: str = "error") -> None:
    """Write one date's rows into that date's own directory; the mode applies to that date only.

    ``overwrite`` replaces the date completely (an empty frame leaves an empty date, so a
    corrected rerun clears old errors); ``append`` adds; ``ignore`` skips an existing date;
    ``error``/``errorifexists`` refuse it.
    """
    body = df.drop("extraction_date") if "extraction_date" in df.columns else df
    body.write.mode(check_save_mode(mode)).parquet(date_dir(root, date))


def stored_dates(spark: SparkSession, root: str) -> list[str]:
    """The dates that have a directory under ``root``."""
    names = [name.rstrip("/").rsplit("/", 1)[-1] for name in map(str, list_dirs(spark, root))]
    return sorted(name.split("=", 1)[1] for name in names if name.startswith("extraction_date="))


def write_by_date(df: DataFrame, root: str, mode: str = "error", arranged: bool = False) -> None:
    """Write rows of many dates, one directory per date; the mode applies to each date on its own.

    ``overwrite`` replaces the dates present, ``ignore`` writes only dates not stored yet, ``error`` refuses if one of
    them is stored. Rows are
    first rebalanced on the date (an AQE hint): without it every task writes a small file into
    every date it holds; with it each date gets few, well-sized files, and AQE splits a date that
    is much larger than the rest over several tasks. Rows just read from files written like that are ``arranged``
    already and aren't shuffled again.
    """
    if check_save_mode(mode) in ("ignore", "error", "errorifexists"):
        stored = stored_dates(df.sparkSession, root)
        if mode == "ignore":
            df = df.where(~F.col("extraction_date").isin(stored)) if stored else df
        elif stored and (found := df.where(F.col("extraction_date").isin(stored)).select("extraction_date").first()):
            raise FileExistsError(f"{found[0]} is already stored under {root}")
        mode = "append"
    rows = df if arranged else df.hint("rebalance", "extraction_date")
    if mode == "overwrite":
        replace_dates(rows, root)
    else:
        rows.write.partitionBy("extraction_date").mode(mode).parquet(root)


def replace_dates(rows: DataFrame, root: str) -> None:
    """Put the rows in place of all stored rows of their dates, in files as the rows are partitioned."""
    rows.write.partitionBy("extraction_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def dates_to_write(spark: SparkSession, roots: list[str], delivered: set[str], mode: str) -> set[str]:
    """Which delivered dates a save mode lets through, for tables that change together.

    A date counts as stored if any of the tables has it: ``ignore`` leaves it out, ``error`` refuses the whole write.
    """
    stored = delivered & {date for root in roots for date in stored_dates(spark, root)}
    if check_save_mode(mode) in ("error", "errorifexists") and stored:
        raise FileExistsError(f"{min(stored)} is already stored under {' or '.join(roots)}")
    return delivered - stored if mode == "ignore" else delivered


def write_dates(rows: DataFrame, root: str, dates: set[str], overwrite: bool, arranged: bool = False,
                filled: set[str] | None = None) -> None:
    """Add the rows of some dates or put them in place of all rows of these dates, which may leave a date empty.

    ``filled`` names the dates that have rows, if the caller knows them; otherwise the rows are read once more for it.
    """
    mode = "overwrite" if overwrite else "append"
    if len(dates) == 1:
        (date,) = dates
        write_date(rows.where(F.col("extraction_date") == date), root, date, mode)
    elif dates:
        rows = rows.where(F.col("extraction_date").isin(*dates))
        if overwrite and (stored := dates & set(stored_dates(rows.sparkSession, root))):
            if filled is None:
                filled = {r[0] for r in rows.select("extraction_date").distinct().collect()}  # at most one per day
            write_empty_dates(rows, root, stored - filled)
        write_by_date(rows, root, mode, arranged)


def write_empty_dates(like: DataFrame, root: str, dates: set[str]) -> None:
    """Tables without rows, with the columns of ``like``, in place of whatever these dates hold."""
    for date in sorted(dates):
        write_date(like.sparkSession.createDataFrame([], like.schema), root, date, "overwrite")


def add_empty_dates(like: DataFrame, root: str, dates: set[str]) -> None:
    """A table without rows for each of these dates, which must be new: written once, then copied."""
    spark, first, *others = like.sparkSession, *sorted(dates)
    write_date(spark.createDataFrame([], like.schema), root, first)
    fs, source = _jvm_fs(spark, date_dir(root, first))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for date in others:
        hadoop.FileUtil.copy(fs, source, fs, hadoop.Path(date_dir(root, date)), False, spark.sparkContext._jsc.hadoopConfiguration())


def read_dated(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a date-partitioned table with its fixed schema (``extraction_date`` as text).

    A table or date with no rows reads as zero rows with this schema.
    """
    if not has_data_files(spark, root) and not list_dirs(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*schema.fieldNames())


def read_date(spark: SparkSession, root: str, date: str, schema: T.StructType) -> DataFrame:
    """Read exactly one date of a partitioned table; the result has no ``extraction_date``."""
    body = T.StructType([f for f in schema.fields if f.name != "extraction_date"])
    path = date_dir(root, date)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no stored data for {date} under {root}")
    return spark.read.schema(body).parquet(path)
