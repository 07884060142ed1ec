"""File helpers: whether a path is a folder, and stream readers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import tables


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_status(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one Parquet file at any depth."""
    fs, hpath = _fs_status(spark, path)
    if not fs.exists(hpath):
        return False
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith(("_", ".")):
            return True
    return False


# Files per micro-batch by default: progress is committed every this many files, so a
# stopped run over a very large table redoes at most one batch.
DEFAULT_FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` incrementally as a stream.

    A table stored as a folder of Parquet files streams file by file, at most
    ``max_files_per_trigger`` files per micro-batch (``None`` for no limit).  A table stored as a
    single file streams from its parent folder through a file-name filter.  The schema is
    taken from the Parquet footers, never inferred from data.
    """
    path = tables.table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """A tag that stays while files are added to a table and changes when it is rewritten.

    Made from the table's oldest file and its time of writing; only file names are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{name}.parquet")
    oldest = F.min(F.struct("modificationTime", "path"))
    return files.agg(F.substring(F.sha2(oldest.cast("string"), 256), 1, 12)).first()[0] or "empty"
