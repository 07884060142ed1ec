"""Raw inputs: ragged JSON records and text-typed CSV files.

Records come out as ``(record_id, rec MAP<STRING, VARIANT>)`` ready for the infobox jobs,
and CSV files as all-text columns ready for the catalogue typing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.records import RECORD_MAP

# Cell texts read as missing values by default (the common missing-value tokens of
# spreadsheet and data-frame tools): the empty string and these, compared exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Records of files that each hold one JSON array of objects, in input order.

    ``record_id`` is the position in the array, and files are read in path order, so ids
    keep input order across files.  A whole file is one task, so this suits files that fit
    in an executor's memory; use ``read_json_lines`` for larger inputs.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("value"), F.col("_metadata.file_path").alias("file"))
    exploded = files.select("file", F.posexplode(F.from_json("value", f"array<{RECORD_MAP}>")).alias("pos", "rec"))
    return _number(exploded)


def _number(exploded: DataFrame) -> DataFrame:
    """Ids in (file path, array position) order: the position plus the sizes of the files
    before it.  The per-file sizes are one row per file, so their running sum and its
    broadcast are bounded by the number of files."""
    sizes = exploded.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("file", (F.sum("n").over(_file_order()) - F.col("n")).alias("offset"))
    return exploded.join(F.broadcast(offsets), "file").select(
        (F.col("offset") + F.col("pos")).cast("bigint").alias("record_id"), "rec"
    )


def _file_order():
    return Window.orderBy("file").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _placed_lines(spark: SparkSession, path: str, separator: str | None = None) -> DataFrame:
    """``block, line, value`` of every line of text files, splittable across tasks.

    ``block`` ranks the blocks of all files in input order (file path, then position),
    ``line`` rises within a block.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    reader = spark.read.option("lineSep", separator) if separator else spark.read
    # One row for each block of a file, so this window stays small for any input.
    blocks = reader.text(path).select(*place).distinct()
    ranks = blocks.withColumn("block", (F.row_number().over(Window.orderBy("file", "start")) - 1).cast("bigint"))
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = reader.text(path).select(*place, in_task.alias("line"), "value")
    return lines.join(F.broadcast(ranks), ["file", "start"]).select("file", "block", "line", "value")


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, value`` of every line; ids rise in input order but leave gaps."""
    return _placed_lines(spark, path).select((F.shiftleft("block", 33) + F.col("line")).alias("record_id"), "value")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON Lines files, one object per line, with ids that rise in input order."""
    return _numbered_lines(spark, path).select("record_id", F.explode(F.array(F.from_json("value", RECORD_MAP))).alias("rec"))


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """The record table (``record_id, body``) of JSON Lines files.

    ``body`` is the line itself, so that repeated keys, spelling and number forms stay as
    they are.  Blank lines are skipped; a line that is no JSON object fails the job.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Inside a larger object, text after the line's own object is an error rather than ignored.
    whole = F.from_json(F.concat(F.lit('{"line":'), "value", F.lit(',"end":1}')), "line map<string,string>, end int", options)
    message = F.concat(F.lit("no JSON object in line: "), F.substring("value", 1, 200))
    valid = F.when(whole["line"].isNotNull() & whole["end"].isNotNull(), True).otherwise(F.raise_error(message).cast("boolean"))
    lines = _numbered_lines(spark, path).where(~F.col("value").rlike(r"\A\s*\z"))
    return lines.where(valid).select("record_id", F.col("value").alias("body"))


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, first, record``: the text of every CSV record, whose quoted fields may hold line feeds.

    A line begins a record if an even number of quotes precedes it in its file.  Quotes are
    counted by block, added up over the blocks, one row each, and then over the lines of
    each block, so that a file is read by many tasks.  ``first`` marks a file's first record.
    What is known of blocks and files, one row each, goes to the lines, which stay spread.
    """
    lines = _placed_lines(spark, path, "\n").withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_lines = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    so_far = earlier_lines.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    sums = sums.select("file", "block", F.coalesce(F.sum("quotes").over(earlier_blocks), F.lit(0)).alias("before"))
    open_ = (F.col("before") + F.coalesce(F.sum("quotes").over(earlier_lines), F.lit(0))) % 2 == 1
    begun = lines.join(F.broadcast(sums), ["file", "block"]).withColumn("begins", ~open_)
    numbered = begun.withColumn("number", F.count_if("begins").over(so_far))
    # Lines before the first record of a block belong to the last record of the blocks before it.
    last = numbered.groupBy("file", "block").agg(F.max("number").alias("records"))
    holder = F.last(F.when(F.col("records") > 0, F.struct("block", "records")), ignorenulls=True).over(earlier_blocks)
    owner = last.select("file", "block", holder.alias("holder"))
    own = F.col("number") > 0
    placed = numbered.join(F.broadcast(owner), ["file", "block"]).select(
        "file",
        F.when(own, F.col("block")).otherwise(F.col("holder.block")).alias("at"),
        F.when(own, F.col("number")).otherwise(F.col("holder.records")).alias("number"),
        F.struct("block", "line", "value").alias("part"),
    )
    text = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["value"]), "\n")
    records = placed.groupBy("file", "at", "number").agg(F.regexp_replace(text, r"\r\z", "").alias("record"))
    starts = placed.groupBy("file").agg(F.min(F.struct("at", "number")).alias("start"))
    return records.join(F.broadcast(starts), "file").select("file", (F.struct("at", "number") == F.col("start")).alias("first"), "record")


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """CSV files with a header line each, every column as text, missing-value tokens as NULL.

    Fields are separated by commas and stand in double quotes, doubled inside, if they hold
    quotes, commas or line breaks.  Large files are read by many tasks.  A record with too
    few fields has NULL at its end, one with too many fails the job; blank lines are
    skipped.  ``columns`` keeps only those columns.
    """
    header = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path).columns
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "columnNameOfCorruptRecord": "__corrupt"}
    record = F.col("record")
    commas = F.regexp_replace(F.regexp_replace(record, '"[^"]*"', ""), "[^,]+", "")
    message = F.concat(F.lit(f"more than {len(header)} fields in record: "), F.substring(record, 1, 200))
    fits = F.when(F.length(commas) < len(header), True).otherwise(F.raise_error(message).cast("boolean"))
    rows = _csv_records(spark, path).where("not first and record != ''").where(fits)
    fields = F.from_csv(record, ", ".join(f"c{i} string" for i in range(len(header))), options)
    parsed = rows.select(F.explode(F.array(fields)).alias("r"))

    def value(name: str):
        text = F.col("r")[f"c{header.index(name)}"]
        return F.when(~text.isin(*missing), text).alias(name)

    return parsed.select(*[value(c) for c in (header if columns is None else columns)])
