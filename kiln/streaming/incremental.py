"""Restartable incremental aggregation.

A streaming aggregation keeps its running values per key in Spark's state store.  Each
micro-batch emits the keys it changed (``update`` mode), and ``foreachBatch`` writes them
once to ``<state_dir>/changes/batch=<id>``.  Offsets, state and the commit log live in
``<state_dir>/checkpoint``, so a stopped run resumes from its last committed batch: no
input file is read twice and none is skipped.  A replayed batch emits the same rows, so
when its folder already holds committed output (the ``_SUCCESS`` marker) it is kept, and
nothing is ever deleted.

The current result is the latest emitted row per key, so it is exact whatever the arrival
order or batch sizes.  Rows that arrive after later dates are simply added to their own
key: no watermark drops them.

After a run, ``compact`` writes the current result as a snapshot,
``<state_dir>/snapshots/upto=<last batch>-<tag>``, committed with a ``_SUCCESS`` marker.
Reads start from the newest complete snapshot and add only the changes of later batches,
which partition pruning selects, so reading the result does not grow with the number of
batches.  Nothing is deleted: an interrupted snapshot simply lacks its marker and is
ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import files

BATCH_COL = "batch"


def run_incremental(
    aggregated: DataFrame,
    state_dir: str,
    on_batch: Callable[[int], None] | None = None,
) -> None:
    """Run a streaming aggregation over everything available now, then stop.

    ``on_batch`` is called with each batch id after its changes are written and before the
    batch commits; raising from it stops the run as an interrupted run would stop.
    """
    changes = f"{state_dir}/changes"

    spark = aggregated.sparkSession

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        path = f"{changes}/{BATCH_COL}={batch_id}"
        # A replayed batch emits the same rows, so output that a stopped run committed
        # is kept as it is rather than written again.
        if not files.exists(spark, f"{path}/_SUCCESS"):
            batch.write.mode("append").parquet(path)
        else:
            # The batch still runs to completion so its state-store updates commit.
            batch.write.format("noop").mode("append").save()
        if on_batch is not None:
            on_batch(batch_id)

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batches(spark: SparkSession, state_dir: str) -> list[int]:
    prefix = f"{BATCH_COL}="
    return sorted(int(d[len(prefix):]) for d in files.child_dirs(spark, f"{state_dir}/changes") if d.startswith(prefix))


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    """(last batch, path) of the newest snapshot whose write completed."""
    root = f"{state_dir}/snapshots"
    complete = []
    for name in files.child_dirs(spark, root):
        if name.startswith("upto=") and files.exists(spark, f"{root}/{name}/_SUCCESS"):
            complete.append((int(name[len("upto="):].split("-")[0]), f"{root}/{name}"))
    return max(complete) if complete else None


def current_state(spark: SparkSession, state_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest emitted value of every key: one row per key with the ``schema`` columns.

    ``schema`` is the DDL of the aggregated rows (keys and values), used when nothing has
    been emitted yet.
    """
    changes = f"{state_dir}/changes"
    snapshot = _latest_snapshot(spark, state_dir)
    parts = []
    if snapshot is not None:
        upto, path = snapshot
        parts.append(spark.read.schema(schema).parquet(path).withColumn(BATCH_COL, F.lit(upto).cast("bigint")))
    if files.has_data_files(spark, changes):
        emitted = spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(changes)
        if snapshot is not None:
            emitted = emitted.filter(F.col(BATCH_COL) > F.lit(snapshot[0]))
        parts.append(emitted)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, state_dir: str, keys: Sequence[str], schema: str) -> None:
    """Write the current result as a snapshot when batches arrived since the last one."""
    batches = _batches(spark, state_dir)
    snapshot = _latest_snapshot(spark, state_dir)
    if not batches or (snapshot is not None and snapshot[0] >= batches[-1]):
        return
    target = f"{state_dir}/snapshots/upto={batches[-1]}-{uuid.uuid4().hex[:8]}"
    current_state(spark, state_dir, keys, schema).write.parquet(target)
