"""Database tables through JDBC: discover a schema's tables and scan one in parallel."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_db_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a table with its own schema.

    With a numeric ``partition_column`` and bounds the scan is split into
    ``num_partitions`` range queries run by executors in parallel; filters and column
    selections on the result are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def list_db_tables(spark: SparkSession, url: str, options: Mapping[str, str] | None = None, schema: str | None = None) -> DataFrame:
    """``(table_schema, table_name)`` of the database's user tables.

    Read from the driver's standard JDBC metadata, which works for any database; the
    result is one row per table, a schema-sized list.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (options or {}).items():
        if k not in ("driver",):
            props.setProperty(k, v)
    if options and "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        kinds = spark.sparkContext._gateway.new_array(jvm.java.lang.String, 1)
        kinds[0] = "TABLE"
        rs = conn.getMetaData().getTables(None, schema, "%", kinds)
        names = []
        while rs.next():
            names.append((rs.getString("TABLE_SCHEM"), rs.getString("TABLE_NAME")))
    finally:
        conn.close()
    return spark.createDataFrame(sorted(names), "table_schema string, table_name string")
