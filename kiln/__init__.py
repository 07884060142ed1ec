"""kiln: Spark jobs that turn ragged film and weather records into clean analytical tables.

The package is a set of plain functions over DataFrames:

* ``kiln.sources``   - readers for tables, ragged JSON records, CSV and JDBC, and the sinks.
* ``kiln.functions`` - column expressions: text flattening, money, date and duration parsing, casts.
* ``kiln.operators`` - table operators: record filtering and key merging, deduplication,
  profiling, pivots, joins, ordering, histograms and approximate aggregates.
* ``kiln.plans``     - the jobs: infobox cleaning, catalogue typing, reconciliation, rating
  distributions, the film load and the weather-station report.
* ``kiln.streaming`` - incremental, restartable versions of the rating and reading summaries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
