"""tripframe: batch and streaming analytics for taxi trip records on Apache Spark.

The package turns raw monthly trip files and two small code lookups into a
star schema (one trip fact, zone / vendor / payment dimensions) and reporting
marts, with cleaning, auditing, data-quality checks, table layouts, file and
database sinks, and a few streaming and analytical jobs on top.

Everything is expressed with the DataFrame API so Catalyst plans the work:
filters and projections reach the Parquet scan, dimension joins are broadcast
only after their size is checked, and aggregations combine map-side before
they shuffle.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
