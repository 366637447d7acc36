"""tidemart: a Spark-native ETL library that turns operational sales tables from
several source systems into an analytics-ready star schema.

It provides declarative data-quality rules with an audit trail, dated Parquet
snapshots that are safe to rerun, conformed dimensions and facts with stable
keys, keyed upserts into a versioned mart, table profiling and streaming
variants of the loads.  Everything is expressed as DataFrame / Spark SQL
operations so that Catalyst plans the work and it scales across a cluster.
"""

__version__ = "0.1.0"
