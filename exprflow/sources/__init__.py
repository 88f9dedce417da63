"""Landing tables, Parquet sinks, snapshots, series-matrix files and wide matrices."""
