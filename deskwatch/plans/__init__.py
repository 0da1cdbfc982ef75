"""Entry points for every job and analysis. Each plan takes a Spark session and a data directory.

See :class:`deskwatch.sources.archive.Archive` for the directory layout. Streaming plans process
all available records and return the persisted result. Plans write their output to a new directory
under ``spark.checkpoint.dir``, which lasts for the lifetime of the application; to keep the
output, call the underlying job with your own directory.

Most plans also have an equivalent SQL query in an adjacent file; see ``load_duckdb_sql``.
"""
