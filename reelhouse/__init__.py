"""reelhouse: ingest, validate, upsert, keep history and analyse a video site's data on Spark.

Every public function takes and returns Spark DataFrames (or Columns), so Catalyst sees one
declarative plan per job.  Job functions named ``run_*`` take ``(spark, tables_dir)`` and read
the site's tables (``users``, ``user_deltas``, ``user_changes``, ``dim_users``, ``videos``,
``video_events``, ``landing_lines``, ``country_codes``) as Parquet from ``tables_dir``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
