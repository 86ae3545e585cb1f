"""Jobs and reports over a folder of event tables.

Each public function here takes ``(spark, tables_dir)``: the session and the
folder holding ``bronze_events``, ``silver_events``, ``landing_lines``,
``ingest_marks``, ``column_tags`` and ``content_grants`` as Parquet.  It reads
what it needs with declared schemas, runs the operators and returns a
DataFrame.  Jobs that maintain a layer write it under the session's shared
scratch area (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
