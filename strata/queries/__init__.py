"""Every named job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the feed tables (``src_<feed>.parquet``) and
the control-table snapshots (``load_log.parquet``, ``load_watermark.parquet``).
Report queries clean the feeds on the fly; warehouse queries load a new
warehouse under the session's shared folder and read their tables back.
"""
