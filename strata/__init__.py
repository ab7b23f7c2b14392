"""strata: a retail order warehouse built on Spark.

Five raw feeds (customers, orders, order lines, products, payments) are
landed with lineage in a bronze layer, cleaned and typed in silver, and
shaped into a star schema with dense surrogate keys in gold.  Each load runs
as a full snapshot or as an incremental append of unseen keys, records a
watermark and a run log, and feeds daily, category and customer reports.

Subpackages:

* ``functions``  column expressions: text parsing, decimal arithmetic, run-log maths
* ``operators``  DataFrame operators: lineage, anti joins, key checks, surrogate keys
* ``sources``    feed readers and the CSV ingest
* ``plans``      layer transforms, views, reports and data-quality plans
* ``warehouse``  catalog tables, control tables, layer loads and the pipeline job
* ``streaming``  Structured Streaming variants of the landing and reporting jobs
* ``queries``    every named job as a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
