"""Catalog tables, control tables, the layer loads and the pipeline job.

``Warehouse`` (catalog) holds the tables; ``load_bronze``, ``load_silver``,
``load_gold`` and ``run_pipeline`` (loads) fill them in snapshot or
incremental mode; ``control`` keeps the watermark and the run log.
"""
