"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per table
(``captures.parquet``, ``product_info.parquet`` and so on).  Jobs that publish
or merge tables also write them, below ``out_dir`` when given or below the
session's checkpoint folder otherwise.
"""
