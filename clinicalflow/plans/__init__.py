"""Jobs over a folder of stored tables.

Each job function takes ``(spark, root)``, where ``root`` holds one Parquet
dataset per table (``<root>/<table>.parquet``), and returns a lazy DataFrame.
Jobs that write put their output under a fresh folder inside the shared
``spark.checkpoint.dir`` and return what they wrote.
"""
