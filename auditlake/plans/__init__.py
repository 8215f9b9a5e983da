"""Jobs: each reads the input tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` where
``tables_dir`` holds ``<table>.parquet`` inputs. Jobs that must write (the
store, streams, reports) work in a fresh folder below ``spark.checkpoint.dir``
and return what they wrote, read back.
"""
