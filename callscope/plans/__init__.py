"""Named jobs: each reads a folder of tables and returns one result table.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` where
``data_dir`` holds the tables as ``<name>.parquet``.  Jobs that also write
tables put them in a fresh folder under the session's shared checkpoint
folder (see ``callscope.workspace``).
"""
