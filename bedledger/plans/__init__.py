"""Named queries over a store or a folder of Parquet tables, each a function of `(spark, folder)`.

Queries never modify the input folder. Those that run a write job use a sandbox store in the
checkpoint directory and return the job's output.
"""
