"""Built-in jobs that run on a directory of input tables.

Each job takes a Spark session and the input directory, and returns a DataFrame. Jobs that write
tables accept an optional `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory holds a DuckDB reference query for each job that can be expressed in SQL.
"""
