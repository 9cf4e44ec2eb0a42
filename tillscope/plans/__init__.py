"""Jobs, grouped by domain. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write a table also accept `output_dir` and return the table as written. If it is omitted, they write to a new
directory under `spark.checkpoint.dir`. Each domain's `steps` module exposes intermediate results for debugging.
If `masters_dir` is set, a report reads the master tables stored there and does not need the raw export.

Where a job or step can be expressed in plain SQL, a reference query with the same name is kept alongside it. The tests
run that query in DuckDB and compare the results.
"""
