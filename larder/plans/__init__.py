"""Jobs: each takes a SparkSession and a data directory, composes operators and returns a DataFrame.

Jobs that write tables or models also take `output`, the warehouse directory, which defaults to a
directory under `spark.checkpoint.dir`. If a job can be expressed in SQL, a `.sql` file of the same
name sits next to its code, and the tests validate the job's output against that query.
"""
