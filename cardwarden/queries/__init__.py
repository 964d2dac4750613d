"""Jobs and reports exposed as functions that take a SparkSession and a ``Dataset`` folder and return a DataFrame.

All queries use the default settings. Those that run a job write to a scratch folder that exists for the lifetime of the
Spark application. To keep a job's tables, call the job directly with your own output paths.
"""
