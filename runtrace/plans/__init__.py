"""End-to-end jobs over a folder of input tables.

Each job takes a `SparkSession` and the folder that holds the input tables
(`run_obs`, `run_titers`, `score_requests`, `cde_history`, `tree_trials`, one
parquet dataset each) and returns a DataFrame.  Writers for the jobs that
publish files live beside them.
"""
