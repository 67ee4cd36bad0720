"""Python stages must work where only the submitting process can import the package."""

import os
import subprocess
import sys

import runtrace

JOB = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from runtrace.plans import feature_jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
assert feature_jobs.growth_features(spark, {tables!r}).count() > 0
"""


def test_workers_get_the_package(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(runtrace.__file__ or runtrace.__path__[0])))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOB.format(root=root, tables=small_dir)],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
