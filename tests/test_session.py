"""Jobs run in a plain local session, without any setting made beforehand."""

from __future__ import annotations

import os
import subprocess
import sys

from .conftest import sf_dir

PROGRAM = """
import sys
from pyspark.sql import SparkSession
from clientele.plans import dedup
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("groups", dedup.merge_customers(spark, sys.argv[1]).count())
"""


def test_a_job_runs_with_an_empty_configuration_folder(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root, "PYSPARK_SUBMIT_ARGS": "pyspark-shell"}
    run = subprocess.run([sys.executable, "-c", PROGRAM, sf_dir("sf0.001")], env=env, capture_output=True, text=True,
                         timeout=300)
    assert run.returncode == 0 and "groups" in run.stdout, run.stderr[-2000:]
