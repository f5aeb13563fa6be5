"""Cutoffs are wall-clock times, whatever time zone the machine is set to."""

import os
import subprocess
import sys

SCRIPT = """
import datetime as dt
from pyspark.sql import SparkSession
from churnwise.functions.columns import as_col
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
print("cutoff", spark.range(1).select(as_col(dt.datetime(2011, 6, 1)).cast("string")).first()[0])
"""


def test_cutoffs_do_not_shift_with_the_machine():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert "cutoff 2011-06-01 00:00:00" in done.stdout, done.stderr[-500:]
