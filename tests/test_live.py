"""A running stream: its figures, panels and printed comments."""

import os
import subprocess
import sys
import time


def wait_for(read, wanted, seconds=90):
    end = time.monotonic() + seconds
    while (found := read()) != wanted and time.monotonic() < end:
        time.sleep(0.5)
    assert found == wanted


def test_comments_are_printed_by_the_tasks_that_hold_them():
    code = """
from pyspark.sql import SparkSession
from chatterlens.streaming.pipeline import print_batch
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false").getOrCreate()
print_batch(spark.createDataFrame([("a", None), ("b", 2)], "id string, score int"), 7)
print_batch(spark.createDataFrame([], "id string"), 8)
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.stdout.splitlines() == ["Batch 7: 2 comments", "Batch 8: 0 comments"]
    assert {'{"id":"a","score":null}', '{"id":"b","score":2}'} <= set(done.stderr.splitlines())
