"""Runs are recorded with their progress and the reason for their end."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from chatterlens.storage import new_folder
from chatterlens.streaming.runlog import RunLog


def test_progress_and_end_of_each_run(spark):
    root = new_folder(spark, "test_runlog")
    spark.range(30).write.parquet(f"{root}/in")
    log = RunLog().attach(spark)

    def run(name, process):
        stream = spark.readStream.schema("id long").parquet(f"{root}/in")
        writer = stream.writeStream.queryName(name).foreachBatch(process).trigger(availableNow=True)
        writer.option("checkpointLocation", f"{root}/{name}").start().awaitTermination()

    def fails(batch, batch_id):
        raise ValueError("the disk is full")

    try:
        run("good", lambda batch, batch_id: batch.count())
        with pytest.raises(StreamingQueryException):
            run("bad", fails)
        end = time.monotonic() + 30
        while not (len(log.runs) == 2 and all(r.ended for r in log.runs.values())) and time.monotonic() < end:
            time.sleep(0.2)  # events reach the log a little later
    finally:
        log.detach(spark)
    rows = {r.name: r for r in log.table(spark).collect()}
    assert (rows["good"].batches, rows["good"].messages, rows["good"].reason) == (1, 30, None)
    assert rows["bad"].ended and "the disk is full" in rows["bad"].reason
