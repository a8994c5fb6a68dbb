"""A record of streaming runs: what each has processed, and why it ended."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

SCHEMA = "run_id string, name string, started string, batches long, messages long, last_batch string, ended boolean, reason string"


@dataclass
class Run:
    name: str | None
    started: str
    batches: int = 0
    messages: int = 0
    last_batch: str | None = None
    ended: bool = False
    reason: str | None = None


class RunLog(StreamingQueryListener):
    """Follows all streaming queries of a session from ``attach`` to ``detach``.

    One entry per run, a few numbers each: batches that read something, the
    messages in them, the time of the last one, and whether and why the run
    ended. A run that was stopped or drained has no reason; a failed one has its error.
    """

    def __init__(self) -> None:
        self.runs: dict[str, Run] = {}

    def attach(self, spark: SparkSession) -> RunLog:
        spark.streams.addListener(self)
        return self

    def detach(self, spark: SparkSession) -> None:
        spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        self.runs[str(event.runId)] = Run(event.name, event.timestamp)

    def onQueryProgress(self, event) -> None:
        run = self.runs.get(str(event.progress.runId))
        if run and event.progress.numInputRows:
            run.batches += 1
            run.messages += event.progress.numInputRows
            run.last_batch = event.progress.timestamp

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if run := self.runs.get(str(event.runId)):
            run.ended, run.reason = True, event.exception

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(run_id, *vars(run).values()) for run_id, run in self.runs.items()]
        return spark.createDataFrame(rows, SCHEMA)
