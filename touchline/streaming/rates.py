"""How many pairs a second the live detectors get through, stored for every micro-batch."""

from __future__ import annotations

import os
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

METER = "detector_meter"
RATE_SCHEMA = "query string, batch bigint, pairs bigint, seconds double, pairs_per_s double"


class RateLog(StreamingQueryListener):
    """Writes a row for each micro-batch of the queries it names, in a folder for each batch."""

    def __init__(self, spark: SparkSession, folder: str, query: str):
        self.spark, self.folder, self.query = spark, folder, query
        self._stored, self._new = -1, threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name != self.query:
            return
        if METER in p.observedMetrics:
            pairs, taken = p.observedMetrics[METER]["pairs"], p.durationMs["triggerExecution"] / 1000.0
            row = (p.name, p.batchId, pairs, taken, pairs / taken if taken else None)
            self.spark.createDataFrame([row], RATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(self.folder, f"v={p.batchId:012d}"))
        with self._new:
            self._stored = max(self._stored, p.batchId)
            self._new.notify_all()

    def wait_for(self, batch: int, seconds: float = 60) -> bool:
        """Wait until a batch's rate is stored; progress is reported a little after the batch."""
        with self._new:
            return self._new.wait_for(lambda: self._stored >= batch, seconds)
