"""The tick processor as it runs live: 5-second VWAP on the wall clock, to every sink.

One streaming query reads the topic and a heartbeat of one row a second, so a micro-batch
runs every second even while the topic is idle. A batch decodes its records, sets failures
apart, skips records that an earlier batch had, and stores one sum per ticker under its id.
All of its ticks belong to the window of the instant at which it runs. The first batch of a
later window adds the sums of the one before up, and sends the results to all sinks: the
metrics table, a line of text each, and whatever else is given, such as a database.

After each batch a note says which window it was in and which batches had ticks for it. A
batch that runs again after a failure, or after a restart, starts from the note of the batch
before it and writes over what it wrote, so no record is lost or counted twice. Only text
lines and further sinks may see the results of such a batch again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators import decode as D
from ticklake.operators import metrics as M
from ticklake.operators import vwap as V
from ticklake.plans.table_jobs import METRIC_TABLE
from ticklake.schemas import METRIC_COLUMNS
from ticklake.session import read_note, write_note
from ticklake.streaming import batches
from ticklake.streaming.ledger import OffsetLedger
from ticklake.streaming.processor import JobPaths, send_results


class LiveProcessor:
    """A processor over a stream of topic records, with its tables and checkpoint under ``paths``."""

    def __init__(
        self,
        spark: SparkSession,
        messages: DataFrame,
        paths: JobPaths,
        seconds: int = 5,
        lines_to: str | None = None,
        extra_sinks: list[Callable[[DataFrame, int], None]] | None = None,
        spread_to: int | None = None,
    ) -> None:
        if seconds < 1:
            raise ValueError("a window takes at least one second")
        self.spark, self.messages, self.paths, self.seconds = spark, messages, paths, seconds
        self.lines_to, self.extra_sinks, self.spread_to = lines_to, extra_sinks, spread_to
        self.ledger = OffsetLedger(paths.ledger)
        self.idle_batches = 0

    def start(self, every: str = "1 second") -> StreamingQuery:
        """Start the query; it runs until stopped, and goes on where it stopped when started again."""
        beat = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        beats = beat.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.messages.schema.fields])
        stream = self.messages.unionByName(beats).writeStream.option("checkpointLocation", self.paths.checkpoint)
        return stream.trigger(processingTime=every).foreachBatch(self._process).start()

    def run_until_idle(self) -> None:
        """Run until the topic has no more records and the last window is closed; then stop."""
        self.idle_batches = 0
        query = self.start()
        try:
            # The first batch may be one that a stop cut off; only those after it look for new records.
            while query.isActive and self.idle_batches < 2:
                time.sleep(0.1)
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()

    def results(self) -> DataFrame:
        """The metric rows stored so far, one for each ticker and window."""
        return batches.read_batches(self.spark, self.paths.metrics, batches.with_batch(METRIC_TABLE)).select(*METRIC_COLUMNS)

    def quarantined(self) -> DataFrame:
        """The records that didn't decode, each with its raw text and the reason."""
        return self.spark.read.parquet(self.paths.quarantine).select(*D.QUARANTINE_COLUMNS)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        note = read_note(self.spark, f"{self.paths.windows}/{batch_id - 1}")
        before = json.loads(note) if note else {"window": None, "batches": []}
        window = int(time.time()) // self.seconds * self.seconds
        # A clock that was set back doesn't open a closed window again.
        window = max(window, before["window"] or window)
        own = [batch_id] if self._add(batch.where(F.col("offset").isNotNull()), batch_id) else []
        if window == before["window"]:
            own = before["batches"] + own
        elif before["batches"]:
            self._close(before["window"], before["batches"], batch_id)
        write_note(self.spark, f"{self.paths.windows}/{batch_id}", json.dumps({"window": window, "batches": own}))
        self.idle_batches = 0 if own else self.idle_batches + 1

    def _add(self, records: DataFrame, batch_id: int) -> bool:
        """Store the batch's sums per ticker and its failed records; says whether it had records at all."""
        if records.isEmpty():
            self.ledger.skip(self.spark, batch_id)
            return False
        if self.spread_to:
            records = records.repartition(self.spread_to)
        failed = F.col("error").isNotNull()
        columns = ["partition", "offset", "arrival_time", "ticker", "price", "volume", F.when(failed, F.col("value")).alias("value"), "error"]
        decoded = D.classify_records(records).select(*columns).persist()
        new = self.ledger.first_seen(decoded, batch_id).persist()
        try:
            batches.put_batch(V.vwap_partials(new.where(~failed)), self.paths.sums, batch_id)
            batches.put_batch(new.where(failed).select(*D.QUARANTINE_COLUMNS), self.paths.quarantine, batch_id)
        finally:
            new.unpersist()
            decoded.unpersist()
        return True

    def _close(self, window: int, of: list[int], batch_id: int) -> None:
        """Send the results of a window, whose ticks came with the batches ``of``."""
        own = self.spark.read.schema("ticker string, notional double, total_volume long").parquet(*[f"{self.paths.sums}/batch={k}" for k in of])
        at = lambda second: F.lit(datetime.fromtimestamp(second, timezone.utc))
        results = V.merge_vwap_partials(own, ["ticker"]).withColumns({"window_start": at(window), "window_end": at(window + self.seconds)})
        rows = M.null_columns(M.metric_rows(results, at(time.time()))).persist()
        try:
            good = rows.where(F.col("error").isNull()).drop("error")
            batches.put_batch(M.with_day(good), self.paths.metrics, batch_id, ["day"])
            batches.put_batch(rows.where(F.col("error").isNotNull()), self.paths.metrics_quarantine, batch_id)
            send_results(good, batch_id, self.lines_to, self.extra_sinks)
        finally:
            rows.unpersist()
