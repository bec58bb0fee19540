"""Streaming ingest of the weather feed into a clean readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.records import weather_fields
from quarry.streaming.sinks import BatchFolderSink

READING_COLUMNS = ["reading_id", "station_id", "feed", "obs_time", "obs_date", "reading", "received_at"]
QUARANTINE_COLUMNS = ["reading_id", "station_id", "feed", "line", "received_at"]


def start_weather_ingest(raw: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
                         dedupe_delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Parse a stream of weather_log rows; append valid readings and quarantine
    invalid lines, each reading_id once across batches.

    By default repeated reading_ids are removed with exact streaming state (one
    entry per reading_id seen, kept in the checkpointed state store). Repeated
    deliveries are identical rows, ``received_at`` included, so with
    ``dedupe_delay`` set, ``dropDuplicatesWithinWatermark`` on a watermark over
    ``received_at`` bounds that state instead; this needs arrival times after
    1970, since rows older than the first watermark (the epoch) count as late.
    Both outputs are written per batch id (overwrite), so a replayed batch
    replaces its rows.
    """
    if dedupe_delay:
        timed = raw.withColumn("_arrival", F.col("received_at").cast("timestamp"))
        parsed = (weather_fields(timed.withWatermark("_arrival", dedupe_delay))
                  .dropDuplicatesWithinWatermark(["reading_id"]))
    else:
        parsed = weather_fields(raw).dropDuplicates(["reading_id"])
    readings = BatchFolderSink(readings_path)
    quarantine = BatchFolderSink(quarantine_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            readings(batch.where("valid").select(
                *[F.to_date("obs_time").alias("obs_date") if c == "obs_date" else F.col(c) for c in READING_COLUMNS]),
                batch_id)
            quarantine(batch.where(~F.col("valid")).select(*QUARANTINE_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    return (parsed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
