"""Structured Streaming over readings: daily maxima, runs, heatwaves, deduplication.

Readings arrive as Parquet files in a folder, in any order and batching.  Late
readings are never dropped: a day's maximum is a maximum of partial maxima, so
each micro-batch contributes its own partial maxima and nothing needs to wait
for a watermark.  Progress lives in the query's checkpoint folder; output is
written per batch id (see :mod:`canicule.streaming.store`), so a restarted
query neither loses nor double counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from canicule.schema import DEFAULT_CRITERIA, OBSERVATION_SCHEMA, HeatwaveCriteria
from canicule.streaming.store import apply_batch, current_daily, current_report

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_readings_stream(
    spark: SparkSession,
    folder: str,
    files: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Observation files in ``folder`` matching ``files`` as a stream of readings."""
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_heatwave_stream(
    readings: DataFrame,
    store: str,
    checkpoint: str,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
    *,
    heatwaves_only: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily maxima and the run report of ``store`` current as readings arrive.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on new files.
    """
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_batch(
            batch, batch_id, store, criteria, heatwaves_only=heatwaves_only
        )
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_daily_max(
    spark: SparkSession, source: str, store: str, checkpoint: str, files: str = "*.parquet"
) -> DataFrame:
    """Process every reading file in ``source`` matching ``files``; return the current daily maxima."""
    run_to_completion(start_heatwave_stream(read_readings_stream(spark, source, files), store, checkpoint))
    return current_daily(spark, store)


def streaming_heatwaves(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
    files: str = "*.parquet",
) -> DataFrame:
    """Process every reading file in ``source`` matching ``files``; return the current heatwave report."""
    run_to_completion(
        start_heatwave_stream(read_readings_stream(spark, source, files), store, checkpoint, criteria)
    )
    return current_report(spark, store)


def streaming_warm_runs(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
    files: str = "*.parquet",
) -> DataFrame:
    """Process every reading file in ``source`` matching ``files``; return every current warm run."""
    run_to_completion(
        start_heatwave_stream(
            read_readings_stream(spark, source, files), store, checkpoint, criteria, heatwaves_only=False
        )
    )
    return current_report(spark, store)


def streaming_dedup(
    spark: SparkSession, source: str, out: str, checkpoint: str, files: str = "*.parquet"
) -> DataFrame:
    """Store each distinct reading once, however late its copies arrive.

    ``dropDuplicates`` over all seventeen fields keeps the keys seen so far in
    the state store (checkpointed with the query), and the file sink commits
    each batch exactly once.  Without a watermark the state holds every
    distinct reading, so it is kept in RocksDB on disk rather than on the heap.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    stream = read_readings_stream(spark, source, files).dropDuplicates()
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(out)
