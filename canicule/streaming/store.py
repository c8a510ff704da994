"""A heatwave store kept current batch by batch.

Each applied batch (a streaming micro-batch or a delivery) writes three small Parquet
tables, in folders named by its id:

* ``daily/<id>``   – the batch's partial daily maxima per station-day;
* ``touched/<id>`` – the stations the batch touched;
* ``report/<id>``  – the runs (or heatwaves) of those stations, recomputed from their
  whole stored daily series.

Because a maximum of maxima is the maximum, the current daily series is the per-key
maximum over the parts, whatever the batching and in any arrival order.  The current
report holds, for every station, the rows of the latest batch that touched it, so runs
that later readings extend, merge, split or cancel appear only in their final form.

After every ``snapshot_every`` batches their parts and the snapshot before are put together
into a new snapshot, in folders of the same kind.  A small state table names the parts in
force, so a batch or a reader opens at most ``snapshot_every`` folders of each kind by name
and lists none, however long the stream runs.  Older folders stay on storage untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.operators.daily import daily_max
from canicule.operators.heatwaves import qualify, run_summaries_from_daily
from canicule.schema import DEFAULT_CRITERIA, STATION_REPORT_COLUMNS, HeatwaveCriteria
from canicule.sources.storage import latest_turn, write_turn

SCHEMAS = {
    "daily": "location string, date date, max_temperature double",
    "touched": "location string, batch bigint",
    "report": (
        "location string, from_date date, to_date date, duration_in_days bigint, "
        "number_of_tropical_days bigint, max_temperature double, batch bigint"
    ),
}

# The last batch, the parts in force with it, and those in force before it.
STATE_SCHEMA = "batch bigint, parts array<string>, earlier array<string>"


def parts_in_force(spark: SparkSession, store: str) -> list[str]:
    """Names of the folders that make up each table of the store."""
    state = latest_turn(spark, f"{store}/state", STATE_SCHEMA)[1].first()
    return state.parts if state else []


def _table(spark: SparkSession, store: str, name: str, parts: Iterable[str]) -> DataFrame:
    paths = [f"{store}/{name}/{part}" for part in parts]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def _daily(spark: SparkSession, store: str, parts: Iterable[str]) -> DataFrame:
    found = _table(spark, store, "daily", parts)
    return found.groupBy("location", "date").agg(F.max("max_temperature").alias("max_temperature"))


def _touched(spark: SparkSession, store: str, parts: Iterable[str]) -> DataFrame:
    """Every station with the latest batch that touched it."""
    return _table(spark, store, "touched", parts).groupBy("location").agg(F.max("batch").alias("batch"))


def _report(spark: SparkSession, store: str, parts: Iterable[str]) -> DataFrame:
    latest = _touched(spark, store, parts).select(F.col("location").alias("_loc"), F.col("batch").alias("_batch"))
    same = F.col("location").eqNullSafe(F.col("_loc")) & (F.col("batch") == F.col("_batch"))
    return _table(spark, store, "report", parts).join(latest, same, "left_semi")


def current_daily(spark: SparkSession, store: str) -> DataFrame:
    """The daily-maximum series over every batch applied so far."""
    return _daily(spark, store, parts_in_force(spark, store))


def current_report(spark: SparkSession, store: str) -> DataFrame:
    """Per station, the report rows written by the latest batch that touched it."""
    return _report(spark, store, parts_in_force(spark, store)).select(*STATION_REPORT_COLUMNS)


def apply_batch(
    readings: DataFrame,
    batch_id: int,
    store: str,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
    *,
    heatwaves_only: bool = True,
    snapshot_every: int = 50,
) -> None:
    """Fold one batch of readings into the store at ``store``.

    Batch ids rise.  The last batch may come again after a failure and replaces itself; one
    before it was applied in full and is passed over.  With ``heatwaves_only`` the report
    keeps qualifying runs; otherwise every warm run.
    """
    spark = readings.sparkSession
    turn, found = latest_turn(spark, f"{store}/state", STATE_SCHEMA)
    state = found.first()
    if state and batch_id < state.batch:
        return
    earlier = [] if not state else state.earlier if batch_id == state.batch else state.parts
    part = str(batch_id)

    def write(table: DataFrame, name: str, part: str) -> None:
        table.write.mode("overwrite").parquet(f"{store}/{name}/{part}")

    write(daily_max(readings), "daily", part)
    stations = _table(spark, store, "daily", [part]).select("location").distinct()
    write(stations.withColumn("batch", F.lit(batch_id).cast("bigint")), "touched", part)
    stations = _table(spark, store, "touched", [part]).select(F.col("location").alias("_loc"))
    daily = _daily(spark, store, [*earlier, part])
    mine = daily.join(stations, daily["location"].eqNullSafe(F.col("_loc")), "left_semi")
    runs = run_summaries_from_daily(mine, criteria)
    if heatwaves_only:
        runs = qualify(runs, criteria)
    write(runs.withColumn("batch", F.lit(batch_id).cast("bigint")), "report", part)
    parts = [*earlier, part]
    if len(parts) > snapshot_every:
        snapshot = f"upto-{batch_id}"
        for name, table in (("daily", _daily), ("touched", _touched), ("report", _report)):
            write(table(spark, store, parts), name, snapshot)
        parts = [snapshot]
    write_turn(spark.createDataFrame([(batch_id, parts, earlier)], STATE_SCHEMA), f"{store}/state", turn + 1)


def apply_deliveries(
    deliveries: list[DataFrame],
    store: str,
    criteria: HeatwaveCriteria = DEFAULT_CRITERIA,
    first_batch_id: int = 0,
    snapshot_every: int = 50,
) -> DataFrame:
    """Apply deliveries in order as batches ``first_batch_id``, ``+1``, …; return the report.

    After each delivery the stored report equals the heatwaves of everything
    delivered so far; stations without new rows keep their earlier rows.
    """
    if not deliveries:
        raise ValueError("no deliveries to apply")
    spark = deliveries[0].sparkSession
    for offset, readings in enumerate(deliveries):
        apply_batch(
            readings, first_batch_id + offset, store, criteria, snapshot_every=snapshot_every
        )
    return current_report(spark, store)
