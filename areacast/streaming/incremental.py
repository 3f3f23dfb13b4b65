"""Daily runs as a Structured Streaming query over landed batches.

The feed lands each daily batch in its own folder of a landing layer and then
drops a small marker file (``{"batch": "yyyyMMdd"}``) into a manifest folder.
The stream reads the manifest folder, not the data: a marker only appears
once its batch is completely written, so a micro-batch never sees half a
batch, and the micro-batch boundaries can never split a batch.

Batches are applied in name order, whatever order their markers arrive in,
because the first load to hold an incident decides its stored row. A batch
whose day doesn't follow the last one applied is held until the days between
are announced; a day on which nothing landed needs a marker as well. A marker
for a day already passed is refused and noted in the audit. What was applied
or held is kept in the lake's ``sequence`` table, one small write per
micro-batch, so a restarted stream goes on where it stopped.

Each batch takes the same four-stage run as a scheduled daily run (extract
window, clean, load incidents, load daily counts), reading its rows from the
landing layer with partition pruning. Loads are insert-if-absent or day
replacements, so replaying a micro-batch after a failure changes nothing that
was already applied.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from areacast.plans.audit import AuditLog, StageHook
from areacast.plans.jobs import apply_runs, daily_run_of
from areacast.plans.lake import Lake, read_if_written
from areacast.schemas import BRONZE_SCHEMA
from areacast.sources.batches import read_layer

MARKER_SCHEMA = "batch string"
SEQUENCE_SCHEMA = "batch string, state string"


def write_marker(spark: SparkSession, manifest_dir: str, batch: str) -> None:
    """Announce that ``batch`` is completely landed."""
    spark.createDataFrame([(batch,)], MARKER_SCHEMA).coalesce(1).write.mode(
        "append").json(manifest_dir)


def next_day(batch: str) -> str:
    return (datetime.strptime(batch, "%Y%m%d") + timedelta(days=1)).strftime("%Y%m%d")


def sequenced(announced: set[str], applied: set[str], first: str | None) -> tuple[list[str], list[str], list[str]]:
    """Of the announced batches not applied yet: those whose turn it is, in order, those that must wait and those
    that come too late. The sequence starts at ``first``, or at the oldest batch announced by then."""
    waiting = sorted(announced - applied)
    turn = next_day(max(applied)) if applied else first or (waiting[0] if waiting else "")
    late = [batch for batch in waiting if batch < turn]
    due = []
    while turn in waiting:
        due.append(turn)
        turn = next_day(turn)
    return due, [batch for batch in waiting if batch > turn], late


def apply_announced_batches(spark: SparkSession, lake: Lake, landing_root: str, announced: list[str],
                            first: str | None = None, daily_mode: str = "insert",
                            after_stage: StageHook | None = None) -> None:
    """Run the daily batches whose turn it is and remember the others.

    Names that aren't a date (``yyyyMMdd``) are ignored.
    """
    sequence = lake.path("sequence")
    known = read_if_written(spark, SEQUENCE_SCHEMA, sequence, "json").collect()  # one or two small rows a batch
    applied = {row["batch"] for row in known if row["state"] == "applied"}
    refused = {row["batch"] for row in known if row["state"] == "refused"}
    names = {batch for batch in announced if re.fullmatch(r"\d{8}", batch)} | {row["batch"] for row in known}
    due, held, late = sequenced(names - refused, applied, first)
    landing = read_layer(spark, landing_root, BRONZE_SCHEMA)
    apply_runs(spark, lake, [daily_run_of(landing, batch) for batch in due], daily_mode, after_stage)
    for batch in late:
        AuditLog(spark, lake.audit).record("sequence", "failed", error_message=f"batch {batch} came after later ones were applied")
    states = [(b, s) for s, batches in (("applied", due), ("held", held), ("refused", late)) for b in batches]
    news = sorted(set(states) - {(row["batch"], row["state"]) for row in known})
    if news:
        spark.createDataFrame(news, SEQUENCE_SCHEMA).coalesce(1).write.mode("append").json(sequence)


def start_daily_stream(spark: SparkSession, lake: Lake, landing_root: str, manifest_dir: str,
                       checkpoint: str, daily_mode: str = "insert",
                       markers_per_trigger: int = 1, first: str | None = None,
                       after_stage: StageHook | None = None) -> StreamingQuery:
    """Start the stream of daily runs; it stops once every marker present is
    read (``availableNow``). ``first`` names the batch that the sequence starts
    with; without it, the oldest in the first micro-batch does."""
    markers = (spark.readStream.schema(MARKER_SCHEMA)
               .option("maxFilesPerTrigger", markers_per_trigger).json(manifest_dir))

    def apply(micro_batch: DataFrame, epoch_id: int) -> None:
        # Markers are one row per landed batch: a handful per micro-batch.
        names = [r["batch"] for r in micro_batch.where("batch IS NOT NULL").select("batch").distinct().collect()]
        apply_announced_batches(spark, lake, landing_root, names, first, daily_mode, after_stage)

    return (markers.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_daily_stream(spark: SparkSession, lake: Lake, landing_root: str, manifest_dir: str,
                     checkpoint: str, daily_mode: str = "insert", markers_per_trigger: int = 1,
                     first: str | None = None, after_stage: StageHook | None = None) -> None:
    """Run the stream until every marker is read."""
    start_daily_stream(spark, lake, landing_root, manifest_dir, checkpoint, daily_mode,
                       markers_per_trigger, first, after_stage).awaitTermination()
