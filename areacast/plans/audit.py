"""The run audit: one row per stage attempt, appended to a table.

Each stage of a load job is timed and recorded as ``success`` or ``failed``
with the row counts it reports. Writing the audit row must never fail the
stage itself, so a failed audit write is logged and swallowed.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from areacast.schemas import AUDIT_SCHEMA

log = logging.getLogger(__name__)

StageHook = Callable[[str], None]


class AuditLog:
    """Appends audit rows to the Parquet table at ``path``.

    With ``buffered=True`` rows are collected and appended together by
    :meth:`flush` (one small write per run instead of one per stage); callers
    flush in a ``finally`` block so a failed stage's row is still written.
    """

    def __init__(self, spark: SparkSession, path: str, buffered: bool = False):
        self.spark = spark
        self.path = path
        self.buffered = buffered
        self._pending: list[tuple] = []

    def record(self, process: str, status: str, rows_fetched: int = 0, rows_loaded: int = 0,
               error_message: str | None = None, duration_sec: float = 0.0,
               run_date: datetime | None = None) -> None:
        row = (run_date or datetime.now(), process, status, int(rows_fetched),
               int(rows_loaded), error_message, float(duration_sec))
        self._pending.append(row)
        if not self.buffered:
            self.flush()

    def flush(self) -> None:
        rows, self._pending = self._pending, []
        if not rows:
            return
        try:
            self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode(
                "append").parquet(self.path)
        except Exception as err:  # the stage's outcome must not depend on the audit
            log.error("could not write %d audit rows: %s", len(rows), err)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path).orderBy("run_date")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], AUDIT_SCHEMA)


def run_stage(audit: AuditLog, process: str, work: Callable[[], tuple[int, int, str | None]],
              after_stage: StageHook | None = None) -> tuple[int, int]:
    """Run one stage, append its audit row and return ``(fetched, loaded)``.

    ``work`` returns ``(rows_fetched, rows_loaded, note)``; ``note`` is stored
    as the message of a successful but skipped stage. ``after_stage`` is
    called with the stage name once its work is done and before it is
    recorded, so callers can observe (or interrupt) a run between stages.
    A failure records a ``failed`` row and re-raises.
    """
    started = datetime.now()
    clock = time.monotonic()
    try:
        fetched, loaded, note = work()
        if after_stage is not None:
            after_stage(process)
    except Exception as err:
        audit.record(process, "failed", 0, 0, f"{type(err).__name__}: {err}",
                     time.monotonic() - clock, started)
        raise
    audit.record(process, "success", fetched, loaded, note, time.monotonic() - clock, started)
    return fetched, loaded


def audit_summary(audit_rows: DataFrame) -> DataFrame:
    """The audit rows without their time columns, oldest first."""
    return audit_rows.orderBy("run_date").select(
        "process", "status", "rows_fetched", "rows_loaded", "error_message")


__all__ = ["AuditLog", "run_stage", "audit_summary", "StageHook"]
