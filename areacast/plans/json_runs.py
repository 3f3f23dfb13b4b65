"""Queries over the raw JSON responses: scan, landing, schema check, a whole run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areacast.operators.cleaning import BatchValidationError
from areacast.plans.audit import AuditLog
from areacast.plans.jobs import incremental_run
from areacast.plans.lake import Lake
from areacast.plans.loads import INCREMENTAL_LIMIT, new_lake
from areacast.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, FEED_COLUMNS, REQUIRED_COLUMNS
from areacast.sources import json_feed
from areacast.sources.batches import land_batches, read_layer
from areacast.sources.tables import read_table


log = logging.getLogger(__name__)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def json_feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record of every response."""
    return json_feed.scan_responses(_responses(spark, tables_dir))


def json_batch_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's pages landed as a bronze batch with delivery positions."""
    lake = Lake.fresh(spark, "json-bronze")
    responses = _responses(spark, tables_dir)
    land_json_runs(lake, responses, lake.bronze)
    return read_layer(spark, lake.bronze, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def land_json_runs(lake: Lake, responses: DataFrame, layer_root: str) -> None:
    """Write every run's pages as a batch of ``layer_root`` and write the
    per-run count of unparseable pages to the lake's reports."""
    land_batches(json_feed.land_responses(responses), layer_root)
    json_feed.unparsed_pages(responses).coalesce(1).write.mode("append").parquet(
        lake.path("reports/unparsed_pages"))


def batch_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: records, keys present, required keys missing, pass or fail."""
    return json_feed.schema_check(_responses(spark, tables_dir))


def json_run_job(spark: SparkSession, tables_dir: str, batch: str = "20240630") -> DataFrame:
    """A daily run fed from raw JSON: land, check, window, clean and load."""
    lake = new_lake(spark, tables_dir, "json-run")
    responses = _responses(spark, tables_dir).where(F.col("batch") == batch)
    try:
        run_json_batch(spark, lake, responses, batch, INCREMENTAL_LIMIT)
    except BatchValidationError as err:
        log.error("%s; the store stays as it was", err)
    return lake.read_store(spark)


def run_json_batch(spark: SparkSession, lake: Lake, responses: DataFrame, batch: str,
                   limit: int | None = None) -> dict:
    """Land one run's responses, check its columns, then run it as a daily run
    (window, clean, load) from the landed pages.

    A run that fails the check loads nothing and records a failed transform.
    """
    landing = lake.path("landing")
    land_json_runs(lake, responses, landing)
    check = json_feed.schema_check(responses).where(F.col("batch") == batch).first()
    if check is None or not check["passes"]:
        missing = [] if check is None else list(check["missing_required"])
        AuditLog(spark, lake.audit).record(
            "transform", "failed", error_message=f"batch {batch} fails the column check; "
            f"missing: {', '.join(missing) or 'no records'}")
        raise BatchValidationError(f"batch {batch} fails the column check")
    return incremental_run(spark, lake, read_layer(spark, landing, BRONZE_SCHEMA), batch, limit=limit)


# -- expected results as SQL (DuckDB, tables registered as views by name) ----

_RECORD_STRUCTURE = ('[{' + ", ".join(
    f'"{c}": "BOOLEAN"' if c in ("arrest", "domestic") else
    '"location": {"latitude": "VARCHAR", "longitude": "VARCHAR", "human_address": "VARCHAR"}'
    if c == "location" else f'"{c}": "VARCHAR"'
    for c in FEED_COLUMNS) + '}]')

_FIELDS = ", ".join(f"r.{c} AS {c}" for c in FEED_COLUMNS)

_PARSED = f"""SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
  THEN from_json(body, '{_RECORD_STRUCTURE}') END AS recs FROM feed_responses"""

JSON_FEED_SCAN_SQL = f"""SELECT batch, response_id, CAST(position AS INTEGER) AS position, {_FIELDS}
FROM (SELECT batch, response_id, unnest(range(len(recs))) AS position, unnest(recs) AS r
      FROM ({_PARSED}) WHERE recs IS NOT NULL)
WHERE r IS NOT NULL"""

_FIRST_PAGES = f"""SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY batch, page ORDER BY fetched_at, response_id) AS k
  FROM ({_PARSED})) WHERE k = 1"""

JSON_BATCH_TO_BRONZE_SQL = f"""WITH p AS (
  SELECT *, coalesce(sum(coalesce(len(recs), 0)) OVER (PARTITION BY batch ORDER BY page
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS page_offset
  FROM ({_FIRST_PAGES}))
SELECT {", ".join(f"r.{c} AS {c}" for c in FEED_COLUMNS)}, batch,
  CAST(page_offset + position AS BIGINT) AS _seq
FROM (SELECT batch, page_offset, unnest(range(len(recs))) AS position, unnest(recs) AS r
      FROM p WHERE recs IS NOT NULL)
WHERE r IS NOT NULL"""

BATCH_SCHEMA_CHECK_SQL = f"""WITH p AS ({_FIRST_PAGES}),
rec AS (SELECT batch, unnest(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
          THEN CAST(json_extract(body, '$[*]') AS JSON[]) END) AS e FROM p),
per AS (SELECT batch, COUNT(*) AS n_records,
          list_sort(list_distinct(flatten(list(json_keys(e))))) AS present FROM rec GROUP BY batch),
b AS (SELECT DISTINCT batch FROM p),
r AS (SELECT b.batch, coalesce(per.n_records, 0) AS n_records,
        coalesce(per.present, []::VARCHAR[]) AS present FROM b LEFT JOIN per USING (batch))
SELECT batch, n_records, present,
  list_sort(list_filter({sorted(REQUIRED_COLUMNS)}, lambda x: NOT list_contains(present, x)))
    AS missing_required,
  len(list_filter({sorted(REQUIRED_COLUMNS)}, lambda x: NOT list_contains(present, x))) = 0
    AND n_records > 0 AS passes
FROM r"""
