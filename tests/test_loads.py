"""Loads that stop halfway, are repeated or come too late, and what they read. All rows are made up."""

import contextlib
import io
import re
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import oracle
from areacast.operators import panel
from areacast.operators.extract import backfill_window, newest_rows
from areacast.operators.loading import new_incidents
from areacast.plans.audit import AuditLog
from areacast.plans.jobs import apply_runs, daily_run_of, incremental_run, load_incidents_stage
from areacast.plans.lake import Lake
from areacast.schemas import BRONZE_SCHEMA, INCIDENT_SCHEMA
from areacast.sources.batches import land_batches
from areacast.streaming.incremental import run_daily_stream, sequenced, write_marker


def plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


def incidents(spark, rows):
    """Incidents from (id, day of 2024, area, arrest, updated_on)."""
    def row(id_, day, area, arrest, updated=None):
        known = {"id": id_, "date": datetime(2024, 1, 1) + timedelta(days=day), "community_area": area, "arrest": arrest,
                 "primary_type": "THEFT", "updated_on": updated}
        return tuple(known.get(f.name) for f in INCIDENT_SCHEMA)
    return spark.createDataFrame([row(*r) for r in rows], INCIDENT_SCHEMA)


def feed(spark, rows, batch):
    """Landed records from (id, date text), in order of delivery."""
    known = [{"id": i, "date": date, "primary_type": "THEFT", "community_area": "7", "batch": batch, "_seq": n}
             for n, (i, date) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in BRONZE_SCHEMA) for r in known], BRONZE_SCHEMA)


def panels(spark, lake):
    kept = panel.panel_from_tallies(lake.read_tallies(spark))
    return oracle.spark_rows(kept), oracle.spark_rows(panel.panel_from_incidents(lake.read_store(spark)))


def test_the_panel_is_kept_up_to_date(spark, tmp_path):
    lake = Lake(str(tmp_path))
    lake.init_store(incidents(spark, [("1", 0, 7, True), ("2", 0, 7, None), ("3", 40, 8, False)]))
    batch = incidents(spark, [("2", 5, 9, True), ("4", 0, 7, False), ("x", 41, 8, True)])
    for _ in range(2):  # a replay adds nothing
        lake.append_store(new_incidents(lake.known_ids(spark, batch), batch))
        kept, counted = panels(spark, lake)
        assert kept == counted and sum(r.incidents for r in lake.read_tallies(spark).collect()) == 5
    moved = incidents(spark, [("1", 41, 8, False, datetime(2024, 6, 1)), ("9", 3, 3, True, datetime(2024, 6, 1))])
    for _ in range(2):
        lake.upsert_latest(spark, moved)
        kept, counted = panels(spark, lake)
        assert kept == counted and lake.read_store(spark).count() == 6


@pytest.mark.parametrize("load", ["append", "upsert", "daily"])
def test_a_load_that_stops_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch, load):
    lake = Lake(str(tmp_path))
    old, new = incidents(spark, [("1", 0, 7, True)]), incidents(spark, [("1", 2, 7, True, datetime(2024, 6, 1)), ("2", 0, 7, True)])
    lake.init_store(old)
    lake.append_daily(panel.daily_counts(old))

    def run():
        if load == "append":
            lake.append_store(new_incidents(lake.known_ids(spark, new), new))
        elif load == "upsert":
            lake.upsert_latest(spark, new)
        else:
            lake.replace_daily_days(spark, panel.daily_counts(new), [datetime(2024, 1, d).date() for d in (1, 3)])

    def state():
        return [oracle.spark_rows(df) for df in (lake.read_store(spark), lake.read_daily(spark), lake.read_tallies(spark))]

    before = state()
    with monkeypatch.context() as stopped:
        stopped.setattr(Lake, "commit", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert state() == before
    run()
    after = state()
    assert after != before and lake.read_store(spark).count() == (1 if load == "daily" else 2)
    run()
    assert state() == after


def test_only_blocks_of_incoming_ids_are_read(spark, tmp_path):
    lake = Lake(str(tmp_path))
    lake.init_store(incidents(spark, [(str(i * 100_000), i, 7, True) for i in range(5)] + [("note", 0, 7, True)]))
    known = lake.known_ids(spark, incidents(spark, [("300001", 0, 7, True), ("300000", 0, 7, True)]))
    assert [r.id for r in known.collect()] == ["300000"]
    assert re.search(r"PartitionFilters: \[.*id_block#\d+L = 3\)", plan(known))
    assert [r.id for r in lake.known_ids(spark, incidents(spark, [("other", 0, 7, True)])).collect()] == ["note"]


def test_files_grow_with_the_rows_and_not_with_tasks_times_blocks(spark, tmp_path):
    lake = Lake(str(tmp_path))
    rows = incidents(spark, [(str(i * 20_000), i % 25, 7, True) for i in range(100)])
    lake.init_store(rows.repartition(16))
    assert len(list(tmp_path.glob("keys/id_block=*"))) == 20
    assert len(list(tmp_path.glob("keys/id_block=*/*.parquet"))) == 20
    lake.append_store(incidents(spark, [(str(i), 3, 7, True) for i in range(1, 100)]).distinct())
    assert len(list(tmp_path.glob("keys/id_block=0/*.parquet"))) == 2 and lake.read_store(spark).count() == 199


def test_runs_prepared_ahead_load_in_order_up_to_the_one_that_fails(spark, tmp_path):
    days = ["20240601", "20240602", "20240603", "20240604"]
    # Incident 5 is in every batch, each time with another date inside that day's window.
    landed = [feed(spark, [("5", f"2024-06-0{n} 05:00:00"), (day, f"2024-06-0{n} 04:00:00")], day) for n, day in enumerate(days, 1)]
    landed[2] = landed[2].withColumn("ward", F.lit("1.5"))  # not a whole number, so the third batch can't be cleaned
    rows, lake = reduce(DataFrame.unionByName, landed), Lake(str(tmp_path))
    with pytest.raises(Exception, match="ward"):
        apply_runs(spark, lake, [daily_run_of(rows, day) for day in days])
    assert {(r.id, r.date.day) for r in lake.read_store(spark).collect()} == {("5", 1), ("20240601", 1), ("20240602", 2)}
    done = AuditLog(spark, lake.audit).read().where("process = 'load_daily_crimes' AND status = 'success'")
    assert done.count() == 2


def test_an_empty_rerun_loads_nothing_old(spark, tmp_path):
    lake = Lake(str(tmp_path))
    landed = feed(spark, [("1", "2024-06-01 03:00:00"), ("2", "2024-06-01 04:00:00")], "20240601")
    assert incremental_run(spark, lake, landed, "20240601")["load_raw_crimes"] == (2, 2)
    counts = incremental_run(spark, lake, landed.limit(0), "20240601")
    assert counts == {"extract_incremental": (0, 0), "transform": (0, 0), "load_raw_crimes": (0, 0), "load_daily_crimes": (0, 0)}
    assert load_incidents_stage(spark, lake, "20240601") == (0, 0, "File not found, skipped")
    assert AuditLog(spark, lake.audit).read().where("process = 'load_raw_crimes'").count() == 2


def test_the_date_range_reaches_the_scan(spark, tmp_path):
    feed(spark, [("1", "2024-01-01T06:00:00.000"), ("2", "2024-01-02 05:59:59"), ("3", "03/02/2024"), ("4", None),
                 ("5", "2024-01-02T06:00:00")], "b").write.parquet(str(tmp_path / "feed"))
    window = backfill_window(spark.read.parquet(str(tmp_path / "feed")), "2024-01-12 06:00:00", days=10)
    assert [r.id for r in window.collect()] == ["5"]
    assert "GreaterThanOrEqual(date,2024-01-02)" in plan(window)


def test_newest_rows_equal_a_full_sort(spark):
    rows = [(i, str(i % 7), i % 3 and "a" or "b", datetime(2024, 1, 1 + i % 4, 0, i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "_seq long, id string, batch string, ts timestamp_ntz")
    for limit in (0, 1, 10, 37, 66, 67, 133, 134, 500):
        want = {seq for batch in "ab" for seq, *_ in sorted(
            (r for r in rows if r[2] == batch), key=lambda r: (-r[3].timestamp(), r[1], r[0]))[:limit]}
        assert {r._seq for r in newest_rows(df, "ts", limit).collect()} == want
    assert newest_rows(df, "ts", None).count() == 200
    assert newest_rows(df.where(F.lit(False)), "ts", 5).count() == 0


def test_batches_wait_for_their_turn():
    assert sequenced({"20240131", "20240202"}, set(), None) == (["20240131"], ["20240202"], [])
    assert sequenced({"20240202", "20240201"}, {"20240131"}, None) == (["20240201", "20240202"], [], [])
    assert sequenced({"20240202"}, set(), "20240201") == ([], ["20240202"], [])
    assert sequenced({"20240130"}, {"20240131"}, None) == ([], [], ["20240130"])
    assert sequenced(set(), set(), None) == ([], [], [])


def test_markers_in_any_order_give_the_store_of_an_ordered_run(spark, tmp_path):
    days = ["20240601", "20240602", "20240603"]
    # Incident 5 is in every batch, each time with another date inside that day's window.
    landed = {day: feed(spark, [("5", f"2024-06-0{n} 05:00:00"), (day, f"2024-06-0{n} 04:00:00")], day)
              for n, day in enumerate(days, 1)}
    stores = {}
    for name, order in (("ordered", days), ("reversed", days[::-1])):
        lake = Lake(str(tmp_path / name))
        for day in order:
            land_batches(landed[day], lake.path("landing"))
            write_marker(spark, lake.path("manifest"), day)
            run_daily_stream(spark, lake, lake.path("landing"), lake.path("manifest"), lake.checkpoint("daily"), first=days[0])
        stores[name] = [oracle.spark_rows(df) for df in (lake.read_store(spark), lake.read_daily(spark))]
    assert stores["ordered"] == stores["reversed"] and sum(stores["ordered"][0].values()) == 4
    write_marker(spark, lake.path("manifest"), "20240531")  # too late
    run_daily_stream(spark, lake, lake.path("landing"), lake.path("manifest"), lake.checkpoint("daily"), first=days[0])
    assert AuditLog(spark, lake.audit).read().where("process = 'sequence' AND status = 'failed'").count() == 1


def test_runs_that_come_together_are_loaded_in_one_go(spark, tmp_path):
    # Incident 5 is in both batches, and the store keeps the row of the first.
    days, lake = ["20240601", "20240602"], Lake(str(tmp_path))
    rows = reduce(DataFrame.unionByName, [feed(spark, [("5", f"2024-06-0{n} 05:00:00"), (day, f"2024-06-0{n} 04:00:00")], day)
                                          for n, day in enumerate(days, 1)])
    counts = apply_runs(spark, lake, [daily_run_of(rows, day) for day in days])
    assert [(run["load_raw_crimes"], run["load_daily_crimes"]) for run in counts] == [((2, 2), (2, 1))] * 2
    assert {(r.id, r.date.day) for r in lake.read_store(spark).collect()} == {("5", 1), ("20240601", 1), ("20240602", 2)}
    assert {(r.date.day, r.crime_count) for r in lake.read_daily(spark).collect()} == {(1, 2), (2, 2)}
    assert len(lake._commits(spark)) == 2  # one of the store and one of the daily table
