"""Known answers for malformed text, moved records, JSON bodies and large extracts. All rows are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from areacast.functions.parsing import integer_from_number, parse_double, parse_timestamp
from areacast.operators.extract import incremental_window
from areacast.plans import json_runs
from areacast.plans.lake import Lake
from areacast.schemas import BRONZE_SCHEMA, INCIDENT_SCHEMA
from areacast.sources.json_feed import scan_responses


def values(spark, texts, parse):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    return [row[0] for row in df.orderBy("i").select(parse(F.col("text"))).collect()]


def test_timestamps_end_where_their_text_ends(spark):
    assert values(spark, ["2024-03-02T11:00:00\n", "2024-03-02T11:00:00", "2024-02-30 01:00:00"], parse_timestamp) == [
        None, datetime(2024, 3, 2, 11), None]


def test_numbers_ignore_white_space_around_them(spark):
    def whole(text):
        return integer_from_number(text, parse_double(text))
    assert values(spark, ["\t25", "25.0\n", "007", "1e20", "1e999", "n/a", " "], whole) == [25, 25, 7, None, None, None, None]
    with pytest.raises(Exception, match="non-integral"):
        values(spark, ["1.5"], whole)


def test_bodies_are_one_array_or_nothing(spark):
    bodies = ['\n\t[{"id":"1"},{"id":"2","x":3}]', '[{"id":"3"}] junk', '[{"id":"4"', "[]", "", None, '{"id":"5"}',
              '[{"id":"7"}],"records":[{"id":"8"}]', '[{"id":"9"}],[{"id":"9"}]', '[{"id":"9"}]]', '[{"id":"9"}]}', '[{"id":09}]']
    df = spark.createDataFrame([("b", i, body) for i, body in enumerate(bodies)], "batch string, response_id long, body string")
    assert sorted((r.response_id, r.position, r.id) for r in scan_responses(df).collect()) == [(0, 0, "1"), (0, 1, "2")]


def test_numbers_keep_their_text(spark):
    body = r'[{"id":1.50,"beat":"0421","ward":12345678901234567890,"year":-1E5,"block":"a\": 1, 2.0 ]","arrest":true}]'
    row = scan_responses(spark.createDataFrame([("b", 1, body)], "batch string, response_id long, body string")).first()
    assert (row.id, row.beat, row.ward, row.year, row.block, row.arrest) == (
        "1.50", "0421", "12345678901234567890", "-1E5", 'a": 1, 2.0 ]', True)


def test_a_run_that_fails_its_check_leaves_the_store(spark, tmp_path):
    stored = [tuple("s" if f.dataType.typeName() == "string" else datetime(2024, 3, 1) if f.name == "date" else None
                    for f in INCIDENT_SCHEMA)]
    spark.createDataFrame(stored, INCIDENT_SCHEMA).write.parquet(str(tmp_path / "raw_crimes.parquet"))
    spark.createDataFrame([(1, "20240630", 0, datetime(2024, 6, 30), 200, '[{"id":"1"}]')],
                          "response_id long, batch string, page int, fetched_at timestamp_ntz, status int, body string"
                          ).write.parquet(str(tmp_path / "feed_responses.parquet"))
    assert [r.id for r in json_runs.json_run_job(spark, str(tmp_path)).collect()] == ["s"]


def test_an_incident_that_leaves_a_month_empty_is_stored_once(spark):
    def incident(id_, day, updated):
        return tuple({"id": id_, "date": day, "updated_on": updated}.get(f.name) for f in INCIDENT_SCHEMA)
    lake = Lake.fresh(spark, "moved-incident")
    lake.init_store(spark.createDataFrame(
        [incident("a", datetime(2024, 1, 5), datetime(2024, 1, 6)), incident("b", datetime(2024, 2, 5), None)], INCIDENT_SCHEMA))
    moved = spark.createDataFrame([incident("a", datetime(2024, 2, 7), datetime(2024, 3, 1))], INCIDENT_SCHEMA)
    for _ in range(2):
        lake.upsert_latest(spark, moved)
        assert sorted((r.id, r.date.month) for r in lake.read_store(spark).collect()) == [("a", 2), ("b", 2)]


def test_a_window_is_taken_whole(spark):
    feed = spark.range(12_000).select(*[
        F.col("id").cast("string").alias("id") if f.name == "id" else F.lit("2024-06-01 03:00:00").alias("date")
        if f.name == "date" else F.col("id").alias("_seq") if f.name == "_seq" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in BRONZE_SCHEMA])
    assert incremental_window(feed, "2024-06-01 06:00:00").count() == 12_000
    assert incremental_window(feed, "2024-06-01 06:00:00", limit=10).count() == 10
