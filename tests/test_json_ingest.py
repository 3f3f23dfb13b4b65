"""Responses that arrive in several files. All records are made up."""

from datetime import datetime

from areacast.plans.lake import Lake
from areacast.schemas import BRONZE_SCHEMA
from areacast.sources.batches import read_layer
from areacast.streaming import json_ingest


def test_a_run_is_landed_once_for_all_its_files(spark, tmp_path, monkeypatch):
    lake, arrivals, landed = Lake(str(tmp_path / "lake")), str(tmp_path / "arrivals"), []
    land = json_ingest.land_batches
    monkeypatch.setattr(json_ingest, "land_batches", lambda *args: (landed.append(1), land(*args)))

    def arrive(*responses):
        for number, page, minute, body in responses:
            row = (number, "20240601", page, datetime(2024, 6, 1, 6, minute), 200, body)
            spark.createDataFrame([row], json_ingest.RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        json_ingest.run_json_ingest(spark, lake, arrivals, lake.checkpoint("responses"))
        rows = read_layer(spark, lake.bronze, BRONZE_SCHEMA).collect()
        return sorted((row["_seq"], row["id"]) for row in rows)

    # Page 1 comes before page 0, and page 0 twice.
    first = arrive((1, 1, 1, '[{"id": "c"}]'), (2, 0, 2, '[{"id": "a"}, {"id": "b"}]'), (3, 0, 3, '[{"id": "x"}]'))
    assert first == [(0, "a"), (1, "b"), (2, "c")] and len(landed) == 1
    assert arrive() == first and len(landed) == 1
    assert arrive((4, 2, 4, "[")) == first and len(landed) == 2
