"""Landing raw JSON responses as they arrive, as a Structured Streaming query.

Each micro-batch decodes its responses and appends them to a table of responses
(partitioned by run), so a body is parsed once. When the stream has read what
arrived, every run with new responses is landed as its bronze batch from all
responses stored for it: the earliest copy of each page, pages in page order,
delivery positions counted across pages. A late page shifts the positions of
all records after it, so a run is landed whole, but once for all micro-batches:
the work grows with the responses and not with the number of files they came in.

The result doesn't depend on how responses are grouped into micro-batches. A
micro-batch replayed after a failure appends identical rows, which count once,
and a run is landed again until the ``landed`` table holds its number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from areacast.plans.lake import Lake, read_if_written
from areacast.schemas import FEED_SCHEMA
from areacast.sources.batches import land_batches
from areacast.sources.json_feed import decoded, land_decoded

RESPONSE_SCHEMA = ("response_id bigint, batch string, page int, fetched_at timestamp_ntz, "
                   "status int, body string")
DECODED_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
    T.StructField("records", T.ArrayType(FEED_SCHEMA)), T.StructField("batch", T.StringType())])
LANDED_SCHEMA = "batch string, responses bigint"


def responses_root(lake: Lake) -> str:
    return lake.path("responses")


def start_json_ingest(spark: SparkSession, lake: Lake, arrivals_dir: str, checkpoint: str,
                      files_per_trigger: int = 1) -> StreamingQuery:
    """Start decoding and storing the response files that arrive in ``arrivals_dir``."""
    arrivals = (spark.readStream.schema(RESPONSE_SCHEMA)
                .option("maxFilesPerTrigger", files_per_trigger).parquet(arrivals_dir))

    def store(micro_batch: DataFrame, epoch_id: int) -> None:
        decoded(micro_batch).write.mode("append").partitionBy("batch").parquet(responses_root(lake))

    return (arrivals.writeStream.foreachBatch(store)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def land_new_responses(spark: SparkSession, lake: Lake) -> list[str]:
    """Land every run that has responses stored since it was last landed; returns their names."""
    stored = read_if_written(spark, DECODED_SCHEMA, responses_root(lake))
    landed = read_if_written(spark, LANDED_SCHEMA, lake.path("landed"), "json").groupBy("batch").agg(F.max("responses").alias("landed"))
    rows = stored.groupBy("batch").agg(F.count(F.lit(1)).alias("responses"))
    # One row per run with news: a handful.
    news = rows.join(landed, "batch", "left").where("landed IS NULL OR landed < responses").select("batch", "responses").collect()
    runs = [row["batch"] for row in news]
    if runs:
        land_batches(land_decoded(stored.where(F.col("batch").isin(runs))), lake.bronze)
        spark.createDataFrame(news, LANDED_SCHEMA).coalesce(1).write.mode("append").json(lake.path("landed"))
    return runs


def run_json_ingest(spark: SparkSession, lake: Lake, arrivals_dir: str, checkpoint: str,
                    files_per_trigger: int = 1) -> None:
    """Read every response file present, then land the runs that they belong to."""
    start_json_ingest(spark, lake, arrivals_dir, checkpoint, files_per_trigger).awaitTermination()
    land_new_responses(spark, lake)
