"""Raw JSON feed responses: one response per fetched page.

A response body is a JSON array of record objects. Records are decoded with
``from_json`` against the feed schema, so absent keys become NULL and unknown
keys are ignored; a body that is not a JSON array (truncated pages, for
instance) decodes to NULL and contributes no rows instead of failing the job.
Values keep the text they were delivered in, numbers included.

A run's pages are landed in page order: a page fetched twice keeps its
earliest copy, and each record's delivery position (``_seq``) is the number of
records on earlier pages plus its index in its own array. The per-page record
counts are aggregated first, so the running offsets are computed over one row
per page, not per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areacast.schemas import BRONZE_COLUMNS, FEED_COLUMNS, FEED_SCHEMA, REQUIRED_COLUMNS


# A JSON string, or a number that isn't a key.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"
_MARK = "\x01"  # no JSON text holds this character as it is


def _numbers_as_text(body: F.Column) -> F.Column:
    """The body with its numbers in quotes, so that ``1.50`` isn't read as 1.5.

    Strings are matched first and stay; their empty second group leaves two
    marks in a row, which go again. The marks around numbers become quotes.
    """
    marked = F.regexp_replace(body, f"({_STRING})|({_NUMBER})", f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(2 * _MARK), F.lit("")), F.lit(_MARK), F.lit('"'))


def _records(body: F.Column, record: T.DataType = FEED_SCHEMA) -> F.Column:
    """The decoded records of a body, or NULL when it is not one JSON array.

    The parser ignores what follows a complete value. So the body is read both
    as the only element of an array and as a field of an object: text that
    would end one of them early, or add to it, is invalid in the other.
    """
    alone = F.from_json(F.concat(F.lit("["), _numbers_as_text(body), F.lit("]")), T.ArrayType(T.ArrayType(record)))
    valid = F.json_object_keys(F.concat(F.lit('{"records":'), body, F.lit("}"))).isNotNull()
    return F.when(valid & (F.size(alone) == 1), F.get(alone, F.lit(0)))


def scan_responses(responses: DataFrame) -> DataFrame:
    """One row per delivered record: batch, response_id, 0-based position in
    the array, and the 22 feed keys (text, booleans for the flags, the
    location struct)."""
    exploded = responses.select(
        "batch", "response_id", F.posexplode(_records(F.col("body"))).alias("position", "r"))
    return exploded.where(F.col("r").isNotNull()).select(
        "batch", "response_id", F.col("position").cast("int").alias("position"),
        *[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS])


def first_copies(responses: DataFrame) -> DataFrame:
    """One response per (batch, page): the earliest fetched, then the smallest id."""
    packed = F.struct("fetched_at", "response_id", "body", "status")
    return (responses.groupBy("batch", "page").agg(F.min(packed).alias("_r"))
            .select("batch", "page", "_r.*"))


def page_offsets(pages: DataFrame) -> DataFrame:
    """Per (batch, page): how many records it holds, whether its body parsed,
    and the number of records on the batch's earlier pages."""
    sized = pages.select("batch", "page", "response_id",
                         F.coalesce(F.size(_records(F.col("body"))), F.lit(-1)).alias("_n"))
    sized = sized.select("batch", "page", "response_id",
                         F.greatest("_n", F.lit(0)).alias("n_records"),
                         (F.col("_n") < 0).alias("unparsed"))
    earlier = Window.partitionBy("batch").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1)
    return sized.withColumn("offset", F.coalesce(F.sum("n_records").over(earlier), F.lit(0)))


def decoded(responses: DataFrame) -> DataFrame:
    """The responses with their ``records`` in place of the body; NULL if it is not a JSON array."""
    return responses.withColumn("records", _records(F.col("body"))).drop("body")


def land_decoded(responses: DataFrame) -> DataFrame:
    """Bronze rows of every run in :func:`decoded` responses, as :func:`land_responses` gives them."""
    pages = responses.groupBy("batch", "page").agg(F.min(F.struct("fetched_at", "response_id")).alias("_r")).select(
        "batch", "page", "_r.*")
    sized = responses.select("batch", "page", "response_id", F.greatest(F.size("records"), F.lit(0)).alias("n_records"))
    keys = ["batch", "page", "response_id"]
    earlier = Window.partitionBy("batch").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    # A response stored twice counts once.
    offsets = sized.distinct().join(pages, keys, "left_semi").withColumn(
        "offset", F.coalesce(F.sum("n_records").over(earlier), F.lit(0))).select(*keys, "offset")
    records = responses.dropDuplicates(keys).join(offsets, keys).select(
        "batch", "offset", F.posexplode("records").alias("position", "r")).where(F.col("r").isNotNull())
    return records.select(*[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS], "batch",
                          (F.col("offset") + F.col("position")).cast("long").alias("_seq")).select(*BRONZE_COLUMNS)


def land_responses(responses: DataFrame) -> DataFrame:
    """Bronze rows of every run in the responses: the feed's columns, the
    run's ``batch`` and each record's delivery position ``_seq``."""
    pages = first_copies(responses)
    offsets = page_offsets(pages).select("response_id", "offset")
    records = scan_responses(pages).join(offsets, "response_id")
    return records.withColumn(
        "_seq", (F.col("offset") + F.col("position")).cast("long")).select(*BRONZE_COLUMNS)


def unparsed_pages(responses: DataFrame) -> DataFrame:
    """Per run: pages (first copies) whose body is not a JSON array."""
    sized = page_offsets(first_copies(responses))
    return sized.groupBy("batch").agg(F.count_if("unparsed").alias("unparsed_pages"),
                                      F.count(F.lit(1)).alias("pages"))


def schema_check(responses: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per run: records, the keys present in any record (unknown keys
    included), the required keys missing, and whether the run passes."""
    pages = first_copies(responses)
    raw = pages.select("batch", F.explode(_records(F.col("body"), T.StringType())).alias("rec"))
    counts = raw.groupBy("batch").agg(F.count(F.lit(1)).alias("n_records"))
    # Distinct (batch, key) pairs first, so each run's list holds each key once.
    keys = (raw.select("batch", F.explode(F.json_object_keys("rec")).alias("key"))
            .distinct().groupBy("batch").agg(F.array_sort(F.collect_list("key")).alias("present")))
    per_batch = counts.join(keys, "batch", "left")
    all_batches = pages.select("batch").distinct()
    out = all_batches.join(per_batch, "batch", "left").select(
        "batch", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("present", F.array().cast("array<string>")).alias("present"))
    wanted = F.array_sort(F.array(*[F.lit(c) for c in required]))
    missing = F.array_except(wanted, F.col("present"))
    return out.select("batch", "n_records", "present", missing.alias("missing_required"),
                      ((F.size(missing) == 0) & (F.col("n_records") > 0)).alias("passes"))
