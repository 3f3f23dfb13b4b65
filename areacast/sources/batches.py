"""Landed batches: one Parquet folder per batch below a layer root.

A layer (bronze or silver) is a folder with one ``batch=<name>`` sub-folder per
batch, so a batch can be replaced on its own and readers of the layer get
``batch`` as a partition column that prunes whole folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Names the write that made a landed batch, in each of its rows. A cleaned
#: batch repeats it, which ties it to the landed rows it was made from.
GENERATION = T.StructField("_generation", T.StringType())


def batch_path(layer_root: str, batch: str) -> str:
    return f"{layer_root.rstrip('/')}/batch={batch}"


def write_batch(df: DataFrame, layer_root: str, batch: str) -> str:
    """Write ``df`` as batch ``batch`` of the layer, replacing an earlier write.

    The ``batch`` value lives in the folder name, so the column is not stored.
    An empty frame still writes its schema, so the batch reads back empty.
    """
    path = batch_path(layer_root, batch)
    data = df.drop("batch") if "batch" in df.columns else df
    data.write.mode("overwrite").parquet(path)
    return path


def _with_partition(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != "batch"]
    return T.StructType(fields + [T.StructField("batch", T.StringType())])


def read_batch(spark: SparkSession, layer_root: str, batch: str,
               schema: T.StructType) -> DataFrame:
    """Read one batch with ``batch`` as a string column.

    A batch that was never written reads as an empty frame, not an error.
    """
    full = _with_partition(schema)
    try:
        df = (spark.read.schema(full).option("basePath", layer_root)
              .parquet(batch_path(layer_root, batch)))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        df = spark.createDataFrame([], full)
    return df.select(*_output_order(schema))


def _output_order(schema: T.StructType) -> list[str]:
    names = schema.fieldNames()
    return names if "batch" in names else names + ["batch"]


def batch_exists(spark: SparkSession, layer_root: str, batch: str) -> bool:
    """True when the batch folder exists (even if it holds no rows)."""
    try:
        spark.read.parquet(batch_path(layer_root, batch)).schema
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return False
        raise


def read_layer(spark: SparkSession, layer_root: str, schema: T.StructType) -> DataFrame:
    """Every batch of a layer, with ``batch`` as a string partition column."""
    full = _with_partition(schema)
    try:
        df = spark.read.schema(full).parquet(layer_root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        df = spark.createDataFrame([], full)
    return df.select(*_output_order(schema))


def land_batches(df: DataFrame, layer_root: str) -> None:
    """Write every batch of ``df`` (which has a ``batch`` column) to its folder
    in one distributed write, replacing only the batches present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(layer_root))


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)

