import pytest
from pyspark.sql import types as T

#: Extra columns with names that the operators use themselves.
DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("version", T.StringType()), T.StructField("kept", T.StringType()), T.StructField("n_words", T.StringType())])


@pytest.fixture
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns of clashing names."""
    def build(rows):
        return spark.createDataFrame([(i, text, "x", "y", None, "z") for i, text in rows], DOCUMENT)
    return build


@pytest.fixture
def odd_rows():
    """Nulls, empty and very long texts, ties and repeated rows."""
    long = " ".join(f"word{i}" for i in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t"), (4, long), (4, long), (5, "Same text"), (6, "same TEXT"),
            (None, "no id"), (None, None), (7, "x" * 100_000), (8, "É é"), (9, "É É")]
