import pytest
from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; ids count from 0 and sites take turns."""

    def make(texts, sources=None, langs=None):
        rows = [
            (i, t, langs[i] if langs else "en", sources[i] if sources else f"site{i % 7}", None if t is None else len(t))
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCS)

    return make
