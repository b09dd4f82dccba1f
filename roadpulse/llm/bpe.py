"""BPE encoding and decoding of a text column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.text import use_small_batches
from roadpulse.llm.tokenizer import forced_boundary_encoder

#: Texts turned into one batch of results.
BATCH = 200


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text: the id and ``ids``, as :func:`encode_and_decode` gives them."""
    return _coded(docs, tokenizer_path, id_col, text_col, decode=False)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text, and the text that they decode to.

    Returns one row per row of ``docs``: the id, ``ids`` (array of int) and
    ``decoded``.  Words are cut at byte pairs that no token holds, the fragments are
    encoded on their own and joined.  ``tokenizer_path`` must be readable on every
    executor.  Null and empty texts have no ids and decode to an empty text.  Other
    columns are not read.
    """
    return _coded(docs, tokenizer_path, id_col, text_col, decode=True)


def _coded(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, decode: bool) -> DataFrame:
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    names = [id_col, "ids", *(["decoded"] if decode else [])]
    schema = texts.select(id_col, F.array().cast("array<int>").alias("ids"), F.lit("").alias("decoded")).select(names).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = forced_boundary_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                ids = encoder.encode(part.column(1).to_pylist())
                decoded = [pa.array(map(encoder.decode, ids), pa.string())] if decode else []
                ends = np.cumsum([0, *map(len, ids)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, *decoded], names)

    return texts.mapInArrow(run, schema)
