"""Training data as flat files of token ids, with the place of each document.

A folder holds, for each part P in order of document id:

- ``tokens-P.bin``: ids of all its documents, unsigned little-endian integers of 2
  bytes if the vocabulary allows, else 4;
- ``offsets-P.bin``: for each document its first token's place in the whole corpus,
  then the place after the last, unsigned 64-bit;
- ``ids-P.bin``: document ids, signed 64-bit (the smallest one stands for null);
- ``parts.json``: the integer type and the parts.

Files of a local or mounted folder are memory-mapped; others are read in ranges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tokenizer import byte_level_encoder

NULL_ID = -(2**63)
#: Texts encoded at a time, and bytes of ids returned in one batch.
BATCH, BATCH_BYTES = 500, 8 << 20


def _put(folder: str, name: str, chunks) -> None:
    """Write a file under a name of this attempt, then give it its own; a repeated task replaces it."""
    fs, path = pafs.FileSystem.from_uri(folder)
    task = TaskContext.get()
    draft = f"{path}/{name}.{task.taskAttemptId() if task else 'driver'}"
    with fs.open_output_stream(draft) as out:
        for chunk in chunks:
            out.write(chunk)
    fs.move(draft, f"{path}/{name}")


def _open(folder: str, name: str, dtype) -> np.ndarray:
    fs, path = pafs.FileSystem.from_uri(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        source = pa.memory_map(f"{path}/{name}")
    else:
        source = fs.open_input_file(f"{path}/{name}")
    return np.frombuffer(source.read_buffer(), dtype)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each, and write the files into ``folder``.

    ``folder`` is a new folder of shared storage.  Documents follow each other by
    ascending id, then text; null ids come first.  Null and empty texts hold only the
    end id.  Each part first counts its tokens; sums over the parts before it then
    give its base, to which its documents' places are added.
    """
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("id").sortWithinPartitions("id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_level_encoder(tokenizer_path), TaskContext.get().partitionId()
        end, sizes, ids = np.array([end_id], encoder.dtype), [], []

        def tokens() -> Iterator[bytes]:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                for at in range(0, batch.num_rows, BATCH):
                    coded = [encoder.encode(t) for t in batch.column(1).slice(at, BATCH).to_pylist()]
                    sizes.extend(len(c) + 1 for c in coded)
                    yield np.concatenate([x for c in coded for x in (c, end)]).tobytes()

        _put(folder, f"tokens-{part:06}.bin", tokens())
        if sizes:
            _put(folder, f"ids-{part:06}.bin", [np.concatenate(ids).astype("<i8").tobytes()])
            _put(folder, f"sizes-{part:06}.bin", [np.array(sizes, "<u8").tobytes()])
            yield pa.RecordBatch.from_pydict({"part": [part], "tokens": [sum(sizes)], "type": [encoder.dtype.str]})

    made = sorted(in_order.mapInArrow(encode, "part long, tokens long, type string").collect())  # a row a part
    bases = np.cumsum([0, *(r.tokens for r in made)]).tolist()
    spark = docs.sparkSession
    parts = spark.createDataFrame([(r.part, base) for r, base in zip(made, bases)], "part long, base long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = _open(folder, f"sizes-{row['part']:06}.bin", "<u8")
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8") + np.uint64(row["base"])
                _put(folder, f"offsets-{row['part']:06}.bin", [offsets.tobytes()])
            yield batch

    parts.repartition(max(1, min(len(made), 1000))).mapInArrow(place, parts.schema).count()
    about = {"type": made[0].type if made else "<u4", "parts": [r.part for r in made]}
    _put(folder, "parts.json", [json.dumps(about).encode()])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder``: doc_id, start, and tokens as unsigned little-endian 32-bit integers."""
    about = json.loads(_open(folder, "parts.json", "u1").tobytes())
    parts = spark.createDataFrame([(p,) for p in about["parts"]], "part long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.column(0).to_pylist()):
            ids = _open(folder, f"ids-{part:06}.bin", "<i8")
            offsets = _open(folder, f"offsets-{part:06}.bin", "<u8").astype("i8")
            tokens = _open(folder, f"tokens-{part:06}.bin", about["type"])
            at = 0
            while at < len(ids):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES // 4, "right")) - 1)
                own = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to] - offsets[0], offsets[at + 1 : to + 1] - offsets[0])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at:to], mask=ids[at:to] == NULL_ID), pa.array(offsets[at:to]), pa.array(own, pa.binary())],
                    ["doc_id", "start", "tokens"],
                )
                at = to

    spread = parts.repartition(max(1, min(len(about["parts"]), 1000)))
    return spread.mapInArrow(read, "doc_id long, start long, tokens binary")
