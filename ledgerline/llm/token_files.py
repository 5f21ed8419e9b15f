"""Token ids of documents in ORC files, in order of their document ids.

Every row is a document with its ids as an array of integers, which ORC stores
run-length encoded. Stripes can be read in parallel; the row index and a Bloom
filter on ``doc_id`` let a reader that looks for some documents pass over the
stripes and row groups without them.

Files follow each other by ``shard``. Each document knows how many ids precede it
in its shard, so its place in the whole corpus needs one number per shard only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, texts
from ledgerline.llm.tokens import WordTokenizer, tokenizer_file
from ledgerline.session import scratch_root

LAYOUT = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    words, end = WordTokenizer(vocabulary), end_id.to_bytes(4, "little")
    shard, served = TaskContext.get().partitionId(), 0
    for batch in batches:
        packed = [words.ids(text.as_py()) + end for text in batch.column("text")]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
        ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.full(len(packed), shard, "i4")),
                pa.array(served + ends[:-1]),
                pa.array(np.diff(ends)),
                pa.ListArray.from_arrays(pa.array(ends.astype("i4")), ids),
            ],
            names=["doc_id", "shard", "before", "n_tokens", "ids"],
        )
        served += int(ends[-1])


def write_tokens(docs: DataFrame, path: str, vocabulary: bytes, end_id: int = 2) -> None:
    """Writes the ids of every whole text, each closed by ``end_id``, to ORC files
    in the new folder ``path``, in ascending order of ``doc_id``.

    A null text is empty and gives the closing id alone. Rows without an id come
    first; rows that share one are ordered by their text. An empty table gives
    files without rows. Columns other than ``doc_id`` and ``text`` are not read.
    """
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(partial(_encode, vocabulary=vocabulary, end_id=end_id), "doc_id long, shard int, before long, n_tokens long, ids array<int>")
    encoded.write.options(**LAYOUT).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of such a folder: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids``. With ``doc_ids`` only those, found by the metadata."""
    rows = spark.read.schema("doc_id long, shard int, before long, n_tokens long, ids array<int>").orc(path)
    sizes = sorted(map(tuple, rows.groupBy("shard").agg(F.max(F.col("before") + F.col("n_tokens"))).collect()))
    # One number per shard: a broadcast as small as the list of files.
    starts = [(shard, start) for (shard, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    if doc_ids is not None:
        rows = rows.filter(F.col("doc_id").isin(doc_ids))
    placed = rows.join(F.broadcast(spark.createDataFrame(starts, "shard int, first long")), "shard")
    return placed.select("doc_id", (F.col("first") + F.col("before")).alias("start"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def documents_in_token_files(spark: SparkSession, folder: str, vocabulary_file: str = "word_bpe_49k.json") -> DataFrame:
    """Writes the ids of all documents to files and describes each document as
    read back: its place among all ids, its length and a checksum."""
    path = scratch_root(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path, tokenizer_file(vocabulary_file))
    return read_tokens(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
