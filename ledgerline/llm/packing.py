"""Packing documents into fixed-length training sequences of an even mixture.

Every source is a queue of its documents' tokens. Deficit round-robin serves
the queues: each window owes a queue its share of the window in tokens, and the
fraction that cannot be served is carried on. After any number of windows the
tokens served so far from a queue are therefore known from totals alone, so
each task cuts its own documents at the right places and the deficits carry
across windows and partitions without a running state.

A source that is owed less than a few tokens a window is served a document at a
time, when its deficit has grown to one. All such sources take turns in one lane,
in the order in which their documents fall due, so each keeps its share of any
longer stretch of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.tokens import WordTokenizer, tokenizer_file
from ledgerline.session import materialize, scratch_root

#: Sources with at least this share of the tokens are served in every window.
LEAST_SHARE = 1 / 400
#: Documents of the shared lane are put in order in slots of about so many tokens.
SLOT, MOST_SLOTS = 1_000_000, 1 << 18

Pieces = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _tokenise(batches: Iterator[pd.DataFrame], vocabulary: bytes, end_id: int) -> Iterator[pd.DataFrame]:
    words = WordTokenizer(vocabulary)
    end = np.uint32(end_id).tobytes()
    part, served = TaskContext.get().partitionId(), {}
    for batch in batches:
        ids = [words.ids(text) + end for text in batch["text"]]
        tokens, before = [len(x) // 4 for x in ids], []
        for source, n in zip(batch["source"], tokens, strict=True):
            before.append(served.get(source, 0))
            served[source] = before[-1] + n
        yield pd.DataFrame({"part": part, "source": batch["source"], "before": before, "doc_id": batch["doc_id"], "tokens": tokens, "ids": ids})


class Schedule:
    """Where the tokens of each queue go while none runs out. ``totals`` are the
    tokens that the queues give in that time."""

    def __init__(self, totals: list[int], length: int):
        self.ends = list(accumulate(totals))
        self.total = self.ends[-1]
        self.windows = -(-self.total // length)

    def cut(self, queue: int, first: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cuts tokens ``first`` to ``first + n`` of a queue: start within
        them, length, window, and place in the window."""
        total, windows, high = self.total, self.windows, self.ends[queue]
        low = self.ends[queue - 1] if queue else 0

        def served(window: int) -> tuple[int, int]:
            """Tokens served before a window: by earlier queues, by this one."""
            cut = window * total // windows
            earlier = cut * low // total
            return earlier, cut * high // total - earlier

        window, at, last = first * windows // (high - low), first, first + n
        while served(window)[1] > at:
            window -= 1
        while served(window + 1)[1] <= at:
            window += 1
        here = served(window)
        while at < last:
            following = served(window + 1)
            length = min(following[1], last) - at
            if length:
                yield at - first, length, window, following[0] - here[0] + at - here[1]
            at, window, here = at + length, window + 1, following


class Mixture:
    """Where the tokens of each queue go. ``until`` tells when each runs out, at
    the pace of its share: from then on the others share the windows."""

    def __init__(self, totals: list[int], until: list[float], length: int):
        self.stages, served, windows = [], [0] * len(totals), 0
        for time in sorted(set(until)):
            reached = [n if end <= time else min(n, int(n * (time / end))) for n, end in zip(totals, until, strict=True)]
            given = [now - before for now, before in zip(reached, served, strict=True)]
            if any(given):
                self.stages.append((Schedule(given, length), served, reached, windows))
                windows += self.stages[-1][0].windows
            served = reached

    def cut(self, queue: int, first: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """As for a schedule, over all stages."""
        for schedule, served, reached, windows in self.stages:
            begin, end = max(first, served[queue]), min(first + n, reached[queue])
            if begin < end:
                for start, length, window, offset in schedule.cut(queue, begin - served[queue], end - begin):
                    yield begin - first + start, length, windows + window, offset


def _cut(batches: Iterator[pd.DataFrame], schedule: Mixture) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in Pieces.split(", ")]
    for batch in batches:
        rows = [
            (doc, start, length, n, window, offset, ids[4 * start : 4 * (start + length)])
            for doc, queue, first, n, ids in zip(batch["doc_id"], batch["lane"], batch["first"], batch["tokens"], batch["ids"], strict=True)
            for start, length, window, offset in schedule.cut(queue, first, n)
        ]
        yield pd.DataFrame(rows, columns=names)


def pack(docs: DataFrame, vocabulary: bytes, length: int = 2048, end_id: int = 1, proportions: dict[str, float] | None = None) -> DataFrame:
    """Packs every token of ``docs`` into sequences of at most ``length``, all
    within one token of equal length, each with the corpus' mixture of sources.

    ``proportions`` sets the share of the tokens for some sources; the others
    divide the rest by their size. A source that runs out leaves its share to
    those that still have text, in sequences of their own equal length.

    Returns the pieces: document, ``start`` and ``length`` in its tokens,
    ``doc_tokens`` with the closing ``end_id``, sequence and place in it, and
    ``ids`` as packed little-endian 32-bit numbers. A null text is empty and
    gives the closing id alone; null sources form a source; a repeated row is
    packed again; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    proportions = proportions or {}
    if any(share <= 0 for share in proportions.values()) or sum(proportions.values()) > 1 + 1e-9:
        raise ValueError("proportions must be above 0 and add up to 1 at most")

    folder = scratch_root(spark, "packing")
    tokenised = rows.select("doc_id", "text", "source").mapInPandas(
        partial(_tokenise, vocabulary=vocabulary, end_id=end_id), "part int, source string, before long, doc_id long, tokens long, ids binary"
    )
    tokenised.write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokenised = spark.read.parquet(f"{folder}/tokens")
    parts = materialize(tokenised.groupBy("source", "part").agg(F.sum("tokens").alias("n")))
    sizes = parts.groupBy("source").agg(F.sum("n").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return spark.createDataFrame([], Pieces)

    own = sizes.filter((F.col("size") >= total * LEAST_SHARE) | F.col("source").isin(list(proportions))).orderBy("source").collect()
    totals = [r["size"] for r in own]
    shared = total - sum(totals)
    unnamed = total - sum(r["size"] for r in own if r["source"] in proportions)
    rest = 1 - sum(proportions.values())
    if unnamed and rest <= 1e-9:
        raise ValueError("proportions leave nothing for the sources they do not name")
    until = [r["size"] / proportions[r["source"]] if r["source"] in proportions else unnamed / rest for r in own]
    if shared:
        totals, until = [*totals, shared], [*until, unnamed / rest]

    # Arrow tables become DataFrames without Python workers of their own, which would stay in memory.
    lanes = spark.createDataFrame(pa.table({"source": pa.array([r["source"] for r in own], pa.string()), "lane": pa.array(range(len(own)), pa.int32())}))
    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.withColumn("earlier", F.coalesce(F.sum("n").over(order), F.lit(0))).join(sizes, "source").join(F.broadcast(lanes), "source", "left").drop("n")
    earlier.write.parquet(f"{folder}/parts")
    placed = tokenised.join(spark.read.parquet(f"{folder}/parts"), ["source", "part"]).withColumn("first", F.col("earlier") + F.col("before"))
    columns = ["doc_id", "lane", "first", "tokens", "ids"]
    queued = placed.filter("lane is not null").select(columns)
    if shared:
        queued = queued.union(_by_turns(placed.filter("lane is null"), shared).withColumn("lane", F.lit(len(own))).select(columns))
    return queued.mapInPandas(partial(_cut, schedule=Mixture(totals, until, length)), Pieces)


def _by_turns(docs: DataFrame, total: int) -> DataFrame:
    """``docs`` with ``first``, their place in one queue of ``total`` tokens that
    serves each source evenly from end to end."""
    slots = min(MOST_SLOTS, total // SLOT + 1)
    # Each source begins at a point of its own, or all single documents would fall due at once.
    begin = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    due = F.pmod((F.col("first") + F.col("tokens") / 2) / F.col("size") + begin, F.lit(1.0))
    docs = docs.withColumn("due", due).withColumn("slot", F.floor(F.col("due") * slots).cast("int"))
    sums = {r["slot"]: r["n"] for r in docs.groupBy("slot").agg(F.sum("tokens").alias("n")).collect()}
    slots_used = sorted(sums)
    starts = pa.table({"slot": pa.array(slots_used, pa.int32()), "start": pa.array(accumulate([0, *(sums[slot] for slot in slots_used[:-1])]), pa.int64())})
    order = Window.partitionBy("slot").orderBy("due", "source", "first").rowsBetween(Window.unboundedPreceding, -1)
    within = docs.withColumn("within", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    return within.join(F.broadcast(docs.sparkSession.createDataFrame(starts)), "slot").withColumn("first", F.col("start") + F.col("within"))


def packed_documents(spark: SparkSession, folder: str, vocabulary_file: str = "word_bpe_49k.json") -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per
    piece, with a checksum of its ids."""
    pieces = pack(read(spark, folder, "documents"), tokenizer_file(vocabulary_file))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
