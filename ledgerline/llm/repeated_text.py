"""Removing passages that occur earlier in the corpus, by suffix arrays.

A string of LENGTH bytes is a repeat if it also starts earlier. Suffixes of the
whole corpus cannot be sorted in one place, so they are dealt out by content:
among the 32-byte grams of a string the one with the smallest hash is its
fingerprint, and equal strings have equal fingerprints. Neighbouring strings
mostly share one, so a text falls into runs of about 35 starting places.

1. Runs are brought together by fingerprint. A fingerprint that occurs once has
   no repeats. Of runs equal in full, all but the earliest are repeats.
2. Different runs with one fingerprint may share some strings. Their texts are
   dealt out by fingerprint, and each task ranks the suffixes it holds with the
   difference-cover algorithm and compares neighbours' prefixes.
3. A fingerprint with very many different runs (a common phrase in changing
   surroundings) is dealt out further. Its strings are parted by how far in they
   have the fingerprint. Those of one part share more than the fingerprint, so that
   text brings them together instead. Parts get smaller until few runs are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.suffix_array import equal_prefixes
from ledgerline.llm.tables import read, texts
from ledgerline.session import materialize, scratch_root

LENGTH, GRAM = 100, 32
WINDOW = LENGTH - GRAM + 1  # grams in a string
SEGMENT = 1 << 18  # starting places hashed at once
CROWDED = 150  # different runs of one fingerprint that are compared in one place
PARTS = (17, 4, 1)  # strings in a part of a crowded run, step by step
TEXT_AT_ONCE = 1 << 18  # bytes whose suffixes are ranked together

REPEAT, COMPARE, SPLIT = 0, 1, 2
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_LOW = np.uint64(SEGMENT * 2 - 1)


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2 ** 64."""
    factors = np.full(SEGMENT * 2, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(int(_C)), _powers(pow(int(_C), -1, 2**64))

RUN = "print long, content long, doc_id long, start int, n int"
PIECE = "print long, doc_id long, start int, piece binary"


def _gram_hashes(data: bytes) -> np.ndarray:
    size = len(data) - 7
    words = np.empty(size, np.uint64)
    for i in range(min(8, size)):
        part = np.frombuffer(data, "<u8", (len(data) - i) // 8, i)
        words[i::8] = part
    found = words[: size - GRAM + 8] * _A
    for i in range(8, GRAM, 8):
        found = (found ^ (found >> np.uint64(32)) ^ words[i : i + len(found)]) * _B
    found ^= found >> np.uint64(32)
    found *= _C
    return found ^ (found >> np.uint64(29))


def _least(values: np.ndarray) -> np.ndarray:
    """Smallest value of every WINDOW neighbours."""
    step = 1
    while 2 * step <= WINDOW:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = WINDOW - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of texts that lie end to end in ``data``: fingerprint, hash of the
    content, start, and number of strings, negative if the fingerprint occurs
    in the run more than once, so that strings may repeat inside it."""
    grams = _gram_hashes(data)
    places = np.arange(len(grams), dtype=np.uint64)
    leftmost = (_least((grams & ~_LOW) | places) & _LOW).astype(np.int64)
    rightmost = (_LOW - (_least((grams & ~_LOW) | (_LOW - places)) & _LOW)).astype(np.int64)
    prints = grams[leftmost]

    within = np.ones(len(prints) + LENGTH, bool)  # strings that end in the text they start in
    for end in ends:
        within[max(0, end - LENGTH + 1) : end] = False
    within = within[: len(prints)]
    change = np.concatenate(([True], (prints[1:] != prints[:-1]) | (within[1:] != within[:-1])))
    starts = np.flatnonzero(change)
    lasts = np.concatenate((starts[1:], [len(prints)])) - 1
    starts, lasts = starts[within[starts]], lasts[within[starts]]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams * _POWERS[: len(grams)], dtype=np.uint64)))
    content = (sums[lasts + WINDOW] - sums[starts]) * _INVERSES[starts]
    n = lasts - starts + 1
    content ^= n.astype(np.uint64) * _B
    return prints[starts].view(np.int64), content.view(np.int64), starts, np.where(leftmost[starts] != rightmost[lasts], -n, n)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(group: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        sizes = np.array([len(data) for _, _, data in group])
        ends = np.cumsum(sizes)
        prints, content, starts, n = runs(b"".join(data for _, _, data in group), ends)
        owner = np.searchsorted(ends, starts, side="right")
        docs, offsets = np.array([doc for doc, _, _ in group]), np.array([at for _, at, _ in group])
        return pd.DataFrame({"print": prints, "content": content, "doc_id": docs[owner], "start": starts - (ends - sizes)[owner] + offsets[owner], "n": n})

    for batch in batches:
        group, size = [], 0
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            data = text.encode()
            # Long texts are cut into overlapping segments that share no string.
            for at in range(0, len(data) - LENGTH + 1, SEGMENT):
                piece = data[at : at + SEGMENT + LENGTH - 1]
                if size + len(piece) > SEGMENT and group:
                    yield found(group)
                    group, size = [], 0
                group.append((doc, at, piece))
                size += len(piece)
        if group:
            yield found(group)


def _settle(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Decides runs that arrive by fingerprint, content and place. Only the
    different runs of the current fingerprint are held, up to ``most``. A run does
    not repeat itself, as where a row occurs twice."""
    held, last, crowded, place = None, None, None, (0, 0)
    for batch in batches:
        if not len(batch):
            continue
        prints, content = batch["print"].to_numpy(), batch["content"].to_numpy()
        new = np.concatenate(([(prints[0], content[0]) != last], (prints[1:] != prints[:-1]) | (content[1:] != content[:-1])))
        last = prints[-1], content[-1]
        docs, starts = np.append(batch["doc_id"], place[0]), np.append(batch["start"], place[1])
        earliest = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))  # the last item stands for earlier batches
        repeated = batch[(docs[:-1] != docs[earliest]) | (starts[:-1] != starts[earliest])].assign(state=REPEAT)
        yield repeated.assign(piece=None) if "piece" in batch else repeated
        place = docs[earliest[-1]], starts[earliest[-1]]
        first = batch[new]
        if crowded is not None:
            yield first[first["print"] == crowded].assign(state=SPLIT)
            first = first[first["print"] != crowded]
        first = first if held is None else pd.concat([held, first])
        open_ = first["print"] == last[0]
        yield _judge(first[~open_], most)
        held = first[open_]
        if len(held) > most:
            yield held.assign(state=SPLIT)
            held, crowded = None, last[0]
    if held is not None:
        yield _judge(held, most)


def _judge(first: pd.DataFrame, most: int) -> pd.DataFrame:
    """Marks the different runs of whole fingerprints that need comparing."""
    prints = first["print"].to_numpy()
    if not len(prints):
        return first.assign(state=COMPARE)
    cuts = np.concatenate(([True], prints[1:] != prints[:-1]))
    sizes = np.diff(np.append(np.flatnonzero(cuts), len(prints)))
    sizes = np.repeat(sizes, sizes)
    first = first.assign(state=np.where(sizes > most, SPLIT, COMPARE))
    return first[(sizes > 1) | (first["n"].to_numpy() < 0)]


def _settled(found: DataFrame, most: int, more: str = "") -> DataFrame:
    order = ["print", "content", "doc_id", "start"]
    return found.repartition("print").sortWithinPartitions(*order).mapInPandas(partial(_settle, most=most), f"{RUN}{more}, state int")


def _pieces(batches: Iterator[pd.DataFrame], state: int) -> Iterator[pd.DataFrame]:
    """The texts of the runs in this state."""
    for batch in batches:
        rows = [
            (mark["print"], doc, mark["start"], text[mark["start"] : mark["start"] + abs(mark["n"]) + LENGTH - 1])
            for doc, text, marks in zip(batch["doc_id"], batch["data"], batch["marks"], strict=True)
            for mark in marks
            if mark["state"] == state and mark["start"] + LENGTH <= len(text)
        ]
        yield pd.DataFrame(rows, columns=["print", "doc_id", "start", "piece"])


def _parts(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Runs cut into parts of up to ``size`` strings that have the fingerprint about
    as far in. What all strings of a part would share is its new fingerprint."""
    for batch in batches:
        if not len(batch):
            continue
        data = b"".join(batch["piece"])
        sizes = batch["piece"].str.len().to_numpy()
        begins = np.cumsum(sizes) - sizes
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(batch)), counts)
        strings = begins[owner] + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        prints = np.repeat(batch["print"].to_numpy(), sizes)[: len(data) - GRAM + 1]
        found = np.flatnonzero(_gram_hashes(data).view(np.int64) == prints)
        gram = found[np.searchsorted(found, strings)]
        part = (gram - strings) // size
        first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (gram[1:] != gram[:-1]) | (part[1:] != part[:-1]))))
        n = np.diff(np.append(first, len(strings)))
        rows, run, known, again = [], -1, set(), False
        for own, at, count, place, k in zip(owner[first].tolist(), strings[first].tolist(), n.tolist(), gram[first].tolist(), part[first].tolist(), strict=True):
            if own != run:
                run, known, again = own, set(), False
            piece = data[at : at + count + LENGTH - 1]
            shared = data[place - k * size : place - min(k * size + size, WINDOW) + 1 + LENGTH]
            name = _signed(xxhash.xxh3_64_intdigest(shared, k)), _signed(xxhash.xxh3_64_intdigest(piece))
            if name not in known:
                known.add(name)
                rows.append([*name, piece, own, at, count])
            elif again:
                rows[-1][-1] += count
            else:
                rows.append([*name, None, own, at, count])
            again = rows[-1][2] is None
        parts = pd.DataFrame(rows, columns=["print", "content", "piece", "run", "at", "n"])
        owner = parts.pop("run").to_numpy(np.int64)
        yield parts.assign(
            doc_id=batch["doc_id"].to_numpy()[owner], start=batch["start"].to_numpy()[owner] + parts.pop("at").to_numpy(np.int64) - begins[owner], gram=batch["print"].to_numpy()[owner]
        )


def _first_parts(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Parts of the crowded runs of whole documents, in one Python worker."""
    return _parts(_pieces(batches, SPLIT), size)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats among runs that arrive by fingerprint, some fingerprints at a
    time: the earliest of equal strings stays."""

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = rows["piece"].tolist()
        sizes = np.array([len(piece) + 1 for piece in pieces])
        begins = np.cumsum(sizes) - sizes
        symbols = np.frombuffer(b"\0".join(pieces), np.uint8).astype(np.int64) + 1
        symbols[begins[1:] - 1] = 0
        counts = sizes - LENGTH
        owner = np.repeat(np.arange(len(pieces)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        groups = equal_prefixes(symbols, begins[owner] + offset, LENGTH)
        docs, places = rows["doc_id"].to_numpy()[owner], rows["start"].to_numpy()[owner] + offset
        order = np.lexsort((places, docs, groups))
        docs, places, groups = docs[order], places[order], groups[order]
        earliest = np.searchsorted(groups, groups)
        later = (docs != docs[earliest]) | (places != places[earliest])
        docs, places = docs[later], places[later]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        if not len(docs):
            return pd.DataFrame({"doc_id": [], "start": [], "n": []})
        starts = np.flatnonzero(np.concatenate(([True], (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1))))
        return pd.DataFrame({"doc_id": docs[starts], "start": places[starts], "n": np.diff(np.append(starts, len(docs)))})

    held, size = [], 0
    for batch in batches:
        prints = batch["print"].to_numpy()
        cuts = [*np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1]))), len(prints)] if len(prints) else []
        lengths = np.concatenate(([0], np.cumsum(batch["piece"].str.len())))
        begin = 0
        for a, b in zip(cuts, cuts[1:]):
            new = not held or a > begin or held[-1]["print"].iloc[-1] != prints[a]
            if new and size + lengths[a] - lengths[begin] > TEXT_AT_ONCE:
                yield repeats(pd.concat([*held, batch.iloc[begin:a]]))
                held, size, begin = [], 0, a
        held.append(batch.iloc[begin:])
        size += lengths[-1] - lengths[begin]
    if held and sum(map(len, held)):
        yield repeats(pd.concat(held))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, marks, more in zip(batch["doc_id"], batch["data"], batch["marks"], batch["more"], strict=True):
            found = [(m["start"], m["start"] + abs(m["n"]) + LENGTH - 1) for m in marks if m["state"] == REPEAT]
            found += [(m["start"], m["start"] + m["n"] + LENGTH - 1) for m in (more if more is not None else ())]
            spans: list[list[int]] = []
            for start, end in sorted((start, min(end, len(text))) for start, end in found if start < len(text)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc, len(text), [{"start": a, "length": b - a} for a, b in spans], hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept_sha256", "text"])


def repeated_spans(docs: DataFrame, crowded_from: int = CROWDED) -> DataFrame:
    """One row per document: ``n_bytes``, the repeated ``spans`` (``start`` and
    ``length`` in bytes, apart and in order), ``kept_sha256`` of the remaining
    bytes, and the remaining ``text``, null where nothing repeats.

    Texts count as UTF-8; null texts as empty. Texts shorter than a string have
    no repeats. Earlier means a smaller id, or the same id and a smaller place, so
    a repeated row keeps its text. Different texts that share an id are cut at the
    same places. Rows without an id are left out. ``crowded_from`` does not change
    the result, only how many different runs are compared in one place.
    """
    docs = texts(docs).dropna(subset=["doc_id"])
    found = _settled(docs.mapInPandas(_runs, RUN), crowded_from)
    marks = found.groupBy(F.col("doc_id").alias("marked_id")).agg(F.collect_list(F.struct("print", "start", "n", "state")).alias("marks"))
    data = F.encode("text", "UTF-8")
    joined = docs.join(marks, docs["doc_id"] == marks["marked_id"], "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.when(F.col("marks").isNull(), F.sha2(data, 256)).alias("kept_sha256"), F.when(F.col("marks").isNotNull(), data).alias("data"), "marks"
    )
    folder = scratch_root(docs.sparkSession, "repeated-text")
    joined.write.option("compression", "zstd").parquet(folder)
    joined = docs.sparkSession.read.parquet(folder)

    touched = joined.filter("marks is not null").select("doc_id", "data", "marks")
    pieces = touched.mapInPandas(partial(_pieces, state=COMPARE), PIECE)
    crowded, cut_up = touched.filter(F.exists("marks", lambda m: m["state"] == SPLIT)), _first_parts
    repeats = []
    for size in PARTS:
        further = ", gram long, piece binary"
        parts = materialize(_settled(crowded.mapInPandas(partial(cut_up, size=size), RUN + further), crowded_from, further))
        repeats.append(parts.filter(F.col("state") == REPEAT).select("doc_id", "start", "n"))
        pieces = pieces.union(parts.filter(F.col("state") == COMPARE).select("print", "doc_id", "start", "piece"))
        crowded, cut_up = parts.filter(F.col("state") == SPLIT).select(F.col("gram").alias("print"), "doc_id", "start", "piece"), _parts
    compared = pieces.repartition("print").sortWithinPartitions("print").mapInPandas(_compare, "doc_id long, start int, n int")
    more = materialize(reduce(DataFrame.union, repeats, compared)).groupBy(F.col("doc_id").alias("more_id")).agg(F.collect_list(F.struct("start", "n")).alias("more"))
    cut = touched.join(more, F.col("doc_id") == F.col("more_id"), "left").drop("more_id").mapInPandas(
        _cut, "doc_id long, n_bytes long, spans array<struct<start: int, length: int>>, kept_sha256 string, text string"
    )
    whole = joined.filter("marks is null").select("doc_id", "n_bytes", F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"), "kept_sha256", F.lit(None).cast("string").alias("text"))
    return whole.union(cut)


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character of
    which a byte was cut goes too. A text that repeats throughout is empty."""
    cut = materialize(repeated_spans(docs).filter("size(spans) > 0").select(F.col("doc_id").alias("_cut_id"), F.col("text").alias("_cut_text")))
    text = F.when(F.col("_cut_id").isNull(), docs["text"]).otherwise(F.col("_cut_text"))
    joined = docs.join(cut.dropDuplicates(["_cut_id"]), docs["doc_id"] == F.col("_cut_id"), "left")
    return joined.select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what repeats from earlier text: bytes and passages
    removed, and the digest of the rest."""
    found = repeated_spans(read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
