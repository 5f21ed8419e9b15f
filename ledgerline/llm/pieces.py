"""SentencePiece encoding that keeps, for every piece, its place in the text.

A text is normalised first: at each position the longest entry of the model's
compiled character map that matches is replaced, and every byte written records
the source byte it came from. Pieces lie end to end in the normalised text, so
that record projects each piece to a byte span of the original. A model without
a map leaves characters as they are, and the pieces' own lengths give the spans.
"""

from __future__ import annotations

import hashlib
import re
import struct
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from ledgerline.llm.tables import read, texts
from ledgerline.llm.tokens import tokenizer_file

SPACE = "▁"  # stands for a space inside pieces


class CharacterMap:
    """The model's compiled map: a double-array trie over UTF-8 keys whose
    values are offsets into a pool of zero-ended replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = array("I", blob[4 : 4 + size])
        self.pool = blob[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key at ``start``."""
        if not self.units:
            return None
        units, found = self.units, None
        at = self._offset(units[0])
        for i in range(start, len(data)):
            at ^= data[i]
            if at >= len(units) or units[at] & 0x800000FF != data[i]:
                break
            unit = units[at]
            at ^= self._offset(unit)
            if unit >> 8 & 1:
                value = units[at] & 0x7FFFFFFF
                found = i + 1 - start, self.pool[value : self.pool.index(0, value)]
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


def normalise(text: str, characters: CharacterMap, trim: bool, prefix: bool) -> tuple[str, list[int]]:
    """The text as the model sees it, and for each of its UTF-8 bytes the byte
    of ``text`` it came from, with the text's length at the end.

    ``trim`` drops outer and repeated spaces, ``prefix`` puts a space in front.
    An empty text stays empty.
    """
    data, out, source, i = text.encode(), bytearray(), [], 0
    mark = SPACE.encode()
    while i < len(data):
        found = characters.longest(data, i)
        if found is None:
            first = data[i]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            found = width, data[i : i + width]
        for part in re.findall(rb" |[^ ]+", found[1]):
            if part == b" ":
                if trim and (not out or out.endswith(mark)):
                    continue
                part = mark
            kept = found[1] == data[i : i + found[0]] and part is not mark
            source += range(i, i + len(part)) if kept else [i] * len(part)
            out += part
        i += found[0]
    while trim and out.endswith(mark):
        del out[-3:], source[-3:]
    if prefix and out:
        out[:0], source[:0] = mark, [source[0]] * 3
    return out.decode(), [*source, len(data)]


class Encoder:
    """Ids, spans and decoded texts of one model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.trim, self.prefix = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        # Bytes of the text that a piece stands for, if characters stay as they are.
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])
        self.same = self.prefix and not (self.trim or spec.precompiled_charsmap)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with the first byte and the end byte of each in ``text``. The
        space put before a text covers no byte; pieces that a single source
        character became each cover that character."""
        ids = np.array(self.model.encode(text), "<u4")
        if not self.same or not text or SPACE in text or self.model.unk_id() in ids:
            return self._encode_mapped(text, ids.tolist())
        ends = np.cumsum(self.widths[ids]) - 1
        begins = np.concatenate(([0], ends[:-1]))
        return ids, begins, ends

    def _encode_mapped(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, begins, ends = 0, [], []
        normal, source = normalise(text, self.characters, self.trim, self.prefix)
        data = normal.encode()
        for i in ids:
            if self.model.is_byte(i):
                width = 1
            elif self.model.is_unknown(i):
                width = next((k for k in range(1, 4) if at + k >= len(data) or data[at + k] & 0xC0 != 0x80), 4)
            else:
                width = len(self.model.id_to_piece(i).encode())
            begins.append(source[at])
            at += width
            last = at
            while (at > 3 or not self.prefix) and last < len(data) and source[last] == source[last - 1]:
                last += 1
            ends.append(source[last])
        return np.array(ids, "<u4"), np.array(begins, int), np.array(ends, int)

    def summary(self, text: str) -> tuple[int, str, str, int]:
        """Number of ids, digest of the ids, digest of the decoded text, and
        bytes of the text that the pieces cover."""
        ids, begins, ends = self.encode(text)
        ids = ids.tolist()
        decoded = self.model.decode(ids).encode() if ids else b""
        return len(ids), hashlib.sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest(), hashlib.sha256(decoded).hexdigest(), int((ends - begins).sum())


def _encode(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    encoder = Encoder(model)
    for batch in batches:
        rows = [encoder.encode(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [r[0] for r in rows], "begins": [r[1] for r in rows], "ends": [r[2] for r in rows]})


def encode_with_spans(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, piece ``ids``, and the byte span ``begins``/``ends`` of each
    piece in the original text. Null and empty texts have no pieces."""
    return texts(docs).mapInPandas(partial(_encode, model=model), "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def _digest(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    encoder = Encoder(model)
    for batch in batches:
        rows = pd.DataFrame(map(encoder.summary, batch["text"]), columns=["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"], index=batch.index)
        yield pd.concat([batch["doc_id"], rows], axis=1)


def piece_round_trip(spark: SparkSession, folder: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document encoded and decoded again: number of ids and digests of
    the ids and of the decoded text, and how many bytes the pieces' spans cover
    (a piece of a character that became several counts it whole). Null texts
    count as empty."""
    docs = texts(read(spark, folder, "documents"))
    return docs.mapInPandas(partial(_digest, model=tokenizer_file(model_file)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
