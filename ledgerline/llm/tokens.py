"""Tokenizer files, and word-wise use of a tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Bytes of a vocabulary file in ``folder`` (default: the folder named by
    the environment variable TOKENIZER_DIR), read once and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordTokenizer(dict):
    """Packed 32-bit ids of texts, for a byte-level tokenizer that lower-cases,
    splits at white space and between letters and marks, and joins no words.

    Each of the first ``limit`` different words is encoded once. Words of Latin
    letters, digits and ASCII marks are taken apart here and go straight to the
    model, since nothing else changes them. Make one for each task: kept longer, its
    many small entries would hold a worker's memory back from other tasks.
    """

    #: Full stops and commas become words of their own only behind digits and
    #: Latin letters. Others may end in a mark once normalised, and two marks
    #: are one token.
    JOINED = re.compile(r"[.,](?<![0-9A-Za-zÀ-ÖØ-öø-įı-ɏ].) ")
    #: No apostrophe, which starts endings such as 's, and no <, which starts special tokens.
    LATIN = re.compile(r"[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ!-&(-/:;=-@\[-`{-~]+")
    PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
    #: Without these, a text is the same whether it is lower-cased before or after it is normalised.
    OTHERS = re.compile(r"[İɐ-\U0010ffff]")
    #: Characters that are split into words at a time.
    STRETCH = 1_000_000

    def __init__(self, vocabulary: bytes, limit: int = 200_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_buffer(vocabulary), limit
        self.model = self.tokenizer.model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = [b for b in range(256) if b not in plain]
        self.letters = {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        if not self.LATIN.fullmatch(word):
            packed = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif len(parts := self.PARTS.findall(word)) > 1:
            packed = b"".join(map(self.__getitem__, parts))
        else:
            part = word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(self.letters)
            packed = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(part)])
        if len(self) < self.limit and len(word) < 100:
            self[word] = packed
        return packed

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self.STRETCH and (end := text.find(" ", start + self.STRETCH) + 1):
            yield text[start:end]
            start = end
        yield text[start:]

    def ids(self, text: str) -> bytes:
        text = text.replace("\n", " ") + " "
        if "<|" not in text and not self.OTHERS.search(text):
            text = text.lower()
        if not self.JOINED.search(text):
            text = text.replace(". ", " . ").replace(", ", " , ")
        return b"".join([b"".join(map(self.__getitem__, stretch.split(" "))) for stretch in self._stretches(text)])
