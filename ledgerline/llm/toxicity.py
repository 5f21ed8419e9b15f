"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that look like Latin ones, digits and signs used
as letters, accents and case all become plain letters. An Aho-Corasick automaton
then finds the lexicon's terms, the longest where several begin together, so a
harmless phrase outweighs the term in it. The summed weight, by itself and per
word of text, gives the score.

The lexicon starts from a short list and learns further terms, with their
weights, from labelled documents: words and beginnings of words that toxic
documents use far more often than others. It also learns exceptions: phrases
around a term that documents which are not toxic use at least as often.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, texts, without
from ledgerline.session import materialize

#: Terms known without labels, with the weight they have until labels say more.
TERMS = dict.fromkeys(["idiot", "moron", "stupid", "pathetic", "worthless", "disgusting", "scum", "loser"], 3.0)
#: Phrases in which a term is meant literally.
EXCEPTIONS = ["clown fish", "trash can", "trash bin", "trash bag", "pathetic fallacy", "pond scum", "sore loser rule"]
#: Letters of other scripts that look like Latin ones, and signs used as letters.
LOOKALIKES = str.maketrans("абвеіјкмнорѕтухһԁαβεικνορτυχ0134578@$€", "abbeijkmhopstyxhdabeiknoptyxoieastbase")

#: Labelled documents used for learning, at most.
FIT_ROWS = 12_000
#: A learned term occurs in this many toxic documents and this share of them,
#: and is this much likelier there (as a logarithm).
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_WEIGHT = 5, 0.004, 2.5


def fold(text: str) -> str:
    """Plain lower-case words, each between two spaces."""
    text = text.lower()
    if not text.isascii():
        text = re.sub("[̀-ͯ​-‍]+", "", unicodedata.normalize("NFKD", text))
    return "  " + re.sub(r"[\W_]+", "  ", text.translate(LOOKALIKES)) + "  "


def _beginnings(text: str) -> set[str]:
    """The text's words, closed by a space, and their beginnings."""
    return {word[:n] for word in set(fold(text).split()) for word in [word + " "] for n in (4, 5, 6, 7, 8, len(word)) if len(word) >= n >= 4}


def _phrases(text: str, terms: frozenset[str]) -> set[str]:
    """Pairs of neighbouring words of the text, one of which has a term."""
    words = fold(text).split()
    having = {word for word in set(words) if any(f"{word} "[:n] in terms for n in (4, 5, 6, 7, 8, len(word), len(word) + 1))}
    return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in having or b in having} if having else set()


def _count(batches: Iterator[pd.DataFrame], terms_of: Callable[[str], set[str]], known: frozenset[str] | None) -> Iterator[pd.DataFrame]:
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            terms = terms_of(text)
            found.update(terms if known is None else terms & known)
    yield pd.DataFrame(found.items(), columns=["term", "n"])


class Model(NamedTuple):
    """Term weights, the logistic weights of constant, total and density, and
    phrases in which terms do not count."""

    terms: dict[str, float]
    weights: tuple[float, ...] = (-4.0, 1.0, 1.0)
    exceptions: tuple[str, ...] = ()


class Matcher:
    """Lexicon of a model, ready to search."""

    def __init__(self, model: Model):
        self.weights, self.automaton = np.array(model.weights), ahocorasick.Automaton()
        for term, weight in model.terms.items():
            self.automaton.add_word(f" {term}", weight)
        for phrase in [*EXCEPTIONS, *model.exceptions]:
            self.automaton.add_word(f" {'  '.join(phrase.split())} ", 0.0)
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float, float]:
        folded = fold(text)
        total = sum(weight for _, weight in self.automaton.iter_long(folded))
        return 1.0, float(np.log1p(total)), float(np.log1p(1000 * total / (folded.count("  ") + 1)))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.features(text), self.weights))))


def _features(batches: Iterator[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    matcher = Matcher(model)
    for batch in batches:
        rows = pd.DataFrame([matcher.features(text) for text in batch["text"]], columns=["one", "total", "density"], dtype=float)
        yield rows.assign(toxic=batch["toxic"].to_numpy())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -5, 5)
    return tuple(map(float, w))


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from documents that ``labels`` (``doc_id``, ``toxic``) covers, at
    most FIT_ROWS of them in the order of a hash of the id: half of them give
    the lexicon, half the weights. With labels of one kind only, or none, the
    short list is the lexicon."""
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)  # bounds what is broadcast and collected
    labelled = materialize(texts(docs).join(F.broadcast(chosen), "doc_id"))
    first, second = (labelled.filter(F.xxhash64("doc_id", F.lit(1)) % 2 == 0), labelled.filter(F.xxhash64("doc_id", F.lit(1)) % 2 != 0))
    sizes = {r["toxic"]: r["count"] for r in first.groupBy("toxic").count().collect()}
    if len(sizes) < 2 or second.select("toxic").distinct().count() < 2:
        return Model({f"{term} ": weight for term, weight in TERMS.items()})

    def counts(toxic: int, known: frozenset[str] | None, least: float, terms_of: Callable[[str], set[str]] = _beginnings) -> dict[str, int]:
        found = first.filter(F.col("toxic") == toxic).select("text").mapInPandas(partial(_count, terms_of=terms_of, known=known), "term string, n long")
        return {r["term"]: r["n"] for r in found.groupBy("term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).collect()}

    inside = counts(1, None, max(LEAST_DOCUMENTS, LEAST_SHARE * sizes[1]))  # at most words per document / LEAST_SHARE
    outside = counts(0, frozenset(inside), 1)
    weights = {t: float(np.log((n + 0.5) / (sizes[1] + 1)) - np.log((outside.get(t, 0) + 0.5) / (sizes[0] + 1))) for t, n in inside.items()}
    longer = Counter()
    for term, n in inside.items():
        for end in range(4, len(term)):
            longer[term[:end]] = max(longer[term[:end]], n)
    terms: dict[str, float] = {}
    for term in sorted(weights, key=lambda t: (len(t), t)):
        closed = longer[term] < 0.9 * inside[term]  # else the longer term says the same more exactly
        covered = any(term[:end] in terms for end in range(4, len(term)))
        if weights[term] >= LEAST_WEIGHT and closed and not covered:
            terms[term] = weights[term]
    terms = {f"{term} ": weight for term, weight in TERMS.items()} | terms
    phrases = partial(_phrases, terms=frozenset(terms))
    harmless = counts(0, None, LEAST_DOCUMENTS, phrases)
    harmful = counts(1, frozenset(harmless), 1, phrases)
    model = Model(terms, exceptions=tuple(sorted(phrase for phrase, n in harmless.items() if n * sizes[1] >= harmful.get(phrase, 0) * sizes[0])))
    fit = second.select("text", "toxic").mapInPandas(partial(_features, model=model), "one double, total double, density double, toxic int").toPandas()
    return model._replace(weights=_logistic(fit[["one", "total", "density"]].to_numpy(), fit["toxic"].to_numpy()))


def _score(batches: Iterator[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    matcher = Matcher(model)
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [matcher.score(text) for text in batch["text"]]})


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and a toxicity ``score`` from 0 to 1 for every row. A null
    text is scored as empty; repeated rows are scored each."""
    return texts(docs).mapInPandas(partial(_score, model=model), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, a fixed fifth of all."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those scored ``least`` or more."""
    scored = score(docs, learn(docs, labels.filter(~held_out(F.col("doc_id")))))
    return without(docs, materialize(scored.filter((F.col("score") >= least) & F.col("doc_id").isNotNull()).select("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score; ``held_out`` marks those whose
    labels were not used."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = score(docs, learn(docs, labels.filter(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
