"""Finding licence texts by the digest of their canonical form.

Texts are normalised as licence matching usually is: letter case, punctuation,
spacing, copyright notices, owners' names and equivalent spellings do not matter. The digest of
a whole normalised text, or of a whole line or paragraph of it, is looked up among the
digests of known licences and notices. Headers of source files are found by the
paragraph they open with, comment signs being punctuation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.license_texts import LICENSES
from ledgerline.llm.tables import read, texts

#: Spellings that licence matching treats as equal.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "whilst": "while",
    "merchantibility": "merchantability",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
}
#: Openings of notices that mean the same, after normalising.
OPENING = r"^(this ([^ ]+ ){1,3}is )?(licensed|released|distributed) under (the terms of )?(the |a )?"
#: Lines between paragraphs: empty, or with comment signs only.
BETWEEN = r"\n[^\p{L}\p{N}\n]*\n"
#: Paragraphs that open a licence have at least so many words; titles have fewer.
LEAST_WORDS = 12
#: Every known text speaks of licensing in one of these ways.
SPEAKS = r"(?i)licen[sc]e|permission|warrant|redistribut|public domain|(released|distributed) under"
_YEAR = r"[\[<(]?(\d{4}|year|yyyy)\b"
#: Words after "copyright" that continue a sentence and name no owner.
_NO_OWNER = r"(holders?|owners?|notices?|licen[sc]es?|laws?|acts?|and|or|in|to|of|on|for|is|as|interests?|statements?|disclaimers?|rights?|protection|treaty|treaties|ownership|lines?|permission)\b"
#: First words of what follows a notice, also in the sample notices that the GPL
#: ends with.
_BODY = r"(permission\s+(is|to)|redistributions?\s+(and|of)|everyone\s+is\s+permitted|(licensed|released|distributed)\s+under|this\s+(program|library|software|file|work|font|source|package|product|project|code)|gnomovision\s+comes|all\s+rights\s+reserved)\b"
#: A copyright notice: a sign or year, or an owner at the start of a line; up to
#: the licence if that follows its paragraph or stands in it, else to the line's end.
COPYRIGHT_NOTICE = (
    rf"(?im)(copyright[\s:]*(\(c\)|©|{_YEAR})|(\(c\)|©)\s*(copyright\b|{_YEAR})"
    rf"|^[^\p{{L}}\p{{N}}\n]*copyright[ \t]+(?!{_NO_OWNER})((?-i:\p{{Lu}})|[^\n]{{0,100}}?\b(19|20)\d\d\b))"
    rf"(([^\n]|\n(?!\s*\n)){{0,300}}?(?=\s*{_BODY})|[^\n]*)"
)
RIGHTS = r"(?i)\ball\s+rights\s+reserved\b"
#: Parts of normalised texts that name the owner or number the conditions.
REPLACEABLE = {
    r" (that can be )?found in the license file( in the root directory of this source tree)? $": " ",
    r"\b[1-4a-d] (redistributions|neither the name)\b": "$1",
    r"\bneither the names? of ([^ ]+ ){1,20}?nor the names of\b": "neither the name of the copyright holder nor the names of",
    r"\bprovided by ([^ ]+ ){1,20}?as is and any express\b": "provided by the copyright holders and contributors as is and any express",
    r"\bin no event shall ([^ ]+ ){1,20}?be liable for any direct\b": "in no event shall the copyright holder or contributors be liable for any direct",
}


def canonical(text: Column) -> Column:
    """Lower-case words with one space between, without copyright notices and in
    one spelling. A text that only has copyright notices becomes empty."""
    body = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_NOTICE, " "), RIGHTS, " ")
    words = F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " ")
    for old, new in SPELLINGS.items():
        words = F.replace(F.concat(F.lit(" "), F.trim(words), F.lit(" ")), F.lit(f" {old} "), F.lit(f" {new} "))
    for old, new in REPLACEABLE.items():
        words = F.regexp_replace(words, old, new)
    return F.regexp_replace(F.trim(words), OPENING, "licensed under ")


def _opening(text: str) -> str:
    return next((part for part in re.split(r"\n\s*\n", text) if len(part.split()) >= LEAST_WORDS), text)


def known_digests(spark: SparkSession) -> DataFrame:
    """``license`` and canonical ``digest`` of every known text, and of the
    paragraph it opens with (``opening``) where no other licence has that."""
    known = [(name, text) for name, texts_ in LICENSES.items() for text in texts_]
    rows = spark.createDataFrame([(*row, False) for row in known] + [(name, _opening(text), True) for name, text in known], "license string, known string, opening boolean")
    digests = rows.groupBy("license", F.sha2(canonical(F.col("known")), 256).alias("digest")).agg(F.min("opening").alias("opening"))
    others = Window.partitionBy("digest")
    return digests.withColumn("owners", F.count(F.lit(1)).over(others)).filter("not opening or owners = 1").drop("owners")


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document and licence found: ``whole`` tells whether the
    entire text is that licence, ``n_lines`` and ``n_paragraphs`` how many of
    its lines, and of its paragraphs of several lines, are a known text or open
    one. Paragraphs of a text that is a licence as a whole say nothing more.
    Null and empty texts match nothing.
    """

    def parts(between: str, kind: str) -> Column:
        return F.transform(F.split("text", between), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("unit")))

    paragraphs = F.filter(parts(BETWEEN, "paragraph"), lambda x: F.trim(x["unit"], F.lit("\n")).contains("\n"))
    units = F.concat(F.array(F.struct(F.lit("whole").alias("kind"), F.col("text").alias("unit"))), F.filter(F.concat(parts("\n", "line"), paragraphs), lambda x: x["unit"].rlike(SPEAKS)))
    units = texts(docs).filter(F.col("text").rlike(SPEAKS)).select("doc_id", F.explode(units).alias("u"))
    digests = units.select("doc_id", "u.kind", F.sha2(canonical(F.col("u.unit")), 256).alias("digest"))
    found = digests.join(F.broadcast(known_digests(docs.sparkSession)), "digest")  # as many rows as texts listed
    found = found.filter("kind <> 'whole' or not opening").withColumn("settled", F.max(F.col("kind") == "whole").over(Window.partitionBy("doc_id")))
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}s") for kind in ("line", "paragraph")]
    return found.filter("kind <> 'paragraph' or not settled").groupBy("doc_id", "license").agg(F.max(F.col("kind") == "whole").alias("whole"), *counts)


def documents_with_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that is, or has a line that is, a known licence text."""
    return find_licenses(read(spark, folder, "documents"))
