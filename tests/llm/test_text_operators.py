"""Corpus operators against brute force on small made-up tables that hold nulls,
empty and long texts, ties, repeated rows and columns with clashing names."""

from __future__ import annotations

import hashlib
import random
import textwrap
import zlib
from importlib import resources
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import repeated_text
from ledgerline.llm.components import components
from ledgerline.llm.exact_dedup import drop_duplicates, duplicate_groups
from ledgerline.llm.license_scan import find_licenses
from ledgerline.llm.license_texts import LICENSES
from ledgerline.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from ledgerline.llm.packing import pack
from ledgerline.llm.pieces import CharacterMap, Encoder, encode_with_spans, normalise
from ledgerline.llm.suffix_array import suffix_ranks
from ledgerline.llm.tokens import WordTokenizer, tokenizer_file
from ledgerline.llm.toxicity import drop_toxic, learn, score

SCHEMA = "doc_id long, text string, source string, kept boolean, n int, id long, component_id string"
WORDS = "harbour lantern copper meadow thistle anchor violet timber saddle orchard pebble ribbon marble canyon falcon".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 40)
    texts = [None, "", "", " \n ", "one", "One", "é" * 150, "ab " * 400, prose(rng, 30_000), base, base, base]
    for i in range(12):
        words = base.split(" ")
        words[i * 7] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(8)]
    texts += [prose(rng, rng.randrange(1, 90)) for _ in range(40)]
    return [(i * 3, t, rng.choice(["a", "a", "b", None]), True, i, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_groups_keep_the_largest_id(docs, rows):
    same = {}
    for doc, text, *_ in rows:
        same.setdefault(text or "", []).append(doc)
    want = {(d, max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for d in ids}
    assert {tuple(r) for r in duplicate_groups(docs).collect()} == want
    assert drop_duplicates(docs.union(docs)).count() == len(same)
    assert drop_duplicates(docs).columns == docs.columns


def repeats(rows):
    """Bytes of each document that a string of 100 bytes covers which starts earlier."""
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        cover = bytearray(len(data))
        for p in range(len(data) - 99):
            string = data[p : p + 100]
            if string in seen:
                cover[p : p + 100] = b"\1" * 100
            seen.add(string)
        out[doc] = sum(cover), hashlib.sha256(bytes(b for b, c in zip(data, cover) if not c)).hexdigest()
    return out


@pytest.mark.parametrize("crowded", [150, 2])
def test_repeated_spans_match_brute_force(spark, docs, rows, crowded):
    got = {r["doc_id"]: (sum(s["length"] for s in r["spans"]), r["kept_sha256"]) for r in repeated_text.repeated_spans(docs, crowded).collect()}
    assert got == repeats(rows)
    cut = repeated_text.drop_repeated_text(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_passages_in_many_surroundings_match_brute_force(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    phrase, passage = letters(60), letters(170)
    texts = [letters(rng.randrange(90)) + rng.choice([phrase, passage, passage[: rng.randrange(60, 170)], "ab" * rng.randrange(40, 90)]) + letters(rng.randrange(90)) for _ in range(250)]
    rows = [(i, text) for i, text in enumerate(texts)]
    want = repeats(rows)
    for most in (1, 3, 20):
        found = repeated_text.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), most).collect()
        assert {r["doc_id"]: (sum(s["length"] for s in r["spans"]), r["kept_sha256"]) for r in found} == want


def test_a_phrase_that_goes_on_repeating_makes_few_parts():
    text = b"one two three four " * 100
    prints, _, starts, n = repeated_text.runs(text, np.array([len(text)]))
    pieces = [text[start : start + abs(count) + repeated_text.LENGTH - 1] for start, count in zip(starts, n)]
    runs = pd.DataFrame({"print": prints, "doc_id": 1, "start": starts, "piece": pieces})
    for size in repeated_text.PARTS:
        parts = pd.concat(repeated_text._parts(iter([runs]), size))
        assert parts["n"].sum() == len(text) - repeated_text.LENGTH + 1
        assert len(parts) <= 20 * len(runs)  # a phrase has 19 bytes


def test_rows_that_share_an_id(spark):
    text, other = "one two three four " * 3 + "".join(map(str, range(200))), "zz" + "".join(map(str, range(90)))
    for most in (150, 0):
        twice = repeated_text.repeated_spans(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string"), most)
        assert sorted((r["doc_id"], sum(s["length"] for s in r["spans"])) for r in twice.collect()) == [(1, 0), (1, 0), (2, len(text))]
        assert repeated_text.repeated_spans(spark.createDataFrame([(1, text), (1, other), (1, ""), (0, text[50:])], "doc_id long, text string"), most).count() == 4


def test_suffix_ranks_order_suffixes():
    rng = random.Random(3)
    for _ in range(50):
        text = np.array([rng.choice([1, 1, 2, 3]) for _ in range(rng.randrange(3, 80))])
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert np.argsort(suffix_ranks(text, 5), kind="stable").tolist() == order


@pytest.mark.parametrize("words", [2, 5])
def test_near_groups_match_all_pairs(docs, rows, words):
    sets = {}
    for doc, text, *_ in rows:
        found = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    got = near_duplicate_groups(docs, words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert drop_near_duplicates(docs).columns == docs.columns


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_packing_places_every_token_once(docs, rows):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    encode = WordTokenizer(vocabulary).tokenizer
    pieces = sorted(pack(docs, vocabulary, length=64).collect(), key=lambda p: (p["doc_id"], p["start"]))
    joined: dict[int, bytes] = {}
    for piece in pieces:
        assert piece["start"] * 4 == len(joined.get(piece["doc_id"], b"")) and piece["length"] * 4 == len(piece["ids"])
        joined[piece["doc_id"]] = joined.get(piece["doc_id"], b"") + bytes(piece["ids"])
    want = {r[0]: np.array([*encode.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for r in rows}
    assert {d: zlib.crc32(b) for d, b in joined.items()} == {d: zlib.crc32(b) for d, b in want.items()}
    windows: dict[int, list] = {}
    for piece in pieces:
        windows.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    total, sizes = sum(map(len, want.values())) // 4, []
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) <= 64 and len(sizes) == -(-total // 64) and max(sizes) - min(sizes) <= 1


def test_small_sources_are_spread_over_all_windows(spark):
    rows = [(0, "one " * 60_000, "large")] + [(1 + 40 * s + i, "two " * 9, f"small{s}") for s in range(50) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), length=512).collect()
    windows = max(p["sequence_id"] for p in pieces) + 1
    for source in range(50):
        at = [p["sequence_id"] for p in pieces if 1 + 40 * source <= p["doc_id"] < 41 + 40 * source]
        quarters = [sum(4 * w // windows == q for w in at) for q in range(4)]
        assert min(quarters) >= 2, (source, quarters)


def test_packing_to_given_proportions(spark):
    rows = [(i, "word " * 99, "ab"[i % 2]) for i in range(200)] + [(1000 + i, "word " * 99, "c") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), length=100, proportions={"a": 0.6}).collect()
    assert sum(p["length"] for p in pieces) == 25_000
    first = [p for p in pieces if p["sequence_id"] < 100]
    share = sum(p["length"] for p in first if p["doc_id"] < 1000 and p["doc_id"] % 2 == 0) / sum(p["length"] for p in first)
    assert abs(share - 0.6) < 0.01
    with pytest.raises(ValueError, match="leave nothing"):
        pack(docs, tokenizer_file("word_bpe_49k.json"), proportions={"a": 1.0})


def test_word_tokenizer_equals_whole_texts():
    words, rng = WordTokenizer(tokenizer_file("word_bpe_49k.json")), random.Random(2)
    parts = ["a", "Don", "the", " ", "\n", "é", "ß", "İ", "日", "'s", ".", ",", ". ", ", ", "23", "<|endoftext|>", "_", "\x85", "Σ"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_and_spans(docs, rows):
    model = tokenizer_file("piece_bpe_32k.model")
    encoder = Encoder(model)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in encode_with_spans(docs, model).collect():
        text = texts[row["doc_id"]]
        assert list(row["ids"]) == encoder.model.encode(text)
        assert b"".join(text.encode()[a:b] for a, b in zip(row["begins"], row["ends"])) == text.encode()
    assert encoder.encode("a▁b")[2][-1] == 5


def test_compiled_character_map_equals_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    characters = CharacterMap(spec.precompiled_charsmap)
    for text in ["ﬁ ½ ㍿ Å", "  a　b ", "ｶﾞ x", "plain", ""]:
        normal, source = normalise(text, characters, trim=True, prefix=True)
        assert normal == library.normalize(text) and len(source) == len(normal.encode()) + 1


def test_licences_whole_and_by_line(spark):
    mit = LICENSES["MIT"][0]
    docs = spark.createDataFrame([(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("SUBLICENSE", "sub-license")), (2, "Text.\nreleased under the MIT licence!\nMore."), (3, None), (4, ""), (5, "The MIT License is short.")], "doc_id long, text string")
    assert {tuple(r) for r in find_licenses(docs).collect()} == {(1, "MIT", True, 0, 0), (2, "MIT", False, 1, 0)}


def test_licence_headers_of_source_files(spark):
    def comment(text: str, sign: str) -> str:
        return "\n".join(f"{sign} {line}".rstrip() for line in text.split("\n"))

    apache = next(text for text in LICENSES["Apache-2.0"] if text.startswith("Licensed under the Apache License, Version 2.0 (the"))
    free = next(text for text in LICENSES["GPL-3.0-or-later"] if text.startswith("This program is free"))
    found_in = "This source code is licensed under the MIT license found in the\nLICENSE file in the root directory of this source tree."
    docs = [
        "#!/bin/sh\n" + comment("Copyright 2020 A. Person\n\n" + apache, "#") + "\n\nset -e\n",
        "/*\n" + comment("Copyright (c) A. Person.\n\n" + found_in, " *") + "\n *\n */\nrun();\n",
        comment("tool - does things\n\n" + free, "//") + "\n\nint main() {}\n",
        comment("Copyright (c) 2021 A. Person\n\n" + LICENSES["MIT"][0], "#") + "\n\nimport os\n",
        "The license of a bar\nis a permission to sell.\n\nIt is granted by the city.",
    ]
    got = find_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["whole"]) for r in got) == [(0, "Apache-2.0", False), (1, "MIT", False), (2, "GPL-3.0-or-later", False), (3, "MIT", False)]


def test_long_licences_and_usual_notices(spark):
    folder = resources.files("ledgerline.llm") / "data" / "licenses"
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    texts = [(folder / f"{name}.txt").read_text() for name in names]
    texts += [texts[0].split("APPENDIX")[0], "# SPDX-License-Identifier: MPL-2.0\nx = 1", "This project is licensed under the GNU GPL v3 or later."]
    names += ["Apache-2.0", "MPL-2.0", "GPL-3.0-or-later"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == list(enumerate(names))


def test_licences_in_other_layouts(spark):
    mit, bsd, isc = (LICENSES[name][0] for name in ("MIT", "BSD-3-Clause", "ISC"))
    classic = bsd.replace("the copyright holder nor", "the University nor").replace("COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR")
    owner = "Copyright (c) 1999 The Example University"  # made up, as the other owners
    texts = [
        ("MIT", f"{owner}\n\n" + mit.replace("\n", " ").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")),
        ("MIT", f"MIT License {owner} " + " ".join(mit.split())),
        ("BSD-3-Clause", f"{owner}.\nAll rights reserved.\n\n{classic}"),
        ("BSD-3-Clause", f"{owner}. All rights reserved. " + " ".join(classic.split())),
        ("BSD-3-Clause", "Copyright Jane Example\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        ("ISC", "\n".join(textwrap.wrap(f"Copyright 2001-2004, Jane Example and others {isc}", 50))),
    ]
    for width in (40, 66):
        for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "GFDL-1.3-only"):
            texts.append((name, "\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in LICENSES[name][0].split("\n\n"))))
    got = find_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")).filter("whole").collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_harmless_phrases_are_learned(spark):
    words = ["rain", "road", "tree", "lamp", "song", "fish"]
    made_up = [(i, f"{words[i % 6]} you vile {words[i % 5]} person", 1) if i % 2 else (i, f"{words[i % 6]} the vile medicine {words[i % 5]}" if i % 50 == 0 else " ".join(words), 0) for i in range(2000)]
    docs, labels = spark.createDataFrame(made_up, "doc_id long, text string, toxic int").drop("toxic"), spark.createDataFrame([(r[0], r[2]) for r in made_up], "doc_id long, toxic int")
    model = learn(docs, labels)
    assert "vile medicine" in model.exceptions and "you vile" not in model.exceptions
    got = {r["doc_id"]: r["score"] for r in score(spark.createDataFrame([(1, "you vile person"), (2, "drink the vile medicine")], "doc_id long, text string"), model).collect()}
    assert got[1] >= 0.5 > got[2]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    insults = ["st0pid", "zorbag", "idiot", "pathetic"]  # made up for this test, one with a digit for a letter
    rows = []
    for i in range(900):
        words = prose(rng, 60).split(" ")
        if i % 5 == 0:
            for at in rng.sample(range(60), 3):
                words[at] = rng.choice(insults)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 600], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score(docs, learn(docs, labels)).collect()}
    right = sum((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 600)
    assert right >= 0.97 * 300 and got[1000] == got[1001] < 0.5
    assert drop_toxic(docs, labels.limit(0)).columns == docs.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert duplicate_groups(none).count() == drop_duplicates(none).count() == near_duplicate_groups(none).count() == 0
    assert repeated_text.repeated_spans(none).count() == find_licenses(none).count() == drop_toxic(none, labels).count() == 0
    assert pack(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_rows_without_an_id_pass(spark):
    docs = spark.createDataFrame([(None, "same text"), (None, "other"), (1, "same text"), (2, "same text")], "doc_id long, text string")
    assert drop_duplicates(docs).count() == 3 and drop_near_duplicates(docs).count() == 3
    assert repeated_text.drop_repeated_text(docs).where(F.col("doc_id").isNull()).count() == 2
