"""Corpus operators on texts against brute-force versions. All texts are made up for the test."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import license_scan, mixing, ngram_model, packing, quality_rules, quality_votes, shingle_join, token_store
from ledgerline.llm.tokens import ByteEncoder, WordEncoder, tokenizer_file

ODD = [None, "", " \n\t", "one", "a b c d e", "x " * 3000, "Ünï 中文 😀 's <|endoftext|>", "a\x00b  c\r\n"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample(n=60, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "and", "is"] * 20
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    near = []
    for text in texts[:20]:
        parts = text.split()
        for _ in range(len(parts) // 40 + rng.randint(0, 3)):
            parts[rng.randrange(len(parts))] = "changed"
        near.append(" ".join(parts))
    return ODD + texts + near + texts[:5]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "clash") for i, text in enumerate(sample())]
    return spark.createDataFrame([*rows, rows[12]], "doc_id long, text string, source string, n_words string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, n_words string")


@pytest.mark.parametrize("kind, name", [(WordEncoder, "word_bpe_49k.json"), (ByteEncoder, "byte_bpe_50k.json")])
def test_ids_equal_those_of_the_tokenizer(kind, name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(5)
    signs = list("aAbZ.,'_-5²½Ⅷ \t\n\r\x1c\xa0​é́ßİΣ中😀\x00") + ["'s", "'ll", "  ", "The", "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(3000)]
    expected = [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert kind(tokenizer_file(name)).encode(texts) == expected
    assert kind(tokenizer_file(name), most=50).encode(texts) == expected


def test_token_files_give_back_all_ids(spark, documents, empty, scratch):
    path = os.path.join(scratch, "tokens")
    token_store.write_tokens(documents, path, tokenizer_file("word_bpe_49k.json"))
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    start = 0
    expected = []
    for row in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        ids = [*whole.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], start, len(ids), ids))
        start += len(ids)
    found = [tuple(r) for r in token_store.read_tokens(spark, path).orderBy("start").collect()]
    assert found == expected
    assert token_store.read_tokens(spark, path, [12]).count() == 2
    token_store.write_tokens(empty, path + "-none", tokenizer_file("word_bpe_49k.json"))
    assert token_store.read_tokens(spark, path + "-none").count() == 0


def test_packing_loses_no_token_and_fills_sequences(documents, empty):
    pieces = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), size=256).toPandas()
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for doc_id, own in pieces[pieces.doc_id != 12].groupby("doc_id"):
        ids = np.array([*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(own.sort_values("start").ids) == ids.tobytes()
    assert set(pieces.doc_id) == set(texts)
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all()
        assert own.length.sum().bit_count() == 1 and own.length.sum() <= 256
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_packing_brings_neighbours_together_from_all_partitions(spark):
    rng = random.Random(4)
    common = ["the", "house", "near", "a", "river", "and", "we", "walk", "home", "again"]
    themes = [["".join(rng.choices("bcdfgklmnprst", k=6)) for _ in range(12)] for _ in range(60)]
    # The two documents of a theme are read by different tasks. A sequence has room for about two, and
    # one that fills up what another pair leaves free is parted from its own.
    rows = [(half * 60 + i, " ".join(rng.choices(common, k=30) + rng.sample(theme, 10)))
            for half in (0, 1) for i, theme in enumerate(themes)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "doc_id long, text string")
    pieces = packing.pack_documents(frame, tokenizer_file("byte_bpe_50k.json"), size=128, shard_tokens=600).toPandas()
    held = pieces.groupby("doc_id").sequence_id.agg(set)
    assert sum(bool(held[i] & held[60 + i]) for i in range(60)) > 40


def components(texts):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])
            for w in ((text or "").encode().lower().split() for text in texts)]
    root = list(range(len(sets)))
    for _ in sets:
        before = list(root)
        for i, a in enumerate(sets):
            for j in range(i):
                if a and root[i] != root[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    low = min(root[i], root[j])
                    root = [low if r in (root[i], root[j]) else r for r in root]
        if root == before:
            break
    return {(i, len(sets[i]), root[i]) for i in range(len(sets))}


@pytest.mark.parametrize("most_bytes", [1 << 24, -1])
def test_near_duplicates_equal_brute_force(documents, empty, monkeypatch, most_bytes):
    similar = shingle_join._similar
    monkeypatch.setattr(shingle_join, "_similar", lambda *a: similar(*a, most_bytes=most_bytes))
    texts = [r["text"] for r in sorted(set(documents.select("doc_id", "text").collect()), key=lambda r: r["doc_id"])]
    found = shingle_join.similar_documents(documents).collect()
    assert len(found) == documents.count() and set(map(tuple, found)) == components(texts)
    if most_bytes > 0:
        kept = shingle_join.distinct_documents(documents)
        assert kept.columns == documents.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in components(texts)})
        assert shingle_join.similar_documents(empty).count() == 0


def test_texts_just_under_the_limit_are_refuted_without_comparing_them(spark, monkeypatch):
    rng, words, texts = random.Random(5), [f"w{i}" for i in range(200)], []
    for copy in range(40):  # any two share about 66 % of their shingles
        parts = list(words)
        for k in range(4):
            parts[50 * k + rng.randint(5, 44)] = f"own{copy}-{k}"
        texts.append((copy, " ".join(parts)))
    compared, similar = [], shingle_join._similar

    def counted(pairs, *others):
        compared.append(pairs.distinct().count())
        return similar(pairs, *others)

    monkeypatch.setattr(shingle_join, "_similar", counted)
    groups = shingle_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert set(map(tuple, groups)) == components([text for _, text in texts])
    assert compared[-1] < 100  # of 780 pairs


def test_sketches_refute_no_sets_that_link():
    rng, like = np.random.default_rng(3), shingle_join.Likeness()
    for size in (1, 4, 40, 63, 64, 65, 500, 2000):
        one = np.unique(rng.integers(0, 1 << 63, size, "u8"))
        for lost, added in ((0, 0), (size // 4, 0), (0, size // 3), (size // 8, size // 8), (size // 7, size // 7)):
            other = np.union1d(one[lost:], rng.integers(0, 1 << 63, added, "u8"))
            sketches = shingle_join.sketch_of(one), shingle_join.sketch_of(other)
            assert like.possible(len(one), len(other), *sketches) or not like.links(one, other)
        far = np.unique(rng.integers(0, 1 << 63, size, "u8"))
        assert size < 40 or not like.possible(size, size, shingle_join.sketch_of(one), shingle_join.sketch_of(far))


def test_mix_meets_every_budget(documents, empty):
    mix = mixing.mix_sources(documents).select("doc_id", "source", "mix.*")
    rows = mix.toPandas()
    sizes = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in documents.collect()}
    assert [sizes[i] for i in rows.doc_id] == rows["size"].tolist() and (rows.taken <= 2 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (by_source["size"] == by_source.source_size).all() and (abs(by_source.taken - by_source.target) <= 2).all()
    assert math.isclose(by_source.target.sum(), 1.5 * by_source["size"].sum())
    assert sorted(map(tuple, mix.collect()), key=str) == sorted(map(tuple, mix.collect()), key=str)
    words = sum(len(WORD.findall(r["text"] or "")) for r in mixing.mixed_documents(documents).collect())
    assert words == rows.taken.sum()
    assert mixing.mix_sources(empty).count() == 0


def test_rules_measure_whole_texts(documents, empty):
    def measures(text):
        words, text = WORD.findall(text or ""), text or ""
        seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    judged = quality_rules.judge_text(documents)
    names = [f"rules.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    for row in judged.select("text", *names, "rules.base_failed").collect():
        expected = measures(row["text"])
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert judged.where("rules.kept").count() <= judged.where("not rules.base_failed").count()
    assert quality_rules.judge_text(empty).count() == 0


def test_licences_are_found_where_they_stand(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "Use it under the MIT license; cc by-nc.", "nothing here", None,
             "This is licensed under the GNU General Public License v3", "smith license"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id")
    found = [tuple(r) for r in rows.select("licenses.n_base", "licenses.first_word", "licenses.last_word", "licenses.labels").collect()]
    assert found == [(1, 3, 3, "apache-2"), (2, 2, 6, "cc-by-nc,mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, "gpl-3"), (0, None, None, "")]


def test_licences_are_found_by_notice_url_id_and_passage(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "mit",
        "Licensed under MIT or Apache-2.0": "apache-2,mit",
        "This is MIT licensed.": "mit",
        "License: BSD-3-Clause": "bsd-3",
        "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
        "Apache License, 2-clause BSD license": "bsd-2",
        "GNU General Public License as published by the Free Software Foundation, either version 2 of": "gpl-2",
        "A driving license, and a talk at MIT about the Apache people": "",
        "Released under MIT.": "mit",
        "Distributed under Apache-2.0": "apache-2",
        "Available under the ODbL": "odbl-1",
    }
    rows = license_scan.scan_licenses(spark.createDataFrame([(text,) for text in expected], "text string"))
    assert {r["text"]: r["labels"] for r in rows.select("text", "licenses.labels").collect()} == expected


def shortest_match(pattern):
    """The shortest text of a rule's pattern, taking the first of alternatives."""
    def of(parts):
        out = ""
        for kind, value in parts:
            name = str(kind)
            if name == "LITERAL":
                out += chr(value)
            elif name == "IN":
                out += "w" if str(value[0][0]) == "NEGATE" else of(value[:1])
            elif name == "RANGE":
                out += chr(value[0])
            elif name in ("MAX_REPEAT", "MIN_REPEAT"):
                out += of(value[2]) * value[0]
            elif name == "NOT_LITERAL":
                out += "w"
            elif name == "SUBPATTERN":
                out += of(value[3])
            elif name == "BRANCH":
                out += of(value[1][0])
        return out

    return of(re._parser.parse(pattern))


def test_every_signature_gives_its_label(spark):
    named = [(label, f"Text {shortest_match(pattern)}.") for table in (license_scan.LICENCES, license_scan.PASSAGES)
             for label, _, pattern in license_scan._table(table)]
    named += [(label, f"Released under {shortest_match(pattern)}.") for label, _, pattern in license_scan._table(license_scan.SHORT_NAMES)]
    rows = license_scan.scan_licenses(spark.createDataFrame(named, "label string, text string").repartition(8)).collect()
    assert len(rows) == len(named) > 100
    assert [(r["label"], r["text"], r["licenses"]["labels"]) for r in rows if r["label"] not in r["licenses"]["labels"].split(",")] == []


def test_model_scores_equal_counts(documents, empty):
    model = ngram_model.train(documents)
    tokens = [[*(r["text"] or "").encode().lower().split(), b" "] for r in documents.collect()]
    counts = collections.Counter(t for own in tokens for t in own)
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    scored = ngram_model.score_texts(documents, model).toPandas()
    for row in scored.itertuples():
        own = [*(texts[row.doc_id] or "").encode().lower().split(), b" "]
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 0.1) / whole) for t in own), abs_tol=1e-6)
    assert scored.score.sum() > scored.base_score.sum()
    assert ngram_model.score_texts(documents, ngram_model.train(empty)).count() == documents.count()


def test_model_shares_follow_counts_of_one_two_and_three_words(spark):
    texts = ["a b c", "a b c", "a b d", "x b e", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    runs = [collections.Counter() for _ in range(3)]
    for text in texts:
        own = [" ", *text.split(), " "]
        for n in range(3):
            runs[n].update(tuple(own[i - n:i + 1]) for i in range(max(n, 1), len(own)))
    whole = sum(runs[0].values()) + 0.1 * (len(runs[0]) + 1)

    def share(context, word):
        if not context:
            return (runs[0][word,] + 0.1) / whole
        follow = {run[-1]: n for run, n in runs[len(context)].items() if run[:-1] == context}
        seen = sum(follow.values())
        own = (follow[word] - 0.75) / seen if word in follow else 0
        return own + (0.75 * len(follow) / seen if seen else 1) * share(context[1:], word)

    for row in ngram_model.score_texts(frame, ngram_model.train(frame)).collect():
        own = [" ", *texts[row["doc_id"]].split(), " "]
        expected = sum(math.log10(share(tuple(own[max(0, i - 2):i]), own[i])) for i in range(1, len(own)))
        # Shares are stored in steps of a sixteenth of a power of ten.
        assert math.isclose(row["score"], expected, abs_tol=0.05 * len(own))


def test_sorted_lists_find_what_they_hold():
    rng = np.random.default_rng(1)
    for count, top in ((0, 9), (1, 2 ** 63), (900, 1000), (5000, 2 ** 64 - 1)):
        values = np.unique(rng.integers(0, top, count, dtype="u8"))
        head, *parts = ngram_model.MonotoneList.encode(values)
        asked = np.concatenate([values, rng.integers(0, top, 500, dtype="u8")])
        place = {v: i for i, v in enumerate(values.tolist())}
        assert ngram_model.MonotoneList(*map(int, head), *parts).find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]


def test_votes_tell_held_out_junk_from_prose(spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choices(["the", "house", "stands", "near", "a", "river", "and", "we", "walk"], k=60)) + "."
    junk = lambda: " ".join(w.upper() + "!!" for w in prose().split())
    rows = [(i, (junk if i % 2 else prose)(), 1 - i % 2) for i in range(200)]
    frame = spark.createDataFrame([*rows, (-1, None, None), (-2, "", None)], "doc_id int, text string, label int")
    model = quality_votes.fit_votes(frame.where("doc_id < 100"))
    scored = quality_votes.score_quality(frame, model, "score")
    assert scored.where("score is null or score not between 0 and 1").count() == 0
    assert scored.where("doc_id >= 100 and (score >= 0.5) != (label = 1)").count() == 0
    assert quality_votes.fit_votes(frame.where("label = 1")) is None


def test_votes_of_a_capped_sample_keep_the_share_of_labels(spark):
    # Texts of both labels look alike; one in ten is labelled bad.
    rng = random.Random(6)
    rows = [(" ".join(rng.choices(["the", "house", "stands", "near", "a", "river"], k=60)), int(i % 10 > 0)) for i in range(1000)]
    frame = spark.createDataFrame(rows, "text string, label int")
    for most in (1000, 100):
        model = quality_votes.fit_votes(frame, most_labelled=most)
        assert quality_votes.score_quality(frame, model, "score").agg({"score": "avg"}).first()[0] > 0.8


def test_votes_tell_texts_apart_by_their_words(spark):
    # Both kinds have the same letters' case, word lengths and stops.
    rng = random.Random(8)
    kinds = ["house river stone field cloud".split(), "pills offer bonus prize deals".split()]
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=40)) + ".", 1 - i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, label int")
    scored = quality_votes.score_quality(frame, quality_votes.fit_votes(frame.where("doc_id < 100"), frame), "score")
    assert scored.where("doc_id >= 100 and (score >= 0.5) != (label = 1)").count() == 0
