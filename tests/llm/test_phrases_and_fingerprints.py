"""Fingerprint groups, fill-in-the-middle and phrase mining against brute-force versions. All texts are made up for the test."""

import collections
import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import collocations, fill_in_middle, fingerprint_join

ODD = [None, "", " \n\t", "one", "One two", "a b c", "x " * 40_000, "Ünï 中文 😀 's,b-C", "a\x00b  c\r\n", "cut <S> here", "<", "<P", "S>"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sample(n=150, seed=4):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["The", "of,", "and", "is.", "New\tYork", "a;b"] * 6
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(n)]
    near = [text.replace(rng.choice(text.split()), "other", 1) for text in texts for _ in range(3)]
    return ODD + texts + near + texts[:10]


@pytest.fixture(scope="module")
def documents(spark):
    langs = ["en", "de", None]
    rows = [(i, text, langs[i % 3], 0) for i, text in enumerate(sample())]
    return spark.createDataFrame([*rows, rows[40]], "doc_id long, text string, lang string, rank int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, rank int")


def groups_of(nodes, linked):
    """The smallest node that each reaches over links between any two nodes."""
    nodes, root = sorted(nodes), {}
    for start in nodes:
        if start not in root:
            root[start], open_ = start, [start]
            while open_:
                node = open_.pop()
                for other in nodes:
                    if other not in root and linked(node, other):
                        root[other] = start
                        open_.append(other)
    return root


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(documents, empty):
    rows = documents.collect()
    prints = {r["doc_id"]: simhash(r["text"]) for r in rows}
    root = groups_of(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    expected = sorted((r["doc_id"], f"{prints[r['doc_id']]:016x}", root[r["doc_id"]]) for r in rows)
    assert sorted(map(tuple, fingerprint_join.fingerprint_groups(documents).collect())) == expected
    assert len(set(root.values())) < len(root) - 10
    assert fingerprint_join.fingerprint_groups(empty).count() == 0


def test_long_texts_are_hashed_in_parts():
    text = ODD[6].encode() + b"and more"
    assert fingerprint_join.fingerprint(text, most=1000) == fingerprint_join.fingerprint(text) == simhash(text.decode())


def test_crowds_of_fingerprints_keep_every_group(spark):
    rng, prints = random.Random(3), set()
    for size in (3, 30, 400):
        for low, base in ((8, rng.getrandbits(64)), (64, rng.getrandbits(64))):
            for _ in range(size):
                value = base
                for _ in range(rng.choice([1, 2, 3, 4])):
                    value ^= 1 << rng.randrange(low) << rng.choice([0, 64 - low])
                prints.add(value)
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    links = fingerprint_join._links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    near = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2
    assert all(near(a, b) and a != b for a, b in links)
    meets = collections.defaultdict(set)
    for a, b in links:
        meets[a].add(b)
        meets[b].add(a)
    assert groups_of(signed, near) == groups_of(signed, lambda a, b: b in meets[a])


def rearranged(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_brute_force_and_can_be_restored(documents, empty):
    cut = fill_in_middle.fill_in_middle("doc_id", "text").alias("cut")
    restored = fill_in_middle.restore_text(F.col("cut.output"), F.col("cut.form")).alias("restored")
    forms = collections.Counter()
    for row in documents.select("doc_id", "text", "rank", cut).select("*", restored).collect():
        assert tuple(row["cut"]) == rearranged(row["doc_id"], row["text"] or "")
        assert row["restored"] == (row["text"] or "")
        forms[row["cut"]["form"]] += 1
    assert len(forms) == 3
    assert empty.select(cut).count() == 0


def test_units_end_where_the_pattern_says():
    rng = random.Random(7)
    for _ in range(2000):
        text = "".join(rng.choices("aZz@[`{é中😀 \n\x00\x7f", k=rng.randint(0, 30)))
        marks, ends = fill_in_middle.unit_ends(text.encode()).tobytes(), []
        for unit in re.findall(r"[A-Za-z]+|[^A-Za-z]", text):
            ends.append((ends[-1] if ends else 0) + len(unit.encode()))
        assert [k + 1 for k, mark in enumerate(marks) if mark] == ends


def firm_phrases(rows, least, top):
    f, n = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        scored = []
        for p, a in phrases.items():
            if p not in covered:
                score, _, left, right = min((10 ** 6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("most_words, group_bytes", [(1_000_000, 8 << 20), (50, 2000)])
def test_phrase_counts_do_not_depend_on_how_the_work_is_split(documents, most_words, group_bytes):
    found = collocations.phrase_counts(documents, 5, group_bytes, most_words).where("size(words) > 0").collect()
    count = collections.Counter()
    for row in documents.collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row["text"] or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update((row["lang"] or "und", *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert {(r["lang"], *r["words"]): r["f"] for r in found} == {p: c for p, c in count.items() if c >= 5}


def test_collocations_equal_brute_force(documents, empty):
    rows = [(r["lang"], r["text"]) for r in documents.collect()]
    expected = firm_phrases(rows, 10, 40)
    assert len(expected) > 100 and {len(row[2].split()) for row in expected} == {2, 3}
    assert sorted(map(tuple, collocations.collocations(documents, top=40).collect())) == expected
    assert collocations.collocations(empty).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark):
    a, left, right = 10 ** 14 + 7, 10 ** 14 + 9, 10 ** 14 + 8
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10 ** 6 * a * a // (left * right)
