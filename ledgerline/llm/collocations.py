"""Mine the phrases of each language whose words occur together more often than apart.

Tasks count the runs of one to three leading words of every text suffix and route each run by its
words, so all counts of a phrase meet in one group and a very common word spreads over all of them.
There, pointers to the runs that may be frequent are sorted by three-way quicksort, word after word: the
weight of the pointers that equal the pivot is a count, and a partition too light to hold a frequent
phrase is abandoned unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.common import slices, stored

LONGEST = 3  # words of a phrase
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes over these
_BREAK = b"."
_PIECES = bytes.maketrans(BREAKS, _BREAK * len(BREAKS))
_ID_BITS = 21  # three word numbers fit one 64-bit number
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PACKED = "part int, lang string, lengths binary, words binary, runs binary, counts binary"


class _Numbers(dict):
    """Numbers words from 2 in the order they are first looked up; 0 ends a run and 1 is a break."""

    def __init__(self):
        super().__init__({b"": 0, _BREAK: 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def count_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of one to three words, a column of numbers each (0 behind a shorter run), and their counts.

    The last two words of each text only end runs that start before them.
    """
    ids, ends = np.concatenate(texts), np.cumsum([len(text) for text in texts])
    starts = len(ids) - LONGEST + 1
    within, packed, found = np.ones(len(ids), bool), np.zeros(starts, "i8"), []
    for k in range(1, LONGEST):
        within[ends - k] = False
    within = within[:starts]
    shifts = [_ID_BITS * k for k in reversed(range(LONGEST))]
    for k, shift in enumerate(shifts):
        word = ids[k:k + starts]
        within &= word != 1
        packed |= word << shift
        found.append(np.unique(packed[within], return_counts=True))
    runs = np.concatenate([run for run, _ in found])
    return np.stack([(runs >> shift) & ((1 << _ID_BITS) - 1) for shift in shifts]), np.concatenate([count for _, count in found])


def frequent_runs(keys: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of `keys` whose `counts` add up to `least` or more: a pointer to one of each, and the sum.

    A three-way quicksort of pointers. All open partitions are split at once, each by the key of its
    middle pointer; what equals it goes on with the next row of `keys`, and done with the last row it
    is one distinct column.
    """
    pointers = np.arange(keys.shape[1])
    sizes, depths = np.array([len(pointers)] if len(pointers) else [], "i8"), np.zeros(min(len(pointers), 1), "i8")
    found, sums = [], []
    while len(pointers):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        key = keys[depths[owner], pointers]
        pivot = key[np.cumsum(sizes) - (sizes + 1) // 2][owner]
        side = (key >= pivot).astype("i1") + (key > pivot)
        weights = counts[pointers]
        parts = []
        for which in range(3):
            own = side == which
            part = owner[own]
            weight = np.bincount(part, weights[own], len(sizes)).astype("i8")  # exact below 2 ** 53
            heavy = weight >= least
            stay = heavy[part]
            rest, size = pointers[own][stay], np.bincount(part[stay], minlength=len(sizes))[heavy]
            depth = depths[heavy] + (which == 1)
            if which == 1 and (done := depth == len(keys)).any():
                found.append(rest[(np.cumsum(size) - size)[done]])
                sums.append(weight[heavy][done])
                rest, size, depth = rest[np.repeat(~done, size)], size[~done], depth[~done]
            parts.append((rest, size, depth))
        pointers, sizes, depths = (np.concatenate(x) for x in zip(*parts))
    return np.concatenate([*found, np.empty(0, "i8")]), np.concatenate([*sums, np.empty(0, "i8")])


def may_be_frequent(keys: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
    """Which columns of `keys` can reach `least`: counts are added up by a hash of the column, so none that does is missed."""
    mixed = np.zeros(keys.shape[1], "u8")
    for row in keys:
        mixed = (mixed ^ row.astype("u8")) * _MIX
        mixed ^= mixed >> np.uint64(32)
    slot = (mixed & np.uint64((1 << int(2 * counts.sum()).bit_length()) - 1)).astype("i8")
    return np.bincount(slot, counts)[slot] >= least


def phrase_counts(documents: DataFrame, least: int = 10, group_bytes: int = 8 << 20, most_words: int = 2_000_000) -> DataFrame:
    """`lang`, `words` and `f`: all phrases of one to three words that occur `least` times or more in a language.

    A row with empty `words` for each language and group holds the count of all word occurrences there.
    The number of groups comes from the size of the texts, `group_bytes` of them each; a task counts
    `most_words` words at a time.
    """
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    parts = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // group_bytes

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(), {}, 0
        pack = zstandard.ZstdCompressor(1).compress

        def packed() -> Iterator[pa.RecordBatch]:
            words = pa.array(list(numbers), pa.binary())
            hashes = np.fromiter(map(xxh3_64_intdigest, numbers), "u8", len(words))
            place = np.zeros(len(words), "u4")
            for lang, texts in held.items():
                runs, counts = count_runs(texts)
                mixed = np.full(runs.shape[1], xxh3_64_intdigest(lang), "u8")
                for column in runs:
                    mixed = (mixed ^ hashes[column]) * _MIX
                    mixed ^= mixed >> np.uint64(32)
                part = ((mixed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype="u8"))
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    rows = order[bounds[k]:bounds[k + 1]]
                    own = runs[:, rows]
                    used = np.flatnonzero(np.bincount(own.ravel(), minlength=1))
                    place[used] = np.arange(len(used))
                    _, offsets, letters = words.take(pa.array(used)).buffers()
                    lengths = np.diff(np.frombuffer(offsets, "i4")[:len(used) + 1])
                    data = [lengths.tobytes(), letters[:int(lengths.sum())], place[own].tobytes(), counts[rows].astype("u4").tobytes()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), pa.array([lang]), *(pa.array([pack(x)], pa.binary()) for x in data)],
                        names=["part", "lang", "lengths", "words", "runs", "counts"])
            held.clear()

        for batch in batches:
            for some in slices(batch, "text"):
                for lang, text in zip(some.column("lang").to_pylist(), some.column("text").to_pylist()):
                    words = (text or b"").lower().translate(_PIECES).replace(_BREAK, b" . ").split() + [_BREAK] * (LONGEST - 1)
                    for start in range(0, len(words) - LONGEST + 1, most_words):
                        part = words[start:start + most_words + LONGEST - 1]
                        if held and size + len(part) > most_words:
                            yield from packed()
                            numbers, size = _Numbers(), 0
                        held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, part), "i8", len(part)))
                        size += len(part)
        if held:
            yield from packed()

    def merge(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        column = lambda name: [unpack(data) for data in table.column(name).to_pylist()]
        lengths = [np.frombuffer(data, "i4") for data in column("lengths")]
        offsets = np.cumsum(np.concatenate([[0, 0], *lengths]))  # the first word is the empty one, so that it is number 0
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(column("words")))]).dictionary_encode()
        numbers, words = words.indices.to_numpy(), words.dictionary
        langs, keys, counts, start = {}, [], [], 1
        for lang, length, runs, count in zip(table.column("lang").to_pylist(), lengths, column("runs"), column("counts")):
            run = numbers[start:start + len(length)][np.frombuffer(runs, "u4")].reshape(LONGEST, -1)
            keys.append(np.concatenate([np.full((1, run.shape[1]), langs.setdefault(lang, len(langs)), "i4"), run]))
            counts.append(np.frombuffer(count, "u4").astype("i8"))
            start += len(length)
        keys, counts = np.concatenate(keys, axis=1), np.concatenate(counts)
        single = keys[2] == 0
        total = np.bincount(keys[0][single], counts[single], len(langs)).astype("i8")
        likely = np.flatnonzero(may_be_frequent(keys, counts, least))
        at, f = frequent_runs(keys[:, likely], counts[likely], least)
        rows = likely[at]
        names = np.array(list(langs), object)
        runs = keys[1:, rows].T
        ends = np.cumsum(np.concatenate([np.zeros(len(names) + 1, "i4"), np.count_nonzero(runs, axis=1)]), dtype="i4")
        phrases = pa.ListArray.from_arrays(pa.array(ends), words.take(pa.array(runs[runs != 0])).cast(pa.binary()).cast(pa.string()))
        return pa.table({"lang": pa.array([*names, *names[keys[0][rows]]], pa.string()),
                         "words": phrases,
                         "f": np.concatenate([total, f])})

    return rows.mapInArrow(send, _PACKED).groupBy("part").applyInArrow(merge, "lang string, words array<string>, f long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10 ** 15."""
    wide = lambda count: count.cast("decimal(15,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """Each language's `top` phrases of two or three words by how firmly they hold together.

    Gives `lang`, `rank` (from 1), `phrase`, `a` (how often it occurs), `l` and `r` (how often its two
    parts do), `n` (all words of the language) and `score`, floor(1000000 * a * a / (l * r)), for the
    cut into two parts that scores lowest. Of equal cuts the first counts; equal phrases rank by `a`,
    then by their bytes. Phrases that occur less than `least` times don't count, and one that lies
    inside a longer phrase is left out if that makes up `covered_percent` of it or more.

    Needs `lang` and `text`; other columns are left out. A-Z are lower-cased. Words are parted by
    spaces and tabs; no phrase crosses punctuation or a line's end. A null `lang` counts as `und`,
    null texts as empty. Repeated rows count each time. Without frequent phrases there are no rows.
    """
    found = stored(phrase_counts(documents, least), "phrase-counts")
    joined = lambda start, length: F.concat_ws(" ", F.slice("words", start, length))
    length, phrase = F.size("words"), F.concat_ws(" ", "words")
    known = found.where(length > 0)
    longer = known.where(length > 1)

    cuts = longer.select("lang", phrase.alias("phrase"), F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, length).alias("right"))
    part = lambda side, count: known.select("lang", phrase.alias(side), F.col("f").alias(count))
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")))

    inner = (longer.where(length > 2).select("lang", "f", F.explode(F.array(joined(F.lit(1), length - 1), joined(F.lit(2), length - 1))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("f").alias("longest")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    totals = found.where(length == 0).groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
