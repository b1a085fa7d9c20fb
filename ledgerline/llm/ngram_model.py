"""Score texts with a trigram model kept in Elias-Fano coded, memory-mapped trie files."""

from __future__ import annotations

import json
import mmap
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import shared_path, slices
from ledgerline.llm.hashing import word_hashes

#: Hash of the token that ends a text and stands before its first word. No word holds a blank.
END = np.uint64(0x9E3779B97F4A7C15)
HALF, LOW_HALF = np.uint64(32), np.uint64(0xFFFFFFFF)
STEPS = 16  # a unit of log10 in quantised probabilities
SUMS = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: What tasks send of each shard's counts, and how it is stored. Pairs come as their distinct first
#: words, how many pairs each begins and the second words; runs of three as how many follow each pair and the third words.
COUNTS = {"words": "u8", "word_counts": "u4", "firsts": "u4", "spread": "u4", "seconds": "u4", "pair_counts": "u4",
          "follow": "u4", "thirds": "u4", "triple_counts": "u4"}


class MonotoneList:
    """An Elias-Fano coded, strictly ascending list of 64-bit numbers that finds places of values.

    The low bits of each number are packed side by side. The high bits are a unary bit list, where
    number i sets the bit at its high part plus i; the zeros in it part the numbers by high part.
    """

    def __init__(self, count: int, bits: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.count, self.bits, self.low, self.high, self.zeros = count, bits, low, high, zeros
        # Any eight bytes in a row, as one number.
        self.at = np.ndarray((max(len(low) - 7, 0),), ">u8", low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """The parts of a list: count and low bits, packed low bits, unary high bits, zeros before each word."""
        count = len(values)
        bits = int(min(56, max(0, np.log2((float(values[-1]) + 1) / count)))) if count else 0
        packed = [np.packbits(np.unpackbits(values[i:i + 65536].astype(">u8").view("u1").reshape(-1, 8), axis=1)[:, 64 - bits:])
                  for i in range(0, count, 65536)] if bits else []
        high = values >> np.uint64(bits)
        ones = np.zeros((int(high[-1]) + count + 1 + 63) // 64 * 64 if count else 64, "u1")
        ones[(high + np.arange(count, dtype="u8")).astype("i8")] = 1
        words = np.packbits(ones, bitorder="little").view("<u8")
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype("i8"))])
        return [np.array([count, bits], "i8"), np.concatenate([*packed, np.zeros(8, "u1")]), words, zeros[:-1]]

    def _zeros(self, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and bit of the zeros with these numbers."""
        word = np.searchsorted(self.zeros, nth, "right") - 1
        left, rest, place = nth - self.zeros[word], ~self.high[word], np.zeros(len(nth), "i8")
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(rest & np.uint64((1 << width) - 1)).astype("i8")
            over = left >= below
            left, place = left - below * over, place + width * over
            rest = rest >> (width * over).astype("u8")
        return word, place

    def _stretch(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the first number with each high part and of the first with a larger one.

        A zero ends the numbers of a high part, so the next zero after that of the part before ends
        its own. It mostly stands in the same word; the others are looked up.
        """
        word, place = self._zeros(np.maximum(high - 1, 0))
        begin = np.where(high > 0, word * 64 + place - high + 1, 0)
        later = (~self.high[word] >> place.astype("u8")) >> np.uint64(1)
        end = begin + np.bitwise_count((later & -later) - np.uint64(1))
        far = np.flatnonzero((later == 0) | (high == 0))
        word, place = self._zeros(high[far])
        end[far] = word * 64 + place - high[far]
        return begin, np.minimum(end, self.count)

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.bits
        return (self.at[bit >> 3].astype("u8") << (bit & 7).astype("u8")) >> np.uint64(64 - self.bits)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value in the list, -1 for those it lacks."""
        out = np.full(len(values), -1, "i8")
        if not self.count or not len(values):
            return out
        high = values >> np.uint64(self.bits)
        there = np.flatnonzero(high < np.uint64(len(self.high) * 64 - self.count))
        high = high[there].astype("i8")
        begin, end = self._stretch(high)
        if not self.bits:
            out[there] = np.where(begin < end, begin, -1)
            return out
        wanted = values[there] & np.uint64((1 << self.bits) - 1)
        low, up, open_ = begin.copy(), end.copy(), np.flatnonzero(begin < end)
        while len(open_):
            middle = (low[open_] + up[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            low[open_[less]], up[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < up[open_]]
        hit = np.flatnonzero(low < end)
        hit = hit[self._low(low[hit]) == wanted[hit]]
        out[there[hit]] = low[hit]
        return out


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, "i8")
    return keys[first], np.add.reduceat(counts[order].astype("u8"), first) if len(first) else np.empty(0, "u8")


def _quantised(shares: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(shares, 1e-15)) * STEPS), 0, 255).astype("u1")


def _level(context: np.ndarray, contexts: int, halves: np.ndarray, counts: np.ndarray, discount: float) -> list[np.ndarray]:
    """What follows each context: the share it leaves to shorter ones, its words, their discounted shares.

    A following word is stored as the context's place and its half hash, so that each context's run is
    one ascending stretch of the level. A context that nothing follows leaves all.
    """
    seen = np.bincount(context, counts, contexts)
    levels = _quantised((counts - discount) / seen[context])
    given = np.bincount(context, 10.0 ** (-levels.astype("f8") / STEPS), contexts)
    runs = (context.astype("u8") << HALF) | halves.astype("u8")
    return [_quantised(np.clip(1 - given, 1e-6, 1)), *MonotoneList.encode(runs), levels]


def build_trie(words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray,
               triples: np.ndarray, triple_counts: np.ndarray, discount: float) -> list[np.ndarray]:
    """One shard of the trie: its words with counts, what follows each word, and what follows each pair.

    `pairs` hold the half hashes of two words, `triples` the place of a pair and the third word's half hash.
    """
    heads, context = np.unique(pairs >> HALF, return_inverse=True)
    return [*MonotoneList.encode(words), counts.astype("u8"), *MonotoneList.encode(heads),
            *_level(context, len(heads), pairs & LOW_HALF, pair_counts, discount),
            *_level((triples >> HALF).astype("i8"), len(pairs), triples & LOW_HALF, triple_counts, discount)]


def write_arrays(path: str, arrays: list[np.ndarray]) -> None:
    """Write arrays to a file of any store that pyarrow opens, each on an eight-byte border."""
    head = json.dumps([[a.dtype.str, len(a)] for a in arrays]).encode()
    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(name) as out:
        out.write(len(head).to_bytes(8, "little") + head + b"\0" * (-len(head) % 8))
        for a in arrays:
            out.write(a.tobytes() + b"\0" * (-a.nbytes % 8))


def map_arrays(path: str) -> list[np.ndarray]:
    """Arrays of a file: mapped into memory where the folder is mounted, else read."""
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        with open(name, "rb") as file:
            data = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    else:
        with store.open_input_file(name) as file:
            data = memoryview(file.read_buffer())
    size = int.from_bytes(data[:8], "little")
    at, out = 8 + size + -size % 8, []
    for kind, length in json.loads(bytes(data[8:8 + size])):
        out.append(np.frombuffer(data, kind, length, at))
        at += out[-1].nbytes + -out[-1].nbytes % 8
    return out


class Shard:
    """A mapped shard of the trie."""

    def __init__(self, path: str):
        a = map_arrays(path)
        part = lambda i: MonotoneList(int(a[i][0]), int(a[i][1]), *a[i + 1:i + 4])
        self.words, self.counts, self.contexts, self.left, self.runs, self.levels = part(0), a[4], part(5), a[9], part(10), a[14]
        self.pair_left, self.pair_runs, self.pair_levels = a[15], part(16), a[20]

    def count(self, words: np.ndarray) -> np.ndarray:
        place = self.words.find(words)
        return np.where(place >= 0, self.counts[place], 0) if len(self.counts) else np.zeros(len(words), "u8")

    def shares(self, pairs: np.ndarray, heads: np.ndarray, thirds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Share of each pair's last word after its first, and the share that the first leaves to single words.

        Then the same for runs of three: `heads` tells which of the pairs begins each, `thirds` its last word.
        """
        context, pair = self.contexts.find(pairs >> HALF), np.full(len(pairs), -1, "i8")
        known = np.flatnonzero(context >= 0)
        pair[known] = self.runs.find((context[known].astype("u8") << HALF) | (pairs[known] & LOW_HALF))
        head, run = pair[heads], np.full(len(heads), -1, "i8")
        known = np.flatnonzero(head >= 0)
        run[known] = self.pair_runs.find((head[known].astype("u8") << HALF) | thirds[known])
        return (_share(self.levels, pair, 0.0), _share(self.left, context, 1.0),
                _share(self.pair_levels, run, 0.0), _share(self.pair_left, head, 1.0))


def _share(levels: np.ndarray, place: np.ndarray, unknown: float) -> np.ndarray:
    out, known = np.full(len(place), unknown), np.flatnonzero(place >= 0)
    out[known] = 10.0 ** (-levels[place[known]].astype("f8") / STEPS)
    return out


@lru_cache(maxsize=4096)
def _shard(path: str) -> Shard:
    return Shard(path)


class NgramModel(NamedTuple):
    """Where the trie's shards lie, in order of hash, and the corpus totals."""

    paths: tuple[str, ...]
    tokens: int
    types: int


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> HALF) * np.uint64(shards)) >> HALF


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts with their ends, the pairs of each with the token before, and each text's first place."""
    words, counts = word_hashes(texts)
    starts = np.cumsum(counts + 1) - counts - 1
    tokens = np.full(len(words) + len(texts), END)
    inner = np.ones(len(tokens), bool)
    inner[starts + counts] = False
    tokens[inner] = words
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return tokens, ((before >> HALF) << HALF) | (tokens >> HALF), starts


def _thirds(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the tokens with two tokens of their text before them."""
    inner = np.ones(len(pairs), bool)
    inner[starts] = False
    return np.flatnonzero(inner)


def _runs_of_equals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an ascending list, and how often each stands there."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, "i8")
    return values[first], np.diff(np.append(first, len(values)))


def train(documents: DataFrame, discount: float = 0.75, hold: int = 4_000_000, shard_bytes: int = 32 << 20) -> NgramModel:
    """Count all words, word pairs and runs of three words of every `text` and build the trie's shards from them.

    Tasks count what they read and send the counts on by range of hash, so that a shard holds a
    word's count along with all that follows it; even the commonest word sends one count a task and
    pair. Each shard becomes one file in the shared folder. There is a shard for every `shard_bytes` of
    text, and at least one for each shuffle partition, so that a shard stays small however much text there is.
    Null and empty texts hold their end token alone; an empty table gives an empty model.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // shard_bytes))
    folder = shared_path(spark, "ngrams")
    if "://" not in folder:  # a path, or Hadoop's short form of one
        folder = f"file://{folder.removeprefix('file:')}"
    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def send() -> pa.RecordBatch:
            tokens, pairs, third = map(np.concatenate, zip(*held))
            held.clear()
            bounds = lambda keys: np.searchsorted(_shard_of(keys, shards), np.arange(shards + 1, dtype="u8"))
            cut = lambda values, at: pa.array([values[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            words, word_counts = np.unique(tokens, return_counts=True)
            ends = pairs[third] & LOW_HALF
            pairs, places, pair_counts = np.unique(pairs, return_inverse=True, return_counts=True)
            firsts, spread = _runs_of_equals(pairs >> HALF)
            triples, triple_counts = np.unique((places[third - 1].astype("u8") << HALF) | ends, return_counts=True)
            follow = np.bincount((triples >> HALF).astype("i8"), minlength=len(pairs))
            by_word, by_first, by_pair = bounds(words), bounds(firsts << HALF), bounds(pairs)
            by_triple = np.append(0, np.cumsum(follow))[by_pair]
            parts = {"words": (words, by_word), "word_counts": (word_counts, by_word), "firsts": (firsts, by_first),
                     "spread": (spread, by_first), "seconds": (pairs, by_pair), "pair_counts": (pair_counts, by_pair),
                     "follow": (follow, by_pair), "thirds": (triples, by_triple), "triple_counts": (triple_counts, by_triple)}
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(shards, dtype="i4")), *(cut(parts[name][0].astype(kind), parts[name][1]) for name, kind in COUNTS.items())],
                names=["shard", *COUNTS])

        for batch in batches:
            for rows in slices(batch, "text"):
                tokens, pairs, starts = _tokens(rows.column("text").to_pylist())
                before = sum(len(own[0]) for own in held)
                held.append((tokens, pairs, _thirds(pairs, starts) + before))
                if before + len(tokens) >= hold:
                    yield send()
        if held:
            yield send()

    def build(table: pa.Table) -> pa.Table:
        gather = lambda column: np.frombuffer(b"".join(table.column(column).to_pylist()), COUNTS[column])
        words, counts = _totals(gather("words"), gather("word_counts"))
        sent_pairs = (np.repeat(gather("firsts").astype("u8"), gather("spread")) << HALF) | gather("seconds")
        pairs, pair_counts = _totals(sent_pairs, gather("pair_counts"))
        place = np.repeat(np.searchsorted(pairs, sent_pairs), gather("follow"))
        triples, triple_counts = _totals((place.astype("u8") << HALF) | gather("thirds"), gather("triple_counts"))
        path = f"{folder}/{uuid.uuid4().hex}"  # a repeated task writes a file of its own
        write_arrays(path, build_trie(words, counts, pairs, pair_counts, triples, triple_counts, discount))
        return pa.table({"shard": table.column("shard")[:1], "path": [path], "tokens": [int(counts.sum())], "types": [len(words)]})

    sent = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "shard int, " + ", ".join(f"{name} binary" for name in COUNTS))
    built = {row["shard"]: row for row in sent.groupBy("shard").applyInArrow(build, "shard int, path string, tokens long, types long").collect()}
    return NgramModel(tuple(built[s]["path"] if s in built else "" for s in range(shards)),
                      sum(row["tokens"] for row in built.values()), sum(row["types"] for row in built.values()))


def _parts(model: NgramModel, keys: np.ndarray) -> Iterator[tuple[Shard, int, int]]:
    """The shards that an ascending list of keys falls into, each with the bounds of its part."""
    bounds = np.searchsorted(_shard_of(keys, len(model.paths)), np.arange(len(model.paths) + 1, dtype="u8"))
    for path, a, b in zip(model.paths, bounds[:-1], bounds[1:]):
        if path and a < b:
            yield _shard(path), a, b


def _word_counts(model: NgramModel, tokens: np.ndarray) -> np.ndarray:
    """How often each token stands in the training texts."""
    distinct, places = np.unique(tokens, return_inverse=True)
    counts = np.zeros(len(distinct))
    for shard, a, b in _parts(model, distinct):
        counts[a:b] = shard.count(distinct[a:b])
    return counts[places]


def _after(model: NgramModel, pairs: np.ndarray, starts: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Probability of each token after the two before it, given its probability `alone`."""
    distinct, places = np.unique(pairs, return_inverse=True)
    third = _thirds(pairs, starts)
    runs, run_places = np.unique((places[third - 1].astype("u8") << HALF) | (pairs[third] & LOW_HALF), return_inverse=True)
    heads = (runs >> HALF).astype("i8")
    own, left, run_own, run_left = np.zeros(len(distinct)), np.ones(len(distinct)), np.zeros(len(runs)), np.ones(len(runs))
    for shard, a, b in _parts(model, distinct):
        c, d = np.searchsorted(heads, (a, b))
        own[a:b], left[a:b], run_own[c:d], run_left[c:d] = shard.shares(distinct[a:b], heads[c:d] - a, runs[c:d] & LOW_HALF)
    out = own[places] + left[places] * alone
    out[third] = run_own[run_places] + run_left[run_places] * out[third]
    return out


def score_texts(documents: DataFrame, model: NgramModel, held_out: Column | None = None, smoothing: float = 0.1) -> DataFrame:
    """Score every whole `text` under the model: a row per document.

    `score` is the log10 probability of the text's words and its end, each after the two words before:
    the discounted share of the three, plus what the first two leave times the discounted share of the
    last pair, plus what its first word leaves times the word's own share.
    `base_score` takes the words' own smoothed shares alone. Also `n_tokens` (with the end),
    `n_known` (those seen in training) and `train_tokens`. `held_out` is passed through.

    Null and empty texts have their end alone. Repeated rows score alike; other columns are left out.
    """
    whole = max(model.tokens + smoothing * (model.types + 1), smoothing)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 4 << 20):
                tokens, pairs, starts = _tokens(rows.column("text").to_pylist())
                counts = _word_counts(model, tokens)
                alone = (counts + smoothing) / whole
                after = _after(model, pairs, starts, alone)
                total = lambda values: np.add.reduceat(values, starts)
                sizes = np.diff(np.append(starts, len(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("held_out"), pa.array(sizes), pa.array(total((counts > 0).astype("i8"))),
                     pa.array(np.full(len(sizes), model.tokens, "i8")), pa.array(total(np.log10(alone))),
                     pa.array(total(np.log10(after)))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"),
                            (F.lit(None).cast("boolean") if held_out is None else held_out).alias("held_out")).mapInArrow(score, SUMS)
