"""Join documents whose sets of word shingles are similar, with prefix filters under several token orders."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.common import free_name, slices, stored
from ledgerline.llm.components import components
from ledgerline.llm.hashing import word_hashes

ORDERS = 2  # token orders whose prefix filters are intersected
FIRSTS = 4  # orders whose first token finds a leader to compare with
CROWD = 16  # sets that one leader is compared with, about
LEADER_ROUNDS = 2
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], "u8")


class Likeness(NamedTuple):
    """Sets of shingles of `words` words link when 100 * common >= `percent` * all their shingles."""

    words: int = 5
    percent: int = 75

    def prefix(self, size: int) -> int:
        """How many first tokens of any order a set must share one of with every set like it."""
        return size + (-self.percent * size) // 100 + 1

    def short_prefix(self, size: int) -> int:
        """How many first tokens are enough for this against sets that are no smaller."""
        return size + (-2 * self.percent * size) // (100 + self.percent) + 1

    def possible(self, size: int, other_size: int, sketch: bytes, other: bytes) -> bool:
        """Whether two sets can link by their sizes and sketches, which differ in no more bits than the sets in shingles."""
        width = min(len(sketch), len(other))
        differing = (_narrowed(sketch, width) ^ _narrowed(other, width)).bit_count()
        return (100 + self.percent) * differing <= (100 - self.percent) * (size + other_size)

    def links(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def _mixed(hashes: np.ndarray, seed: int) -> np.ndarray:
    out = (hashes ^ _SEEDS[seed]) * _SEEDS[0]
    return (out ^ (out >> np.uint64(29))) * _SEEDS[1]


def shingle_sets(texts: list[bytes | None], words: int = 5) -> list[np.ndarray]:
    """Ascending 64-bit hashes of each text's distinct shingles; a shorter text is one shingle itself."""
    hashes, counts = word_hashes(texts)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), "u8")
    for k in range(words):
        rolled = rolled * _SEEDS[2] + hashes[k:k + len(rolled)]
    rolled = _mixed(rolled, 0)
    out, start = [], 0
    for count in counts.tolist():
        if count >= words:
            own = np.sort(rolled[start:start + count - words + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(np.array([xxh3_64_intdigest(hashes[start:start + count].tobytes(), count)][:count], "u8"))
        start += count
    return out


def sketch_of(shingles: np.ndarray) -> bytes:
    """Two to four bits a shingle: each tells whether an odd number of shingles fall on it."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype("i8"), minlength=bits) & 1
    return np.packbits(odd.astype("?")).tobytes()


def _narrowed(sketch: bytes, width: int) -> int:
    """A sketch as if made with `width` bytes, as a number."""
    out = 0
    for start in range(0, len(sketch), width):
        out ^= int.from_bytes(sketch[start:start + width])
    return out


def _set_id(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxh3_64_intdigest(shingles.tobytes())).view("i8")))


def _describe(documents: DataFrame, like: Likeness, hold: int = 2_000_000) -> DataFrame:
    """A row per document (`doc_id`, `n_shingles`, `set_id`, `firsts`, `sketch`), and rows of `shingle` and `seen`.

    The latter count shingles that many documents of a task share. What a task leaves out is rare
    in it, so every shingle that is common in the corpus is counted in most tasks.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        held: list[np.ndarray] = []

        def rows(doc_ids, sizes, set_ids, firsts, sketches, shingles, seen) -> pa.RecordBatch:
            longs = pa.int64()
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, longs), pa.array(sizes, longs), pa.array(set_ids, longs), pa.array(firsts, pa.list_(longs)),
                 pa.array(sketches, pa.binary()), pa.array(shingles, longs), pa.array(seen, longs)],
                names=["doc_id", "n_shingles", "set_id", "firsts", "sketch", "shingle", "seen"])

        def common() -> Iterator[pa.RecordBatch]:
            shingles, seen = np.unique(np.concatenate(held), return_counts=True)
            often = seen >= max(3, len(held) // 1000)
            none = [None] * int(often.sum())
            yield rows(none, none, none, none, none, shingles[often].view("i8"), seen[often])
            held.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text").to_pylist(), like.words)
                ids = [_set_id(s) if len(s) else None for s in sets]
                firsts = [[int(_mixed(s, k).min().view("i8")) for k in range(FIRSTS)] if len(s) else None for s in sets]
                none = [None] * len(sets)
                yield rows(part.column("doc_id"), [len(s) for s in sets], ids, firsts, [sketch_of(s) if len(s) else None for s in sets], none, none)
                for own, shingles in zip(ids, sets):
                    if own is not None and own not in known:
                        known.add(own)
                        held.append(shingles)
                if sum(map(len, held)) >= hold:
                    yield from common()
                    known.clear()
        if held:
            yield from common()

    return _texts(documents).mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, firsts array<long>, sketch binary, shingle long, seen long")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _prefixes(documents: DataFrame, like: Likeness, common: np.ndarray, levels: np.ndarray, hold: int = 2_000_000) -> DataFrame:
    """Tokens that two sets or more have in their prefix: `order_id`, `token`, `set_id`, `size`, `short`.

    `short` tells the tokens of the set's short prefix.

    Each order puts common shingles last, rarer ones first, and breaks ties by a hash of its own.
    Tasks pack the prefixes by range of token and send them on; a token stays only if it is shared.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast((common, levels))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, levels = shared.value
        known: dict[int, int] = {}
        held: list[list[np.ndarray]] = [[] for _ in range(ORDERS)]
        leading: list[list[np.ndarray]] = [[] for _ in range(ORDERS)]

        def packed() -> Iterator[pa.RecordBatch]:
            set_ids, sizes = np.array(list(known), "i8"), np.array(list(known.values()), "u4")
            for order, prefixes in enumerate(held):
                tokens, owner = np.concatenate(prefixes), np.repeat(np.arange(len(prefixes)), [len(p) for p in prefixes])
                short = np.concatenate(leading[order])
                part = (((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype("i4")
                by_part = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[by_part], np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    rows = by_part[bounds[k]:bounds[k + 1]]
                    held_in = np.bincount(owner[rows], minlength=len(set_ids))
                    full = held_in > 0
                    data = [tokens[rows], short[rows], set_ids[full], sizes[full], held_in[full].astype("u4")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([order], pa.int32()), pa.array([k], pa.int32()), *(pa.array([d.tobytes()], pa.binary()) for d in data)],
                        names=["order_id", "part", "tokens", "short", "set_ids", "sizes", "counts"])
                prefixes.clear()
                leading[order].clear()
            known.clear()

        for batch in batches:
            for rows in slices(batch, "text"):
                for shingles in shingle_sets(rows.column("text").to_pylist(), like.words):
                    if not len(shingles) or (own := _set_id(shingles)) in known:
                        continue
                    known[own] = len(shingles)
                    level = np.zeros(len(shingles), "u8")
                    if len(common):
                        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                        level = np.where(common[at] == shingles, levels[at], 0).astype("u8")
                    size, short = like.prefix(len(shingles)), like.short_prefix(len(shingles))
                    for order in range(ORDERS):
                        key = (level << np.uint64(58)) | (_mixed(shingles, order + 1) >> np.uint64(6))
                        first = np.argpartition(key, (short - 1, size - 1))[:size]
                        held[order].append(shingles[first])
                        leading[order].append(np.arange(size) < short)
                if sum(map(len, held[0])) >= hold:
                    yield from packed()
        if known:
            yield from packed()

    def shared_tokens(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        tokens, short, counts = column("tokens", "u8"), column("short", "?"), column("counts", "u4")
        set_ids, sizes = np.repeat(column("set_ids", "i8"), counts), np.repeat(column("sizes", "u4"), counts)
        order = np.lexsort((set_ids, tokens))
        tokens, short, set_ids, sizes = tokens[order], short[order], set_ids[order], sizes[order]
        once = np.ones(len(tokens), bool)  # copies of a set in several tasks count once
        once[1:] = (tokens[1:] != tokens[:-1]) | (set_ids[1:] != set_ids[:-1])
        tokens, short, set_ids, sizes = tokens[once], short[once], set_ids[once], sizes[once]
        same = tokens[1:] == tokens[:-1]
        keep = np.zeros(len(tokens), bool)
        keep[1:] |= same
        keep[:-1] |= same
        return pa.table({"order_id": pa.array(np.full(int(keep.sum()), table.column("order_id")[0].as_py(), "i4")),
                         "token": tokens[keep].view("i8"), "set_id": set_ids[keep], "size": sizes[keep].astype("i8"), "short": short[keep]})

    return (_texts(documents).mapInArrow(send, "order_id int, part int, tokens binary, short binary, set_ids binary, sizes binary, counts binary")
            .groupBy("order_id", "part").applyInArrow(shared_tokens, "order_id int, token long, set_id long, size long, short boolean"))


def _possible(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs `a`, `b` of set ids that their sketches don't refute. No pair that links is lost."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            described = zip(*(batch.column(name).to_pylist() for name in ("size", "other_size", "sketch", "other")))
            yield batch.select(["a", "b"]).filter(pa.array([like.possible(*both) for both in described], pa.bool_()))

    pairs = stored(pairs.select("a", "b"), "candidates")
    return (pairs.join(sets.select(F.col("set_id").alias("a"), "size", "sketch"), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("size").alias("other_size"), F.col("sketch").alias("other")), "b")
            .mapInArrow(check, "a long, b long"))


def _similar(pairs: DataFrame, documents: DataFrame, sets: DataFrame, like: Likeness, most_sent: int = 1_000_000,
             most_bytes: int = 6 << 20) -> DataFrame:
    """The pairs `a`, `b` of set ids that really link, by their whole texts, which travel compressed."""
    pairs = stored(pairs.select("a", "b").distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id").select("set_id", "holder")
    wanted = stored(wanted, "wanted")
    holders = wanted.select("holder").distinct()
    if holders.count() <= most_sent:  # a list of known size spares the shuffle of all texts
        holders = F.broadcast(holders)

    def opened(texts: pa.Array) -> list[np.ndarray]:
        unpack = zstandard.ZstdDecompressor().decompress
        return shingle_sets([unpack(text) for text in texts.to_pylist()], like.words)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = [text or b"" for text in rows.column("text").to_pylist()]
                ids = [_set_id(s) for s in shingle_sets(texts, like.words)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(map(pack, texts), pa.binary())], names=["set_id", "text"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 1 << 19):
                one, other = (opened(rows.column(name)) for name in ("text", "other"))
                yield rows.select(["a", "b"]).filter(pa.array([like.links(a, b) for a, b in zip(one, other)], pa.bool_()))

    texts = (_texts(documents).withColumn("holder", F.coalesce("doc_id", F.lit(-2 ** 63))).join(holders, "holder")
             .select("doc_id", "text").mapInArrow(identify, "set_id long, text binary"))
    texts = stored(texts.join(wanted.select("set_id"), "set_id").dropDuplicates(["set_id"]), "texts")
    if (texts.agg(F.sum(F.length("text"))).first()[0] or 0) <= most_bytes:
        # Few texts with many pairs among them go to every task once, instead of along with each pair.
        rows = texts.toArrow()
        shared = documents.sparkSession.sparkContext.broadcast(
            dict(zip(rows.column("set_id").to_pylist(), opened(rows.column("text")))))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = shared.value
            for batch in batches:
                pairs = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
                yield batch.filter(pa.array([like.links(held[a], held[b]) for a, b in pairs], pa.bool_()))

        return stored(pairs.repartition("a", "b").mapInArrow(look_up, "a long, b long"), "links")
    return stored(pairs.join(texts.withColumnRenamed("set_id", "a"), "a")
                  .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("other")), "b")
                  .select("a", "b", "text", "other").mapInArrow(check, "a long, b long"), "links")


def _led(sets: DataFrame, draw: int, alike) -> DataFrame:
    """Pairs of sets with a leader: sets whose first token agrees are dealt into crowds of a few, each with one.

    Every order and draw deals anew, so the members of a large group meet ever other leaders and
    grow together, though each meets only a few.
    """
    keyed = sets.select("*", F.posexplode("firsts").alias("order_id", "first"))
    sizes = keyed.groupBy("order_id", "first").agg(F.count("*").alias("members")).where("members > 1")
    cell = F.pmod(F.xxhash64(F.lit(draw), "order_id", "set_id"), F.ceil(F.col("members") / CROWD))
    dealt = keyed.join(sizes, ["order_id", "first"]).withColumn("cell", cell)
    leaders = dealt.groupBy("order_id", "first", "cell").agg(F.min(F.struct(
        F.xxhash64("set_id", F.lit(draw)).alias("lot"), "set_id", "size", "firsts", "root")).alias("to"))
    agree = F.size(F.filter(F.zip_with("firsts", "to.firsts", lambda x, y: x == y), lambda same: same))
    return (dealt.join(leaders, ["order_id", "first", "cell"])
            .where((F.col("root") != F.col("to.root")) & alike(F.col("size"), F.col("to.size")) & (agree >= 2))
            .select(F.least("set_id", "to.set_id").alias("a"), F.greatest("set_id", "to.set_id").alias("b")))


def similar_documents(documents: DataFrame, like: Likeness = Likeness(), most_common: int = 500_000) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles: a row per document.

    `n_shingles` is the size of a document's set, `component_id` the smallest `doc_id` that it
    reaches over links, itself included. No link between different sets is missed:

    1. Documents with equal sets share a set id and go on as one.
    2. Sets whose first token agrees under several orders are compared with a few leaders, so a
       group of near copies costs a few pairs a member, not one for each two of them.
    3. Any two similar sets share a token of their prefixes under every order. Pairs of sets that
       aren't grouped yet and pass this filter under all orders are compared by sketches of a few bits a
       shingle, which refute most, and the rest by their whole texts.

    The list of common shingles, at most `most_common`, only steers the orders; what it lacks costs
    time, not links. Needs `doc_id` and `text`; other columns are left out. Words are parted by ASCII
    white space, A-Z in lower case. Texts with fewer words than a shingle are one shingle. Null, empty
    and blank texts have none and link with nothing. Repeated rows stay, each with its row.
    """
    facts = stored(_describe(documents, like), "shingle-facts")
    rows = facts.where("shingle is null").select("doc_id", "n_shingles", "set_id", "firsts", "sketch")
    sets = stored(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.coalesce("doc_id", F.lit(-2 ** 63))).alias("holder"), F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("size"), F.first("firsts").alias("firsts"), F.first("sketch").alias("sketch")), "shingle-sets")
    alike = lambda a, b: 100 * F.least(a, b) >= like.percent * F.greatest(a, b)

    links, groups = None, None
    for draw in range(LEADER_ROUNDS):
        placed = sets.select("set_id", "size", "firsts", F.col("set_id").alias("root")) if groups is None else (
            sets.join(groups.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
            .select("set_id", "size", "firsts", F.coalesce("root", "set_id").alias("root")))
        found = _similar(_led(placed, draw, alike), documents, sets, like)
        links = found if links is None else links.unionByName(found)
        groups = components(links)

    common = (facts.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
              .orderBy(F.col("seen").desc(), "shingle").limit(most_common).toArrow())
    shingles, seen = common.column("shingle").to_numpy().view("u8"), common.column("seen").to_numpy()
    order = np.argsort(shingles)
    postings = stored(_prefixes(documents, like, shingles[order], np.log2(seen[order] + 1).astype("u8")), "prefixes")
    placed = postings.join(groups.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "set_id"))
    # A token whose sets are all in one group already has nothing to add.
    open_tokens = placed.groupBy("order_id", "token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    placed = stored(placed.join(open_tokens.select("order_id", "token"), ["order_id", "token"]), "open-prefixes")

    def sharing(order_id: int) -> DataFrame:
        """Pairs that share a token which leads the smaller set and is in the prefix of the larger.

        Sets that have but a common passage in common don't: the rest of the smaller one, being
        rarer, fills its short prefix.
        """
        one = placed.where((F.col("order_id") == order_id) & F.col("short")).select(
            "token", F.struct("size", "set_id").alias("small"), "root")
        other = placed.where(F.col("order_id") == order_id).select(
            "token", F.struct("size", "set_id").alias("large"), F.col("root").alias("large_root"))
        return (one.join(other, "token").where((F.col("small") < F.col("large")) & (F.col("root") != F.col("large_root"))
                                               & alike(F.col("small.size"), F.col("large.size")))
                .select(F.col("small.set_id").alias("a"), F.col("large.set_id").alias("b")).distinct())

    candidates = sharing(0)
    for order_id in range(1, ORDERS):
        candidates = candidates.join(sharing(order_id), ["a", "b"])
    found = _similar(_possible(candidates, sets, like), documents, sets, like)
    if not found.isEmpty():
        groups = components(links.unionByName(found))

    member = sets.select("set_id", "doc_id").join(groups.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    member = stored(member.withColumn("root", F.coalesce("root", "set_id")), "members")
    least = member.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "set_id")
            .join(member.join(least, "root").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def distinct_documents(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest `doc_id`.

    All columns stay. Documents without words are all kept. Of rows that repeat both `doc_id` and
    `text` one stays.
    """
    groups = stored(similar_documents(documents, like), "groups")
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count("*").alias("copies"))
    of, copies = free_name(documents, "_kept"), free_name(documents, "_copies")
    kept = kept.select(F.col("doc_id").alias(of), F.col("copies").alias(copies))
    rows = documents.join(kept, F.col("doc_id").eqNullSafe(F.col(of)))
    once = rows.where(F.col(copies) == 1).select(*documents.columns)
    if kept.where(F.col(copies) > 1).isEmpty():
        return once
    return once.unionByName(rows.where(F.col(copies) > 1).dropDuplicates(["doc_id", "text"]).select(*documents.columns))
