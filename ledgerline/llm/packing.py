"""Pack documents into fixed-size training sequences, each filled with lexical neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, stored
from ledgerline.llm.components import components
from ledgerline.llm.tokens import ByteEncoder, encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Statistics(NamedTuple):
    """What ranking has to know of all documents: how many hold each id, their number and mean size."""

    found: np.ndarray
    documents: int
    mean_size: float

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - self.found[terms] + 0.5) / (self.found[terms] + 0.5))

    def weights(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, k1: float = 1.2, b: float = 0.75) -> np.ndarray:
        """BM25 weights of terms that occur `counts` times in documents of `sizes` tokens."""
        return self.rarity(terms) * counts * (k1 + 1) / (counts + k1 * (1 - b + b * sizes / self.mean_size))


def _pack_ids(ids: np.ndarray) -> bytes:
    """Ids in two bytes each where all fit, else in four; the first byte says which."""
    kind = "<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4"
    return kind[2].encode() + ids.astype(kind).tobytes()


def _unpack_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[:1].decode()}", offset=1).astype("<u4")


class ShardIndex:
    """A BM25 inverted index over the token ids of one shard, weighted by the statistics of all documents."""

    def __init__(self, documents: list[np.ndarray], statistics: Statistics):
        sizes = np.array([len(ids) for ids in documents])
        owner = np.repeat(np.arange(len(documents), dtype="i8"), sizes)
        keys, counts = np.unique(np.concatenate(documents).astype("i8") * len(documents) + owner, return_counts=True)
        terms, self.docs = np.divmod(keys, len(documents))
        self.first = np.searchsorted(terms, np.arange(terms[-1] + 2))
        self.weights = statistics.weights(terms, counts, sizes[self.docs])
        # A document is searched by every term that some other document shares.
        order = np.argsort(self.docs, kind="stable")
        order = order[np.diff(self.first)[terms[order]] > 1]
        self.query_at = np.searchsorted(self.docs[order], np.arange(len(documents) + 1))
        self.query = terms[order]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first."""
        terms = self.query[self.query_at[seed]:self.query_at[seed + 1]]
        if not len(terms):
            return np.empty(0, "i8")
        spans = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.first[terms + 1].tolist())]
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), len(unused))
        docs = np.flatnonzero(unused & (scores > 0))
        return docs[np.argsort(-scores[docs], kind="stable")]


class Packer:
    """Fills one sequence after another; an open sequence goes on with the next shard."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence, self.held = size, first_sequence, 0
        self.open: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Lay a document down, cut where sequences end; gives the pieces of finished sequences."""
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.size - self.held]
            self.open.append((doc_id, start, len(piece), piece.tobytes(), len(ids), self.sequence, self.held))
            start, self.held = start + len(piece), self.held + len(piece)
            if self.held == self.size:
                yield from self.open
                self.open, self.held, self.sequence = [], 0, self.sequence + 1

    def rest(self) -> Iterator[tuple]:
        """The last, unfilled sequence, cut into sequences of powers of two, which need no padding."""
        left, offset = self.held, 0
        room = 1 << left.bit_length() - 1 if left else 0
        for doc_id, start, length, data, total, _, _ in self.open:
            done = 0
            while done < length:
                take = min(room - offset, length - done)
                yield doc_id, start + done, take, data[4 * done:4 * (done + take)], total, self.sequence, offset
                done, offset, left = done + take, offset + take, left - take
                if offset == room and left:
                    self.sequence, offset, room = self.sequence + 1, 0, 1 << left.bit_length() - 1
        self.open, self.held = [], 0


def _pack_shard(packer: Packer, doc_ids: list, documents: list[np.ndarray], statistics: Statistics) -> Iterator[tuple]:
    index, unused = ShardIndex(documents, statistics), np.ones(len(documents), bool)
    for seed in range(len(documents)):
        if not unused[seed]:
            continue
        unused[seed] = False
        yield from packer.add(doc_ids[seed], documents[seed])
        if packer.held:
            for doc in index.neighbours(seed, unused):
                unused[doc] = False
                yield from packer.add(doc_ids[doc], documents[doc])
                if packer.held + len(documents[doc]) >= packer.size or not packer.held:
                    break


def _encoded(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Every row's `doc_id` and packed `ids`, with a number of its own as `row`."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, row = encoder(ByteEncoder, vocabulary), TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [_pack_ids(np.frombuffer(x + end, "<u4")) for x in tokenizer.encode([text or "" for text in part.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(ids))), part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())],
                                                 names=["row", "doc_id", "ids"])
                row += len(ids)

    return stored(documents.select("doc_id", "text").mapInArrow(encode, "row long, doc_id long, ids binary"), "encoded")


def _statistics(encoded: DataFrame) -> Statistics | None:
    """Count in how many documents each id occurs; the counts are as many as the vocabulary has ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, tokens = np.zeros(0, "i8"), 0, 0
        for batch in batches:
            for data in batch.column("ids").to_pylist():
                ids = _unpack_ids(data)
                rows, tokens = rows + 1, tokens + len(ids)
                if ids.max() >= len(found):
                    found = np.append(found, np.zeros(int(ids.max()) + 1 - len(found), "i8"))
                found[np.unique(ids)] += 1
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, [-1, -2])), pa.array(np.append(found[terms], [rows, tokens]))], names=["term", "n"])

    rows = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(rows.column("term").to_pylist(), rows.column("n").to_pylist()))
    documents, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    if not documents:
        return None
    found = np.zeros(max(counts) + 1, "i8")
    found[list(counts)] = list(counts.values())
    return Statistics(found, documents, tokens / documents)


def nearest_in_block(rows: np.ndarray, documents: list[tuple[np.ndarray, np.ndarray, int]],
                     statistics: Statistics) -> tuple[np.ndarray, np.ndarray]:
    """The most similar other row for each of a block, and the cosine of their BM25 weights over all terms.

    A document is its distinct terms, their counts and its size.
    """
    terms, counts = (np.concatenate([d[i] for d in documents]) for i in (0, 1))
    lengths = [len(d[0]) for d in documents]
    owner = np.repeat(np.arange(len(documents)), lengths)
    weights = statistics.weights(terms, counts, np.repeat([d[2] for d in documents], lengths))
    weights /= np.sqrt(np.bincount(owner, weights ** 2, len(documents)))[owner]
    _, place, held = np.unique(terms, return_inverse=True, return_counts=True)
    shared, column = held[place] > 1, np.cumsum(held > 1) - 1
    points = np.zeros((len(documents), int((held > 1).sum())), "f4")
    points[owner[shared], column[place[shared]]] = weights[shared]
    cosines = points @ points.T
    cosines[rows[:, None] == rows] = 0
    best = cosines.argmax(1)
    return rows[best], cosines[np.arange(len(rows)), best]


def _nearest(encoded: DataFrame, statistics: Statistics, routes: int, block: int) -> DataFrame:
    """The most similar document met by each: `row`, `other`.

    A document goes to one place for each of its `routes` rarest terms that others share. Places are
    ranges of those terms followed by the next rarer ones, so documents with a common term lie by
    what else they share, and any number of them spreads over tasks.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(statistics)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value.found
        for batch in batches:
            out = []
            for row, data in zip(batch.column("row").to_pylist(), batch.column("ids").to_pylist()):
                ids = _unpack_ids(data)
                terms, counts = np.unique(ids, return_counts=True)
                rare = terms[found[terms] > 1]
                rare = rare[np.argsort(found[rare], kind="stable")][:routes + 3].astype(">u4")
                packed = _pack_ids(terms), _pack_ids(counts), len(ids)
                out += [(rare[i:i + 4].tobytes(), row, *packed) for i in range(min(routes, len(rare)))]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                                                 names=["place", "row", "terms", "counts", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], []

        def found() -> pa.RecordBatch:
            own = np.array(rows)
            other, cosine = nearest_in_block(own, held, shared.value)
            some = cosine > 0
            return pa.RecordBatch.from_arrays([pa.array(own[some]), pa.array(other[some]), pa.array(cosine[some])], names=["row", "other", "cosine"])

        for batch in batches:
            for row, terms, counts, size in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(row)
                held.append((_unpack_ids(terms), _unpack_ids(counts), size))
                if len(rows) == block:
                    yield found()
                    rows, held = [], []
        if rows:
            yield found()

    sent = encoded.select("row", "ids").mapInArrow(send, "place binary, row long, terms binary, counts binary, size long")
    near = (sent.repartitionByRange("place", "row").sortWithinPartitions("place", "row").drop("place")
            .mapInArrow(meet, "row long, other long, cosine float"))
    return near.groupBy("row").agg(F.max(F.struct("cosine", "other")).alias("best")).select("row", F.col("best.other").alias("other"))


def pack_documents(documents: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1,
                   shard_tokens: int = 1_500_000, routes: int = 3, block: int = 512) -> DataFrame:
    """Pack all documents into sequences of `size` tokens: a row per piece of a document.

    Each whole `text` is encoded, and `end_id` follows it. Documents meet others by their `routes`
    rarest shared terms, wherever they were read, and are compared by all their terms, `block` at a
    time. Those linked to their nearest one are then brought together and indexed in shards. In a
    shard, the next unused document is the seed of a sequence, and the BM25 index gives the unused
    documents that are nearest to it in wording, which fill what the seed leaves free. Rarity always
    counts all documents. The document that crosses the end of a sequence is cut there and goes on in
    the next. Sequences are therefore full; only the last one of a task is cut into sequences of
    powers of two, so none needs padding.

    Rows have `doc_id`, `start` (ids of the document before the piece), `length`, `ids` (little-endian
    unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset` (place in the sequence).
    Null and empty texts are `end_id` alone. Repeated rows are packed each on their own. An empty
    table gives no rows. Other columns are left out.
    """
    encoded = _encoded(documents, vocabulary, end_id)
    statistics = _statistics(encoded)
    if statistics is None:
        return documents.sparkSession.createDataFrame([], PIECES)
    shared = documents.sparkSession.sparkContext.broadcast(statistics)
    nearest = stored(_nearest(encoded, statistics, routes, block), "nearest")
    groups = components(nearest.select(F.col("row").alias("a"), F.col("other").alias("b")))
    # Within a large group, a document lies by the nearest one.
    places = (nearest.join(groups.withColumnRenamed("node", "row"), "row", "left")
              .select("row", F.coalesce("root", "row").alias("root"), F.least("row", "other").alias("pair")))
    placed = encoded.join(places, "row", "left").select(
        F.coalesce("root", "row").alias("root"), F.coalesce("pair", "row").alias("pair"), "row", "doc_id", "ids")
    ordered = placed.repartitionByRange("root", "pair", "row").sortWithinPartitions("root", "pair", "row").select("doc_id", "ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, doc_ids, held, total = Packer(size, TaskContext.get().partitionId() << 36), [], [], 0

        def rows(pieces) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*pieces))
            if columns:
                types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                held.append(_unpack_ids(data))
                total += len(held[-1])
                if total >= shard_tokens:
                    yield from rows(_pack_shard(packer, doc_ids, held, shared.value))
                    doc_ids, held, total = [], [], 0
        if held:
            yield from rows(_pack_shard(packer, doc_ids, held, shared.value))
        yield from rows(packer.rest())

    return ordered.mapInArrow(pack, PIECES)
