"""Classify text quality by the vote of the nearest labelled documents in a latent-semantic space."""

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices
from ledgerline.llm.hashing import word_hashes

#: Words are told apart by their hash modulo this number.
WORDS = 1 << 13
#: Kinds of byte, whose triples describe a text besides its words: letters by case, digits, blanks, line ends, stops, marks of
#: exclamation, symbols, other signs, and first and later bytes of other characters.
KINDS = 11
_KIND = np.full(256, 8, "u1")
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                b"\n\r\x0b\x0c", b".,;:", b"!?", b"#*$%&|<>")):
    _KIND[list(_bytes)] = _kind
_KIND[0x80:0xC0], _KIND[0xC0:] = 9, 10
SHAPES = KINDS ** 3 + 4


def word_counts(texts: list[bytes]) -> np.ndarray:
    """How often each text holds each hashed word."""
    words, sizes = word_hashes(texts)
    keys = np.repeat(np.arange(len(texts)), sizes) * WORDS + (words % np.uint64(WORDS)).astype("i8")
    return np.bincount(keys, minlength=len(texts) * WORDS).reshape(len(texts), WORDS).astype("f4")


def shape_vectors(texts: list[bytes]) -> np.ndarray:
    """Shares of byte kinds in each whole text, as square roots: triples of byte kinds, then repeated words and lines."""
    out = np.zeros((len(texts), SHAPES), "f4")
    for row, text in zip(out, texts):
        if not text:
            continue
        kinds = _KIND[np.frombuffer(b"\n" + text + b"\n", "u1")].astype("i2")
        triples = np.bincount((kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:], minlength=KINDS ** 3)
        words, lines = text.split(), text.split(b"\n")
        same = sum(map(eq, words, words[1:])) / max(1, len(words))
        again = 1 - len(set(lines)) / len(lines)
        row[:-4] = triples / triples.sum()
        row[-4:] = same, 1 - same, again, 1 - again
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourVote:
    """Labelled documents as points of a latent-semantic space; the nearest `k` vote on a text."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, stands_for: np.ndarray, rarity: np.ndarray,
                 size: int = 64, shape_size: int = 32, k: int = 15, block: int = 256):
        self.k, self.labels, self.stands_for = min(k, len(labels)), labels.astype("f4"), stands_for.astype("f4")
        shapes = shape_vectors(texts)
        self.rarity, self.mean = rarity.astype("f4"), shapes.mean(0)
        _, axes = np.linalg.eigh(np.cov((shapes - self.mean).T.astype("f8")))
        self.axes = np.ascontiguousarray(axes[:, ::-1][:, :shape_size], "f4")
        # Truncated SVD of the weighted words by subspace iteration.
        terms = self._blocks(texts, block)
        basis = np.random.default_rng(7).normal(size=(WORDS, size + 16)).astype("f4")
        for _ in range(5):
            basis, _ = np.linalg.qr(sum(rows.T @ (rows @ basis) for rows in terms()))
        _, _, turn = np.linalg.svd(np.vstack([rows @ basis for rows in terms()]), full_matrices=False)
        self.topics = np.ascontiguousarray(basis @ turn[:size].T, "f4")
        self.points = self._points(np.vstack([rows @ self.topics for rows in terms()]), shapes)

    def _blocks(self, texts: list[bytes], block: int) -> Callable[[], Iterator[np.ndarray]]:
        """The texts' weighted words, kept without their zeros and laid out a block of texts at a time."""
        held = []
        for at in range(0, len(texts), block):
            rows = self._terms(word_counts(texts[at:at + block]))
            places = np.flatnonzero(rows)
            held.append((len(rows), places, rows.flat[places]))

        def laid_out() -> Iterator[np.ndarray]:
            for size, places, values in held:
                rows = np.zeros((size, WORDS), "f4")
                rows.flat[places] = values
                yield rows

        return laid_out

    def _terms(self, words: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(words) * self.rarity)

    def _points(self, topics: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Topics of the words, and with half their length the shape of the text."""
        return _unit(np.hstack([_unit(topics), 0.5 * _unit((shapes - self.mean) @ self.axes)]))

    def scores(self, texts: list[bytes], block: int = 256) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by cosine and by how many documents each stands for."""
        out = np.empty(len(texts))
        for at in range(0, len(texts), block):
            part = texts[at:at + block]
            near = self._points(self._terms(word_counts(part)) @ self.topics, shape_vectors(part)) @ self.points.T
            best = np.argpartition(-near, self.k - 1, axis=1)[:, :self.k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 4 * self.stands_for[best]
            out[at:at + block] = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def word_rarity(documents: DataFrame) -> np.ndarray:
    """Weight of each hashed word by how few of all documents hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(WORDS + 1, "i8")
        for batch in batches:
            for part in slices(batch, "text"):
                words, sizes = word_hashes(part.column("text").to_pylist())
                keys = np.unique(np.repeat(np.arange(len(sizes)), sizes) * WORDS + (words % np.uint64(WORDS)).astype("i8"))
                found[:WORDS] += np.bincount(keys % WORDS, minlength=WORDS)
                found[WORDS] += len(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WORDS + 1)), pa.array(found)], names=["word", "n"])

    rows = (documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    found = np.zeros(WORDS + 1)
    found[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return np.log((1 + found[WORDS]) / (1 + found[:WORDS])) + 0.1


def fit_votes(labelled: DataFrame, documents: DataFrame | None = None, most_labelled: int = 2000) -> NeighbourVote | None:
    """Learn from `labelled` (`text`, `label` 0 or 1), at most `most_labelled` rows of either label by hash.

    Words weigh by their rarity over all `documents`, by default the labelled ones. A row's vote counts for as many rows as its label has for each one picked.
    Rows that were picked before (`labelled_sample`) are all taken. Gives None if either label is missing.
    """
    known = labelled.where("text is not null and label in (0, 1)").withColumn("label", F.col("label").cast("int"))
    if "stands_for" not in known.columns:
        known = _picked(known.select("text", "label"), "text", most_labelled)
    rows = known.select("text", "label", "stands_for").orderBy("label", F.xxhash64("text"), "text").toArrow()
    labels = rows.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return None
    texts = [text.encode() for text in rows.column("text").to_pylist()]
    return NeighbourVote(texts, labels, rows.column("stands_for").to_numpy(), word_rarity(labelled if documents is None else documents))


def labelled_sample(documents: DataFrame, labels: DataFrame, most_labelled: int = 2000) -> DataFrame:
    """`text`, `label` and `stands_for` of at most `most_labelled` documents of either label, drawn by a hash of `doc_id`.

    `labels` has `doc_id` and `label`. Only ids are joined to draw them; then the few texts are fetched.
    """
    known = documents.select("doc_id").join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
    return documents.select("doc_id", "text").join(F.broadcast(_picked(known, "doc_id", most_labelled)), "doc_id").drop("doc_id")


def _picked(known: DataFrame, key: str, most: int) -> DataFrame:
    """At most `most` rows of either label by a hash of `key`, and how many rows each `stands_for`."""
    zero, one = (known.where(F.col("label") == label).orderBy(F.xxhash64(key), key).limit(most) for label in (0, 1))
    totals = known.groupBy("label").agg(F.count("*").alias("all"))  # two rows
    return (zero.unionByName(one).join(F.broadcast(totals), "label")
            .withColumn("stands_for", F.col("all") / F.least("all", F.lit(most))).drop("all"))


def score_quality(documents: DataFrame, model: NeighbourVote | None, into: str = "quality_score") -> DataFrame:
    """Add the chance of label 1 for each whole `text`, as the double column `into`.

    The model's labelled points go to every task: their number has the bound that fitting sets.
    Null and empty texts are scored as a text without terms. Without a model every score is 0.5.
    Other columns pass through, except one named like `into`; repeated rows score alike.
    """
    kept = documents.drop(into)
    if model is None:
        return kept.withColumn(into, F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            done = []
            for at in range(0, len(batch), 256):
                part = [(text or "").encode() for text in batch.iloc[at:at + 256]]
                done.append(shared.value.scores(part))
            yield pd.Series(np.concatenate(done) if done else np.empty(0))

    return kept.withColumn(into, score("text"))
