"""One job per operator over a folder of tables, each named for what it computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    collocations, fill_in_middle, fingerprint_join, license_scan, mixing, ngram_model, packing, quality_rules,
    quality_votes, shingle_join, token_store, url_filter, vector_search,
)
from ledgerline.llm.common import shared_path
from ledgerline.llm.tokens import tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).select("doc_id", "mix.*")


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    judged = quality_rules.judge_text(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "rules.*")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow each page's URL by host rule, else by a model learned from labelled hosts."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.label_by_terms(pages))
    return judged.select("page_id", "filter.*")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    scanned = license_scan.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", "licenses.*")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as ORC and digest what the files give back."""
    path = shared_path(spark, "token-ids")
    token_store.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.token_digests(token_store.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, lexical neighbours together."""
    return sequence_pieces(table(spark, folder, "documents"))


def sequence_pieces(documents: DataFrame) -> DataFrame:
    """The packed pieces of `documents`, their ids as a CRC-32."""
    pieces = packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_fold(folds: int):
    """The documents' fold by a hash of their id, so that every job leaves out the same rows."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = scored_documents(documents, table(spark, folder, "labels"), "score")
    return scored.select("doc_id", (document_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def scored_documents(documents: DataFrame, labels: DataFrame, into: str) -> DataFrame:
    """Score `documents` by the `quality` that `labels` gives some of them, but for those held out."""
    learned = labels.where(document_fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    labelled = quality_votes.labelled_sample(documents, learned)
    return quality_votes.score_quality(documents, quality_votes.fit_votes(labelled, documents), into)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a trigram model of nine tenths of them."""
    documents, held_out = table(spark, folder, "documents").select("doc_id", "text"), document_fold(10) == 0
    return ngram_model.score_texts(documents, ngram_model.train(documents.where(~held_out)), held_out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles."""
    return shingle_join.similar_documents(table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nearly equal SimHash fingerprints."""
    return fingerprint_join.fingerprint_groups(table(spark, folder, "documents"))


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    documents = table(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle("doc_id", "text").alias("cut"))
    restored = fill_in_middle.restore_text(F.col("cut.output"), F.col("cut.form"))
    return documents.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars",
                            F.sha2("cut.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together most firmly."""
    return collocations.collocations(table(spark, folder, "documents"))
