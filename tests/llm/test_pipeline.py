"""All stages of the corpus pipeline, one after another."""

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import shingle_join

#: Names that stages might take for columns of their own.
CLASHING = ["_quality", "_rules", "_kept", "_copies", "_cut", "_mix", "_left"]


def test_each_stage_works_on_what_the_one_before_keeps(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit(name) for name in CLASHING})
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    # Rows made up for the test: a copy of every tenth document, a document without text.
    copies = documents.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    bare = documents.limit(1).withColumns({"doc_id": F.lit(2_000_000).cast("long"), "text": F.lit(None).cast("string")})
    docs = documents.unionByName(copies).unionByName(bare).cache()
    kept = {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = docs = stage(spark, docs, folder).cache()
        if name != "packing":
            assert docs.columns == documents.columns
            assert all(r[c] == c for r in docs.select(*CLASHING).distinct().collect() for c in CLASHING)
    ids = {name: {r.doc_id for r in frame.select("doc_id").collect()} for name, frame in kept.items()}
    steps = list(ids.values())
    assert all(later <= earlier for earlier, later in zip(steps, steps[1:])) and ids["packing"] == ids["source_mix"]

    good = {i for i, quality in labels.items() if quality}
    assert len(ids["quality_classifier"] & good) > 0.9 * len(good)
    assert len(ids["quality_classifier"] & (labels.keys() - good)) < 0.2 * len(labels.keys() - good)
    assert 2_000_000 not in ids["quality_rules"]

    groups = shingle_join.similar_documents(kept["quality_rules"]).select("component_id").distinct()
    assert ids["near_duplicates"] == {r.component_id for r in groups.collect()}
    assert kept["near_duplicates"].count() == len(ids["near_duplicates"]) < len(ids["quality_rules"])

    sequences = kept["packing"].groupBy("sequence_id").agg(F.sum("length").alias("held"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r.held == r.end <= 2048 for r in sequences.collect())
