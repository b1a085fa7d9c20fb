"""Mix the sources of a corpus to target weights, cutting each source at its exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, free_name, stored, word_count


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: `share` of all words, dealt by weight.

    `sources` has one row per source with its `source_size`. Weights repeat over the sources in code
    point order, null last. No source gives more than `most` times its size; what it can't give goes
    to the others by weight. That is one common rate `r` with target = min(weight * r, most * size):
    in ascending order of size per weight, the first source that `r` does not exhaust fixes it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                       ((F.row_number().over(order) - 1) % len(weights) + 1)).cast("double"))
    ranked = ranked.withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
    by_rate = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("ceiling").over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_rate.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rate = (F.sum("source_size").over(everything) * F.lit(float(share)) - spent) / open_weight
    fits = F.when(rate <= F.col("ceiling") / F.col("weight"), rate)
    return (ranked.withColumn("fits", fits)
            .withColumn("rate", F.max("fits").over(everything))
            .select("source", "source_size",
                    F.least(F.coalesce(F.col("weight") * F.col("rate"), F.col("ceiling")), F.col("ceiling")).alias("target")))


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's last, partial epoch ends: a key, and the share taken of the rows that hold it.

    Word counts are summed by bucket of the key first, so only the bucket that holds the cut is
    walked row by row, whatever a source's share of the rows.
    """
    bucket = F.shiftright("key", 51).cast("int")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("held"))
    sums = sums.withColumn("ahead", F.coalesce(F.sum("held").over(before), F.lit(0)))
    budget = targets.select(F.col("source").alias("of"), F.col("source_size"), "target",
                            F.round("target").cast("long").alias("words"))
    budget = budget.withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(F.lit(0)))
    budget = budget.withColumn("rest", F.col("words") - F.col("epochs") * F.col("source_size"))
    at = (sums.join(budget, F.col("source").eqNullSafe(F.col("of")))
          .where((F.col("ahead") < F.col("rest")) & (F.col("rest") <= F.col("ahead") + F.col("held")))
          .select("of", F.col("bucket").alias("in_bucket"), F.col("ahead").alias("skipped"), F.col("rest").alias("wanted")))
    keys = (sized.where("size > 0").withColumn("bucket", bucket)
            .join(at, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")))
            .groupBy("source", "key", "skipped", "wanted").agg(F.sum("size").alias("held")))
    running = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("ahead", F.col("skipped") + F.coalesce(F.sum("held").over(running), F.lit(0)))
    cut = (keys.where((F.col("ahead") < F.col("wanted")) & (F.col("wanted") <= F.col("ahead") + F.col("held")))
           .select(F.col("source").alias("cut_of"), F.col("key").alias("cut_key"),
                   ((F.col("wanted") - F.col("ahead")) / F.col("held")).alias("cut_share")))
    return (budget.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left")
            .select("of", "source_size", "target", "epochs", "cut_key", "cut_share"))


def mix_sources(documents: DataFrame, size: Column | None = None, weights: tuple[int, ...] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, into: str = "mix") -> DataFrame:
    """Add what a mix of the sources takes of each document, as the struct column `into`.

    Every document gets a hash-random key. A source gives whole epochs first; its last epoch takes
    documents in ascending order of key and ends inside the document where its budget is met. The
    struct has `size` (words of the text, or the column given), `source_size`, `target` (words wanted
    from the source) and `taken` (words the mix takes of the document, repeats counted).

    Needs `doc_id`, `text` and `source`; other columns pass through, except one named like `into`.
    A null source is a source of its own. Null and empty texts have size 0 and give nothing. Equal
    keys only arise from repeated rows, which share their part of the budget evenly. An empty table
    gives an empty result. Reruns agree, since keys depend on the rows alone.
    """
    sized = documents.withColumn(into, F.struct(
        (word_count(F.col("text")) if size is None else size).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", F.length("text")), 1).alias("key")))
    narrow = stored(sized.select("source", f"{into}.key", f"{into}.size"), "mix-sizes")
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = stored(_cuts(narrow, source_targets(sources, weights, share, most)), "mix-cuts")
    beside = free_name(sized, "_cut")
    cuts = cuts.select(F.struct("*").alias(beside))
    own, cut = F.col(into), F.col(beside)
    part = (F.when(own["key"] == cut["cut_key"], F.round(own["size"] * cut["cut_share"]).cast("long"))
            .when(own["key"] < cut["cut_key"], own["size"])
            .otherwise(F.lit(0)))
    return (sized.join(cuts, F.col("source").eqNullSafe(cut["of"]))
            .withColumn(into, F.struct(own["size"].alias("size"), cut["source_size"].alias("source_size"),
                                       cut["target"].alias("target"),
                                       (cut["epochs"] * own["size"] + part).alias("taken")))
            .drop(beside))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of `documents`: a row for each time a document is taken.

    A document that its source's budget cuts through comes with as many of its first words as the
    budget still holds.
    """
    into, to_give = free_name(documents, "_mix"), free_name(documents, "_left")
    mix = mix_sources(documents, into=into, **options)
    size, taken, left = F.col(into)["size"], F.col(into)["taken"], F.col(to_give).cast("int")
    rows = mix.withColumn(to_give, F.explode(F.when(taken > 0, F.sequence(taken, F.lit(1), -size))))
    rest = F.get(F.split(F.ltrim("text", F.lit(SPACES)), f"[{SPACES}]+", left + 1), left)
    head = F.substr("text", F.lit(1), F.length("text") - F.length(rest))
    return rows.withColumn("text", F.when(left < size, head).otherwise(F.col("text"))).select(*documents.columns)
