"""Filter URLs by host rules and, where no rule fits, by gradient-boosted trees on lexical features."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, stored

#: verdict, rule: a host, then the start of a path.
HOST_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Terms in a host that mark it as unwanted, for labelling URLs to learn from.
UNWANTED_TERMS = ("casino", "poker", "bets", "betting", "adult", "porn", "xxx", "spam", "viagra", "pills", "loan", "lottery")

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "longest_label", "digit_ratio",
            "host_hyphens", "vowel_ratio", "entropy", "n_params", "has_fragment", "secure", "suffix_rate", "suffix_share")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: what follows the first `://` up to `/`, `?` or `#`, A-Z in lower case,
    then what follows up to `?` or `#`. Both are empty for null and for text without `://`."""
    cut = lambda group: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(cut(1)), cut(2)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def lexical_features(frame: DataFrame) -> DataFrame:
    """Add the lexical features of `url`, `host` and `path` as columns; suffix statistics come by join."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    part = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - part(c) * F.log2(part(c)))
    labels = F.split(host, r"\.")
    return frame.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": count(path, "/[^/]"),
        "host_labels": F.size(labels).cast("double"),
        "longest_label": F.array_max(F.transform(labels, lambda x: F.length(x))).cast("double"),
        "digit_ratio": count(url, "[0-9]") / size,
        "host_hyphens": count(host, "-"),
        "vowel_ratio": count(host, "[aeiou]") / F.greatest(F.length(host), F.lit(1)),
        "entropy": F.coalesce(entropy, F.lit(0.0)),
        "n_params": count(url, "[?&][^=&#]+="),
        "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        "secure": F.startswith(url, F.lit("https")).cast("double"),
    })


def host_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """The longest rule for the host or a parent domain whose path starts the URL's, as a struct; else null."""
    fits = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        own = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits.append(F.when(own & F.startswith(path, F.lit(slash + start)),
                           F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def label_by_terms(pages: DataFrame, terms: tuple[str, ...] = UNWANTED_TERMS) -> DataFrame:
    """Label the URLs of `pages` by unwanted terms in their host: `url`, `blocked` (0 or 1)."""
    host, _ = url_parts(F.col("url"))
    return pages.where(host != "").select("url", F.regexp_like(host, F.lit("|".join(terms))).cast("double").alias("blocked"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=HOST_RULES, most_labelled: int = 10000, trees: int = 15,
               depth: int = 4, threshold: float = 0.5, into: str = "filter") -> DataFrame:
    """Add the verdict on each `url` as the struct column `into`: `host`, `path`, `rule`, `verdict`, `score`.

    A URL gets the verdict of the longest rule that fits it; every other URL gets that of
    gradient-boosted trees, which learn from `labelled` (`url`, `blocked`) how unwanted URLs are
    built: lengths, depth, digits, hyphens, entropy, parameters and how often a host suffix is
    blocked. `score` is the trees' probability of `block`. They fit on at most `most_labelled` URLs
    of either label, picked by hash and weighted by how many of the label each stands for; suffix
    statistics count all labelled URLs.

    Needs `url`; other columns pass through, except one named like `into`. Null and odd URLs have an
    empty host and path, fit no rule and are scored like the rest. If `labelled` lacks either label,
    there is nothing to learn, and URLs without a rule are allowed with score 0. Repeated rows are
    judged alike; an empty table stays empty.
    """
    host, path = url_parts(F.col("url"))
    known = labelled.where("url is not null and blocked is not null")
    known_host, known_path = url_parts(F.col("url"))
    known = known.select("url", known_host.alias("host"), known_path.alias("path"), F.col("blocked").cast("double").alias("blocked"))
    suffixes = known.groupBy(_suffix(F.col("host")).alias("suffix")).agg(F.count("*").alias("n"), F.sum("blocked").alias("bad"))
    totals = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    parts = pages.select(F.struct("*").alias("_row"), F.col("url"), host.alias("host"), path.alias("path"))
    if not totals["n"] or totals["bad"] in (0, totals["n"]):
        scored = parts.withColumn("score", F.lit(0.0))
    else:
        mean = totals["bad"] / totals["n"]
        suffixes = suffixes.select("suffix", ((F.col("bad") + 10 * mean) / (F.col("n") + 10)).alias("suffix_rate"),
                                   F.log1p(F.col("n") / float(totals["n"])).alias("suffix_share"))
        described = lambda frame: (lexical_features(frame).withColumn("suffix", _suffix(F.col("host")))
                                   .join(suffixes, "suffix", "left").fillna({"suffix_rate": mean, "suffix_share": 0.0}))
        known_of = {0.0: totals["n"] - totals["bad"], 1.0: totals["bad"]}
        picked = [known.where(F.col("blocked") == label).orderBy(F.xxhash64("url"), "url").limit(most_labelled)
                  .withColumn("weight", F.lit(n / min(n, most_labelled))) for label, n in known_of.items()]
        sample = described(picked[0].unionByName(picked[1])).select("blocked", "weight", *FEATURES)
        # Fitting passes over this bounded table many times, so it is stored rather than described anew.
        sample = stored(sample.coalesce(2), "url-sample")
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
        learner = GBTClassifier(labelCol="blocked", weightCol="weight", featuresCol="_features", predictionCol="_predicted",
                                maxIter=trees, maxDepth=depth, seed=7)
        learner = learner.setRawPredictionCol("_raw").setProbabilityCol("_probability")
        model = learner.fit(assemble.transform(sample))
        scored = model.transform(assemble.transform(described(parts))).withColumn("score", vector_to_array("_probability")[1])
    ruled = host_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    judged = scored.withColumn("_rule", ruled).select("_row", F.struct(
        "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"), "score").alias("_filter"))
    return judged.select("_row.*", F.col("_filter")).withColumn(into, F.col("_filter")).drop("_filter")
