"""URL filter and vector search on small made-up rows."""

import numpy as np

from ledgerline.llm import url_filter, vector_search


def test_the_longest_rule_wins_and_the_model_judges_the_rest(spark):
    good = [(f"https://site{i}.example.org/en/{i}", 0.0) for i in range(60)]
    bad = [(f"http://free-bets-{i}.example.org/en/{i}?ref=x", 1.0) for i in range(60)]
    labelled = spark.createDataFrame(good + bad, "url string, blocked double")
    urls = ["http://A.Example.NET/en/1", "http://example.net/de", "http://x.org/fr/?q", "ftp://free-bets-99.example.org/en/7?ref=x",
            "https://site99.example.org/en/99", None, "no url", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_filter.judge_urls(pages, labelled).orderBy("page_id").select("filter.*").collect()
    assert [r["rule"] for r in rows] == ["example.net/en/", "net/", "org/fr/", None, None, None, None, None]
    assert [r["verdict"] for r in rows][:5] == ["allow", "block", "allow", "block", "allow"]
    assert [(r["host"], r["path"]) for r in rows][0] == ("a.example.net", "/en/1") and rows[5]["host"] == rows[6]["path"] == ""
    assert url_filter.judge_urls(pages, labelled.where("blocked = 0")).where("filter.verdict = 'block'").count() == 1
    assert url_filter.judge_urls(pages.limit(0), labelled).count() == 0


def test_a_capped_sample_keeps_the_share_of_unwanted_urls(spark):
    # All URLs look alike to the features; one in ten is unwanted.
    rows = [(f"https://site.example.org/en/{i}", float(i % 10 == 0)) for i in range(1000, 2000)]
    labelled = spark.createDataFrame(rows, "url string, blocked double")
    pages = labelled.select("url").limit(50)
    for most in (1000, 100):
        score = url_filter.judge_urls(pages, labelled, rules=url_filter.HOST_RULES[:1], most_labelled=most).agg({"filter.score": "avg"}).first()[0]
        assert 0.02 < score < 0.25


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 12)).astype("f4")
    values[100:160] = values[7]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), rows[3]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, frame.where("vec_id % 10 = 0"), tile_rows=90, tile_queries=16).toPandas()
    unit = values.astype("f8") / np.linalg.norm(values.astype("f8"), axis=1, keepdims=True)
    for query, own in found.groupby("query_id"):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        assert own.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(400), -near))[:5].tolist()
    assert found.query_id.nunique() == 40
    assert vector_search.nearest(frame.limit(0), frame.limit(0)).count() == 0
