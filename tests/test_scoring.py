"""Scoring rules: stock health, keyword density, RFM thirds, with the stated examples."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from shoplens.operators import health, rfm, text_audit


def test_health_examples(spark):
    stock = [0, 3, 8, 15, 35, 75, 150]
    rows = [(1, i, f"item {i}", x, None, dt.datetime(2024, 1, 1)) for i, x in enumerate(stock)]
    rows.append((2, 99, None, -4, 10, dt.datetime(2024, 1, 1)))  # negative stock counts as 0
    rows.append((2, 98, "null stock", None, None, dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "shop_id long, product_id long, product_name string, current_stock int, "
                                     "reorder_level int, updated_at timestamp")
    scored = {r["product_id"]: r for r in health.health_vector(df).collect()}
    assert [scored[i]["health_score"] for i in range(7)] == [0, 12, 35, 57, 79, 100, 50]
    assert [scored[i]["health_status"] for i in range(7)] == [
        "CRISIS", "CRITICAL", "LOW", "WARNING", "HEALTHY", "OPTIMAL", "OVERSTOCK"]
    assert scored[99]["health_status"] == "CRISIS" and scored[99]["current_stock"] == -4
    assert scored[98]["reorder_level"] == 10
    well = {r["shop_id"]: r for r in health.wellness_index(health.health_vector(df)).collect()}
    assert well[1]["wellness_score"] == 47.6
    assert well[1]["interpretation"] == "Store is At Risk"
    assert well[1]["formula"] == "μ = (1/7) × Σ h_i = 47.6"


def test_a_huge_stock_count_scores_the_least(spark):
    df = spark.createDataFrame([(2_000_000_000, 10)], "current_stock int, reorder_level int")
    assert df.select(*health.score_and_status(F.col("current_stock"), F.col("reorder_level"))).first()[:] == (50, "OVERSTOCK")


def test_overstock_truncation_follows_double_arithmetic(spark):
    xs = list(range(101, 500))
    df = spark.createDataFrame([(1, x, x, 10) for x in xs], "shop_id long, product_id long, current_stock int, reorder_level int")
    score, _ = health.score_and_status(F.col("current_stock"), F.col("reorder_level"))
    got = [r[0] for r in df.orderBy("product_id").select(score).collect()]
    assert got == [max(50, 100 - int((x - 100) / 10 * 0.15 * 100)) for x in xs]


def test_density_examples(spark):
    ds = [0.3, 1.5, 3.5, 7.5, 10.2]
    df = spark.createDataFrame([(d,) for d in ds], "d double")
    score, zone, severity = text_audit.density_score(F.col("d"))
    out = df.select(score, zone, severity).collect()
    assert [r[0] for r in out] == [50, 100, 100, 40, 0]
    assert [r[1] for r in out] == ["Under-Optimized", "Sweet Spot", "Sweet Spot", "Over-Stuffed", "Keyword Spam"]


REQUEST = "request_id long, shop_id long, body_text string, keywords array<string>, remove_stopwords boolean"


def _audit(spark, body, keywords, remove=False, stop=("the", "a")):
    # Invented request rows for the test.
    req = spark.createDataFrame([(1, 7, body, keywords, remove)], REQUEST)
    return text_audit.audited(req, spark.createDataFrame([(w,) for w in stop], "word string"))


def test_overlapping_matches_and_positions(spark):
    audit = _audit(spark, "The the THE, the!", ["the the", "café", "!!", "  ", "the the the the the"])
    rows = {r["keyword_index"]: r for r in text_audit.phrase_matches(audit).collect()}
    assert rows[0]["positions"] == [0, 1, 2] and rows[0]["match_count"] == 3
    assert rows[1]["normalized_phrase"] == "caf" and rows[1]["match_count"] == 0
    assert rows[4]["match_count"] == 0  # phrase longer than the text
    assert set(rows) == {0, 1, 4}
    errors = {(r["keyword_index"], r["error"]) for r in text_audit.keyword_errors(audit).collect()}
    assert errors == {(2, "Empty keyword phrase")}
    report = text_audit.page_report(audit).collect()[0]
    assert report["keyword_count"] == 4 and report["token_count"] == 4


def test_density_of_one_match_in_eight_tokens(spark):
    audit = _audit(spark, "one two three four five six seven eight", ["five"])
    row = text_audit.keyword_density(audit).collect()[0]
    assert row["density_pct"] == 12.5


def test_request_errors(spark):
    assert text_audit.page_report(_audit(spark, "   ", ["x"])).collect()[0]["error"] == "No text provided"
    assert text_audit.page_report(_audit(spark, "words here", [])).collect()[0]["error"] == "No keywords provided"
    only_stop = _audit(spark, "the a the", ["x"], remove=True)
    assert text_audit.page_report(only_stop).collect()[0]["error"].startswith("Text contains no meaningful")


def test_rank_thirds_rule():
    # For n = 5 the thirds have sizes 2-1-2 (ntile(3) would give 2-2-1).
    def third(k, n):
        return 1 if 3 * (k - 1) < n - 1 else 2 if 3 * (k - 1) < 2 * (n - 1) else 3
    assert [third(k, 5) for k in range(1, 6)] == [1, 1, 2, 3, 3]
    assert [third(k, 3) for k in range(1, 4)] == [1, 2, 3]


def test_rfm_scores_groups_differ_by_at_most_one(spark):
    rows = [(1, f"c{i:03d}", dt.date(2024, 1, 1) + dt.timedelta(days=i % 17), i % 5 + 1, float(i % 11), i % 17 + 1)
            for i in range(100)]
    rows.append((2, "solo", dt.date(2024, 1, 1), 1, 5.0, 3))
    base = spark.createDataFrame(rows, "shop_id long, customer_id string, last_purchase date, frequency long, "
                                       "monetary double, recency_days int")
    scores = rfm.rfm_scores(base)
    counts = scores.filter("shop_id = 1").groupBy("f_score").count().collect()
    sizes = sorted(r["count"] for r in counts)
    assert sizes[-1] - sizes[0] <= 1
    solo = scores.filter("shop_id = 2").collect()[0]
    assert (solo["r_score"], solo["f_score"], solo["m_score"]) == (2, 2, 2)


def test_health_search_matching(spark):
    # Made-up stock rows: mixed case, a null name.
    rows = [(1, 1, "Maple LOAF", 3, None), (1, 2, None, 30, None), (1, 3, "Tea", 0, None), (2, 4, "loaf", 3, None)]
    df = spark.createDataFrame([(s, p, n, x, r, dt.datetime(2024, 1, 1)) for s, p, n, x, r in rows],
                               "shop_id long, product_id long, product_name string, current_stock int, "
                               "reorder_level int, updated_at timestamp")
    scored = health.health_vector(df)
    assert [r["product_id"] for r in health.health_search(scored, 1, "loaf").collect()] == [1]
    assert sorted(r["product_id"] for r in health.health_search(scored, 1, "").collect()) == [1, 2, 3]
    assert [r["product_id"] for r in health.health_search(scored, 1, "", "CRISIS").collect()] == [3]


def test_long_stop_word_list_and_overlapping_phrases(spark):
    text = "A-b a B! a b a the c " * 50 + "zz"
    keywords = ["a b a", "A", "zz", "c a", "!!", " ", "a b a the c a", None]
    requests = spark.createDataFrame([(1, 1, text, keywords, True), (2, 1, None, ["a"], True), (3, 1, "The", ["the"], False)], REQUEST)
    stops = spark.range(200_000).selectExpr("concat('w', id) AS word").union(spark.createDataFrame([("the",), ("the",)], "word string"))
    rows = text_audit.text_tokens(requests, stops).orderBy("request_id").collect()
    words = re.findall("[a-z0-9]+", text.lower())
    assert rows[0].tokens == words and rows[0].tokens_nostop == (left := [w for w in words if w != "the"])
    assert [r.nostop_count for r in rows[1:]] == [0, 0] and rows[2].tokens == ["the"]
    got = {r.keyword_index: r.positions for r in text_audit.phrase_matches(text_audit.audited(requests, stops)).filter("request_id = 1").collect()}
    phrases = {i: re.findall("[a-z0-9]+", k.lower()) for i, k in enumerate(keywords) if k}
    assert got == {i: [at for at in range(len(left)) if left[at : at + len(p)] == p] for i, p in phrases.items() if p}
