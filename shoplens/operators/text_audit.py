"""Keyword-density audit of texts: tokens, phrase matches, density scores, page health.

Texts are tokenised where they are read, and their words are joined with the
stop-word table. Then every request is one row again, and its phrases are matched
inside it with higher-order functions. The page score is an average over the
request's keyword results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import is_blank, round_half_even, safe_div, trunc_int

TOKEN_PATTERN = "[a-z0-9]+"

NO_TEXT = "No text provided"
NO_KEYWORDS = "No keywords provided"
NO_WORDS = "Text contains no meaningful words after normalization"
EMPTY_PHRASE = "Empty keyword phrase"

# Page health bands by lower bound of the mean keyword score.
PAGE_BANDS = [(90, "Excellent"), (70, "Good"), (50, "Needs Work")]
PAGE_ELSE = "Poor"


def tokens_of(text: Column) -> Column:
    """Lower-case, keep runs of a-z and 0-9 as tokens (everything else separates)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _searched_rows(requests: DataFrame, stop_words: DataFrame, keep: list[Column | str]) -> DataFrame:
    """``keep`` and the words of each text, ``tokens``, and those that are no stop words, ``tokens_nostop``.

    Words are compared with the stop-word table in a join, so that list may have any
    length. A text's words come together again in their order; only words are shuffled.
    """
    texts = requests.select(F.monotonically_increasing_id().alias("_row"), *keep, tokens_of(F.col("body_text")).alias("_words"))
    words = texts.select("*", F.posexplode_outer("_words").alias("_at", "_word")).drop("_words")
    stops = stop_words.select(F.col("word").alias("_word")).distinct().withColumn("_stop", F.lit(True))
    kept = [c for c in words.columns if c not in ("_at", "_word")]
    listed = words.join(stops, "_word", "left").groupBy(*kept).agg(
        F.sort_array(F.collect_list(F.when(F.col("_at").isNotNull(), F.struct("_at", "_word", F.col("_stop").isNull().alias("_counts"))))).alias("_words")
    )
    return listed.select(
        *kept[1:], F.transform("_words", lambda w: w["_word"]).alias("tokens"),
        F.transform(F.filter("_words", lambda w: w["_counts"]), lambda w: w["_word"]).alias("tokens_nostop"),
    )


def text_tokens(requests: DataFrame, stop_words: DataFrame) -> DataFrame:
    return _searched_rows(requests, stop_words, ["request_id"]).select(
        "request_id", "tokens", F.size("tokens").alias("token_count"), "tokens_nostop",
        F.size("tokens_nostop").alias("nostop_count"),
    )


def request_error(blank: Column, keywords: Column, searched: Column) -> Column:
    return (
        F.when(blank, NO_TEXT)
        .when(F.coalesce(F.size(keywords), F.lit(0)) <= 0, NO_KEYWORDS)
        .when(F.size(searched) == 0, NO_WORDS)
    )


def phrase_starts(tokens: Column, phrases: Column) -> Column:
    """Where in the text each phrase may begin: 0-based places of the phrases' first words, as (at, word)."""
    first = F.transform(phrases, lambda p: F.get(p, F.lit(0)))
    return F.filter(F.transform(tokens, lambda word, at: F.struct(at.alias("at"), word.alias("word"))), lambda t: F.array_contains(first, t["word"]))


def match_positions(tokens: Column, starts: Column, phrase: Column) -> Column:
    """0-based places i among ``starts`` where tokens[i .. i+n-1] equal the phrase; overlaps count."""
    found = F.filter(starts, lambda t: (t["word"] == F.get(phrase, F.lit(0))) & (F.slice(tokens, t["at"] + 1, F.size(phrase)) == phrase))
    return F.transform(found, lambda t: t["at"])


def density_score(d: Column) -> tuple[Column, Column, Column]:
    """(score, zone, severity) of a rounded density percentage."""
    over = F.greatest(F.lit(0), trunc_int(F.lit(100.0) - (d - F.lit(3.5)) * 15))
    score = F.when(d < 1, 50).when(d <= 3.5, 100).otherwise(over)
    zone = (
        F.when(d < 1, "Under-Optimized").when(d <= 3.5, "Sweet Spot")
        .when(over >= 70, "Mildly Over-Stuffed").when(over >= 40, "Over-Stuffed").otherwise("Keyword Spam")
    )
    severity = (
        F.when(d < 1, "low").when(d <= 3.5, "none")
        .when(over >= 70, "medium").when(over >= 40, "high").otherwise("critical")
    )
    return score.cast("int"), zone, severity


def audited(requests: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per request with its searched tokens and its request-level error."""
    blank, length = is_blank("body_text").alias("_blank"), F.length("body_text").cast("int").alias("char_count")
    rows = _searched_rows(requests, stop_words, ["request_id", "shop_id", "keywords", "remove_stopwords", blank, length])
    searched = F.when(F.col("remove_stopwords"), F.col("tokens_nostop")).otherwise(F.col("tokens"))
    base = rows.select("request_id", "shop_id", "keywords", "char_count", "_blank", searched.alias("_searched"))
    return base.withColumn("error", request_error(F.col("_blank"), F.col("keywords"), F.col("_searched"))).drop("_blank")


def keyword_results(audit: DataFrame) -> DataFrame:
    """One row per keyword of every request, plus one row for a request without any.

    Each row carries its request's error, character and token counts, so every
    audit output can be derived from this compact table. A text is searched once for
    the first words of all its keywords; a keyword then looks at those places only,
    before the keywords become rows, so no row but the request's holds the words.
    """
    keywords = F.when(F.col("error").isNull(), F.col("keywords"))
    rows = audit.select(
        "request_id", "shop_id", "error", "_searched", "char_count", F.size("_searched").cast("int").alias("token_count"),
        keywords.alias("_keywords"), F.transform(keywords, lambda k: F.coalesce(tokens_of(k), F.array().cast("array<string>"))).alias("_phrases"),
    )
    rows = rows.withColumn("_starts", phrase_starts(F.col("_searched"), F.col("_phrases")))
    found = F.transform("_phrases", lambda p, i: F.struct(
        F.get("_keywords", i).alias("keyword"), p.alias("phrase"), match_positions(F.col("_searched"), F.col("_starts"), p).alias("positions")
    ))
    rows = rows.select("request_id", "shop_id", "error", "char_count", "token_count", F.posexplode_outer(found).alias("keyword_index", "_found"))
    rows = rows.select(*rows.columns[:-1], "_found.*")
    count = F.size("positions")
    rows = rows.select(
        "request_id", "shop_id", "error", "char_count", "token_count",
        F.col("keyword_index").cast("int").alias("keyword_index"), "keyword",
        (F.col("keyword").isNotNull() & is_blank("keyword")).alias("blank"),
        (F.size("phrase") == 0).alias("empty_phrase"),
        F.array_join("phrase", " ").alias("normalized_phrase"),
        F.size("phrase").cast("int").alias("n_gram_size"),
        count.cast("int").alias("match_count"), "positions",
        F.col("token_count").alias("tokens_searched"),
        round_half_even(safe_div(count, F.col("token_count")) * 100, 4).alias("density_pct"),
    )
    score, zone, severity = density_score(F.col("density_pct"))
    return rows.withColumns({"score": score, "zone": zone, "severity": severity})


def _keywords_of(results: DataFrame) -> DataFrame:
    return results.filter(F.col("error").isNull() & F.col("keyword").isNotNull())


def _scored_keywords(results: DataFrame) -> DataFrame:
    return _keywords_of(results).filter(~F.col("blank") & ~F.col("empty_phrase"))


def phrase_matches(audit: DataFrame, results: DataFrame | None = None) -> DataFrame:
    results = keyword_results(audit) if results is None else results
    return _scored_keywords(results).select(
        "request_id", "keyword_index", "keyword", "normalized_phrase", "n_gram_size", "match_count",
        "positions", "tokens_searched",
    )


def keyword_density(audit: DataFrame, results: DataFrame | None = None) -> DataFrame:
    results = keyword_results(audit) if results is None else results
    explain = F.format_string(
        "%d matches of '%s' in %d words: density %.4f%% is %s", F.col("match_count"),
        F.col("normalized_phrase"), F.col("tokens_searched"), F.col("density_pct"), F.col("zone"),
    )
    return _scored_keywords(results).select(
        "request_id", "keyword_index", "keyword", "match_count", "density_pct", "score", "zone", "severity",
        explain.alias("explanation"),
    )


def keyword_errors(audit: DataFrame, results: DataFrame | None = None) -> DataFrame:
    results = keyword_results(audit) if results is None else results
    request_level = results.filter(F.col("error").isNotNull()).select(
        "request_id", F.lit(None).cast("int").alias("keyword_index"), F.lit(None).cast("string").alias("keyword"),
        "error",
    )
    keyword_level = _keywords_of(results).filter(~F.col("blank") & F.col("empty_phrase")).select(
        "request_id", "keyword_index", "keyword", F.lit(EMPTY_PHRASE).alias("error")
    )
    return request_level.unionByName(keyword_level)


def page_report(audit: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """One row per request: characters, tokens, keywords and the page health score.

    Grouped from the compact per-keyword rows (no text), a light shuffle.
    """
    results = keyword_results(audit) if results is None else results
    counted = F.col("keyword").isNotNull() & ~F.col("blank")
    per_request = results.groupBy("request_id", "shop_id", "char_count", "token_count", "error").agg(
        F.count(F.when(counted, 1)).alias("_kw_count"),
        F.avg(F.when(counted & ~F.col("empty_phrase"), F.col("score"))).alias("_mean"),
    )
    page = round_half_even(F.coalesce(F.col("_mean"), F.lit(0.0)), 1)
    band = None
    for edge, name in PAGE_BANDS:
        band = F.when(page >= edge, name) if band is None else band.when(page >= edge, name)
    ok = F.col("error").isNull()
    return per_request.select(
        "request_id", "shop_id",
        F.when(ok, F.col("char_count")).alias("char_count"),
        F.when(ok, F.col("token_count")).alias("token_count"),
        F.when(ok, F.col("_kw_count")).cast("int").alias("keyword_count"),
        F.when(ok, page).alias("page_health_score"),
        F.when(ok, band.otherwise(PAGE_ELSE)).alias("page_band"),
        "error",
    )
