"""Corpus operators on small rows, against direct computations, with odd rows among them.

All texts are made up for these tests.
"""

from __future__ import annotations

import gc
import hashlib
import itertools
import os
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, decontamination, jaccard_join, line_dedup, packing, page_text, quality_sampling, substring_dedup, toxicity, vector_search, words

SYLLABLES = ["ka", "lo", "mi", "re", "tu", "vo", "é", "sch"]


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """(doc_id, text): prose, exact and near copies, shared passages, nulls, empty, short and long texts."""
    rng = random.Random(4)
    passage, phrase = _words(rng, 60), " ".join(_words(rng, 25))
    texts = []
    for i in range(120):
        body = _words(rng, rng.choice([3, 15, 40, 200]))
        if i % 7 == 0:
            at = rng.randint(0, len(body))
            body[at:at] = passage
        texts.append("\n".join(" ".join(body[k : k + 12]) for k in range(0, len(body), 12)))
    texts += texts[40:60] + [t.replace("ka", "lo", 1) for t in texts[60:80]] + [None, "", " \n\t", "one", " ".join([phrase] * 40), " ".join(_words(rng, 30_000))]
    return list(enumerate(texts, start=-3))


@pytest.fixture(scope="module")
def documents(spark, corpus):
    """The corpus in several partitions, with columns named like the operators' own."""
    rows = spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
    return rows.withColumns({"hash": F.lit("h"), "places": F.lit(1), "toxicity": F.lit("x"), "_chunks_to_cut": F.lit(2), "n_chars": F.length("text")})


def _tokens(text) -> list[bytes]:
    return (text or "").encode().split()


def test_word_hashes_tell_words_apart():
    texts = pa.array(["The cat", "", None, "cat\tThe\n", "É é", "x" * 3_000_000 + " x"])
    hashes, borders = zip(*[words.word_hashes(part) for _, part in words.text_parts(texts)])
    assert [int(b[-1]) for b in borders][0] >= 4 and sum(int(b[-1]) for b in borders) == 8
    flat = np.concatenate(hashes)
    assert flat[0] == flat[3] and flat[1] == flat[2] and len(set(flat.tolist())) == 6
    assert words.word_hashes(pa.array(["É"]), fold_case=True)[0] == words.word_hashes(pa.array(["é"]))[0]


def test_chats_fold_and_read_back(spark):
    odd = "\\### Assistant: </turn>\n ok ##### \\</"
    log = [
        ("a", 0, 0, "user", "message", odd), ("a", 1, 1, "assistant", "message", "He"), ("a", 1, 2, "assistant", "delta", "llo"),
        ("a", 2, 3, "user", "message", "typo"), ("a", 2, 5, "user", "edit", "fixed"), ("a", 3, 6, "assistant", "message", "bad"),
        ("a", 3, 7, "assistant", "regenerate", None), ("a", 3, 8, "assistant", "delta", odd), (None, 0, 0, None, None, None),
        ("b", 0, 0, "user", "message", "twice"), ("b", 0, 0, "user", "message", "twice"),
    ]
    events = spark.createDataFrame(log, "conv_id string, message long, seq long, role string, kind string, text string")
    rendered = chat.format_chats(events)
    digests = {r["conv_id"]: r for r in chat.digest_chats(rendered).collect()}
    turns = [("user", odd), ("assistant", "Hello"), ("user", "fixed"), ("assistant", odd)]
    whole = "".join(r["formatted"] for r in rendered.filter("conv_id = 'a'").orderBy("message").collect())
    assert list(chat.read_messages(whole)) == turns and whole.count("</turn>") == whole.count("### ") == 4
    assert digests["a"]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert digests["a"]["loss_sha256"] == hashlib.sha256(("Hello" + odd).encode()).hexdigest()
    assert digests["a"]["loss_chars"] == 5 + len(odd) and digests["a"]["formatted_chars"] == len(whole)
    assert digests["b"]["n_turns"] == 2 and (digests[None]["n_turns"], digests[None]["loss_chars"]) == (1, 0)


def test_toxic_words_are_learned_and_found(spark):
    rng = random.Random(1)
    insults = ["grubor", "zlotnik", "pfuiter"]
    rows = []
    for i in range(600):
        text = _words(rng, rng.randint(5, 80))
        toxic = i % 5 == 0
        for _ in range(2 * toxic):
            text.insert(rng.randint(0, len(text)), rng.choice(insults) + rng.choice(["", "s", "en", "!"]))
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_model(table.drop("toxic"), table.filter("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None), (1002, "ka " * 50_000 + "GRUBOR, zlotnik", 1)], table.schema)
    scored = toxicity.score_documents(table.filter("doc_id >= 400").unionByName(odd), model, spans=True).collect()
    known = [r for r in scored if r["toxic"] is not None]
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in known]) > 0.97
    by_id = {r["doc_id"]: r for r in scored}
    assert by_id[1000]["toxicity"] == by_id[1001]["toxicity"] < 0.5 and by_id[1000]["toxic_spans"] == []
    (begin, end), = by_id[1002]["toxic_spans"]
    assert by_id[1002]["text"].encode()[begin:end] == b"GRUBOR, zlotnik"
    assert toxicity.score_documents(table.limit(3), toxicity.Model()).filter("toxicity > 0.5").count() == 0


def test_chances_of_words_equal_the_sum_over_all_taggings():
    model = toxicity.Model(begins=-1.0, goes_on=1.5)
    evidence = np.array([0.3, 2.0, -1.0, 1.2, 0.1, 0.7])
    chains = np.array([0, 4, 6])
    log_sums, seen = toxicity.forward(evidence, chains, model)
    chance, both = toxicity.marginals(evidence, chains, model, seen)
    for c, (a, b) in enumerate(zip(chains, chains[1:])):
        total, toxic, pairs = 0.0, np.zeros(b - a), np.zeros(b - a)
        for tags in np.ndindex(*[2] * (b - a)):
            weight = np.exp(sum(t * (evidence[a + i] + model.begins) + model.goes_on * (i > 0 and t and tags[i - 1]) for i, t in enumerate(tags)))
            total += weight
            toxic += weight * np.array(tags)
            pairs[1:] += weight * np.array(tags[1:]) * np.array(tags[:-1])
        assert np.isclose(log_sums[c], np.log(total)) and np.allclose(chance[a:b], toxic / total) and np.allclose(both[a:b], pairs / total)


PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href=/a>Home</a><li>News</ul></nav>"
    "<div class='cookie-notice'>We use cookies to sell you things that you never wanted</div>{open}<h1>Head &amp; line</h1><p>First   words\n of it.<br>More"
    "<p>Short.</p><div class=ad>Buy this now</div><p><b>Last</b> par<i>agraph</i> of the text</p>{close}<section id=comments><p>I disagree with all of that</p></section>"
    "<footer>&copy; us</footer></body></html>"
)


def test_page_text(spark):
    expected = "Head & line\nFirst words of it. More\nShort.\nLast paragraph of the text"
    named, unnamed = PAGE.format(open="<article>", close="</article>"), PAGE.format(open="<div class=c7>", close="</div>")
    scores = page_text.learn([named] * 5)
    pages = spark.createDataFrame([(1, named), (2, unnamed), (3, None), (4, ""), (5, "<p>" * 5000 + "<"), (6, named[:400]), (1, named)], "text long, html string")
    found = page_text.extract_text(pages, scores).collect()
    assert len(found) == 7
    texts = [page_text.main_text(r["html"], scores) for r in found]
    assert texts == [r["text"] for r in found] and texts.count(expected) >= 3 and texts.count("") >= 2


def test_page_text_is_never_lost_to_the_name_of_a_frame():
    lines = ["T", *["One two three four five six seven eight nine ten."] * 5, "Price up", "Appeal"]
    body = "<h1>T</h1>" + f"<p>{lines[1]}</p>" * 5 + "<p class=share-price>Price up</p><p class='notice-of-appeal'>Appeal</p>"
    junk, comment = "<nav><a>x</a></nav><div class=ad>buy buy now</div>", "<article class=comment>I like it a lot</article>"
    scores = page_text.learn([f"<body>{junk}<article>{body}</article>"] * 3)
    for page in (
        "{junk}<article>{body}</article>", "{junk}<div class='sidebar-right'><article>{body}</article></div>", "{junk}<div id=search-results-page><article>{body}</article></div>",
        "<form>{junk}<article>{body}</article><input></form>", "<form>{junk}<div>{body}</div></form>", "{junk}<article>{body}<div class=ad-slot>spam</div>{comment}</article>",
        "{junk}<article>{body}</article><section id=comments>{comment}</section>", "{junk}<svg/><article>{body}</article>", "{junk}<svg><title>x</title></svg><article>{body}</article>",
    ):
        assert page_text.main_text("<body>" + page.format(junk=junk, body=body, comment=comment), scores) == "\n".join(lines), page


def test_best_region_equals_trying_all():
    rng = random.Random(1)
    element = page_text._Element("p", ("p",), None, False, False, 0)
    for _ in range(200):
        tokens = [page_text._Token(element, n := rng.choice([0, 0, 1, 2]), "x" if n else "", 0) for _ in range(rng.randint(0, 14))]
        scores = page_text.Scores(1.0, -1.7)
        worth = [t.words * 1.0 if t.words else -1.7 for t in tokens]
        begin, end = page_text.best_region(tokens, scores)
        assert np.isclose(sum(worth[begin:end]), max([0.0, *(sum(worth[a:b]) for a in range(len(worth)) for b in range(a + 1, len(worth) + 1))]))


def test_very_long_words_keep_their_hashes_apart():
    word = "a"
    while len(word) < 4096:  # the sequence in which the powers of a polynomial hash cancel out
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes, _ = words.word_hashes(pa.array([f"{word} {other} {word}"]))
    assert hashes[0] == hashes[2] != hashes[1]


def test_toxicity_learns_from_long_documents_and_from_one_class():
    rng = random.Random(2)
    clean, rude = _words(rng, 4000), ["zzgrmpf", "xxblarg"]
    texts = [" ".join(w + "." * (k % 9 == 0) for k, w in enumerate(rng.choices(clean, k=4500) + rude * (i % 2) * 3)) for i in range(80)]
    toxic = np.arange(80) % 2 == 1
    model = toxicity.learn(pa.array(texts), toxic)
    chains = toxicity.read_chains(pa.array(texts))
    scores = toxicity._score(toxicity._by_text(chains, toxicity.forward(toxicity._evidence(chains, model), chains.chains, model)[0]), model)
    assert min(len(t) for t in texts) > 20_000 and ((scores >= 0.5) == toxic).mean() > 0.95
    for only in (True, False):
        model = toxicity.learn(pa.array(texts), np.full(80, only))
        assert (toxicity._score(np.array([1e-9, 1.0]), model) >= 0.5).tolist() == [only, only]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5010, [0.0] * 24), (5020, [float("nan")] * 24), (5030, [None] * 24), (5040, []), (5050, [1.0, 2.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    exact = np.array(vectors, np.float32).astype(float)
    queries = table.filter("vec_id % 10 = 0")
    found: dict[int, list] = {}
    for r in vector_search.search(vector_search.build_index(table), queries, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 10))  # the two-dimensional vector has no neighbour
    hits = 0
    for q, got in found.items():
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:5]
        assert all(np.isclose(s, scores[i]) for i, s in got) and len(got) == 5
        hits += len({i for i, _ in got} & set(best))
    assert hits >= 0.98 * 5 * len(found)
    assert found[100] == [(i, pytest.approx(exact[100] @ exact[100])) for i in range(101, 106)] or exact[100] @ exact[100] < max(exact @ exact[100])


def test_a_vector_stored_many_times_hides_no_other(spark):
    vectors = np.random.default_rng(6).standard_normal((300, 24)).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [rows[7]] * 150, "vec_id long, embedding array<float>").coalesce(1)
    found: dict[int, list] = {}
    for r in vector_search.search(vector_search.build_index(table), table, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :5].tolist()
    assert found[7] == best[7] and sum(len(set(found[i]) & set(best[i])) for i in range(300)) >= 0.99 * 1500


def test_queries_are_searched_one_block_at_a_time(spark, monkeypatch):
    vectors = np.random.default_rng(7).standard_normal((90, 8))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    index = vector_search.build_index(table)
    whole = vector_search.search(index, table, k=3).collect()
    search_block, searches = vector_search._search_block, []

    def watched(*args):
        gc.collect()
        assert sum(search() is not None for search in searches) <= 1  # the last one's name may still be bound
        found = search_block(*args)
        searches.append(weakref.ref(found))
        return found

    monkeypatch.setattr(vector_search, "_search_block", watched)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    assert sorted(vector_search.search(index, table, k=3).collect()) == sorted(whole) and len(searches) == 5


def test_repeated_chunks_are_cut_once(spark, documents, corpus):
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(documents).collect()}
    assert len(out) == len(corpus) and set(next(iter(out.values())).asDict()) == set(documents.columns)
    first: dict[str, int] = {}
    for doc_id, text in corpus:
        kept = out[doc_id]["text"]
        assert (kept is None) == (text is None) and out[doc_id]["n_chars"] == (None if text is None else len(kept))
        if text is None:
            continue
        lines = iter(text.split("\n"))
        assert all(line in lines for line in kept.split("\n") if line)  # only whole lines go
        if text in first and text.count("\n"):
            assert not kept.strip()  # a copy of several lines goes as a whole
        elif text not in first and doc_id < 40 and (doc_id + 3) % 7:
            assert kept == text
        first.setdefault(text, doc_id)


def test_a_copy_with_an_empty_line_more_protects_no_other(spark):
    passage = [f"line {i} of the passage" for i in range(12)]
    spaced = "\n".join(passage).replace("\n", "\n\n")
    texts = spark.createDataFrame([(1, "\n".join(passage)), (2, spaced), (3, "\n".join(passage))], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(texts).collect()}
    assert out[1] == "\n".join(passage) and not out[2].strip() and not out[3].strip()


def test_repeated_pairs_of_lines_equal_brute_force(spark):
    rng = random.Random(12)
    shared = [[f"shared {i}, line {k}" for k in range(rng.choice([2, 2, 3, 5]))] for i in range(15)]
    texts = []
    for i in range(150):
        own = [[f"text {i}, line {k}"] for k in range(5)]
        lines = [line for part in rng.sample(own + rng.sample(shared, 3), 8) for line in part]
        texts.append((i, lines + ["la la la"] * rng.choice([0, 0, 3, 5]) + ["  }", "}"]))
    seen: dict[tuple[str, str], tuple[int, int]] = {}
    expected = {}
    for i, lines in texts:
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if sum(c.isalnum() for c in "".join(pair)) < line_dedup.LEAST_LETTERS:
                continue
            first = seen.setdefault(pair, (i, k))
            if first[0] != i or k > first[1] + 1:
                gone |= {k, k + 1}
        expected[i] = [line for k, line in enumerate(lines) if k not in gone]
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts], "doc_id long, text string").repartition(7)
    for id_type in ("long", "string"):
        ids = F.col("doc_id") if id_type == "long" else F.lpad(F.col("doc_id").cast("string"), 4, "0")
        out = line_dedup.remove_repeated_chunks(rows.withColumn("doc_id", ids)).collect()
        assert {int(r["doc_id"]): [x for x in r["text"].split("\n") if x] for r in out} == expected


def test_chunk_borders_move_with_the_content():
    lines = [f"line {i}" for i in range(400)]
    def chunks(rows):
        return set(line_dedup.read_chunks(pa.array(["\n".join(rows)]))[2].tolist())
    whole, shifted = chunks(lines), chunks(["new", *lines[:200], "odd", *lines[200:]])
    assert len(whole & shifted) > 0.9 * len(whole) and len(whole) > 60


def test_passages_of_one_hash_are_compared_by_their_bytes():
    rows = [(1, 0, b"one\ntwo"), (5, 3, b"one\ntwo"), (2, 0, b"one\nTWO"), (3, 4, b"one\nTWO"), (3, 5, b"six\nten")]
    columns = zip(*[(doc, number, 77, doc, passage) for doc, number, passage in rows])
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "number", "key", "mark", "passage"])
    for batches in ([batch], [batch.slice(i, 1) for i in range(len(batch))]):
        assert [doc for found in line_dedup._find_copies(batches) for doc in found.column("doc_id").to_pylist()] == [5, 3]


def test_repeated_chunks_are_looked_up_whole():
    text = "\n".join(f"line {i} of a text" for i in range(40))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([text, "another line\n" + text])], ["doc_id", "text"])
    chunks = pa.Table.from_batches(line_dedup._find_chunks([batch])).to_pylist()
    looked_up = {doc: sum(len(r["pairs"]) for r in chunks if r["doc_id"] == doc) for doc in (1, 2)}
    assert looked_up[1] == 39 and 0 < looked_up[2] < 20 and len(chunks) < 40


def test_resampling_prefers_the_target(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(w + "###" * (i % 4 == 0) for w in _words(rng, rng.randint(10, 300)))) for i in range(400)]
    documents = spark.createDataFrame([*rows, (900, None), (901, ""), (1, rows[1][1])], "doc_id long, text string")
    weights = quality_sampling.log_weights(documents, documents.filter("doc_id < 200 AND doc_id % 4 <> 0"))
    chosen = [r["doc_id"] for r in quality_sampling.resample(weights, 250).collect()]
    assert len(chosen) == 250 and np.mean([i % 4 != 0 for i in chosen]) > 0.97
    assert chosen and sorted(chosen) == sorted(r["doc_id"] for r in quality_sampling.resample(weights, 250).collect())
    assert {r["log_weight"] for r in weights.filter("doc_id >= 900").collect()} == {0.0}
    lengths = {i: len(t) for i, t in rows}
    assert abs(np.mean([lengths[i] for i in chosen if i < 900]) / np.mean([lengths[i] for i in range(400) if i % 4]) - 1) < 0.15


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(8)
    items = [_words(rng, n) for n in (40, 18, 60)]
    replaced = [w if k % 9 else "XX" for k, w in enumerate(items[0], 1)]
    texts = {
        1: _words(rng, 50) + items[0] + _words(rng, 9), 2: _words(rng, 5) + replaced, 3: [w.upper() + "," for w in items[1]], 4: _words(rng, 300),
        5: items[2][20:45] + _words(rng, 30), 6: items[0][:8] + _words(rng, 30), 7: items[0] + items[1],
    }
    documents = spark.createDataFrame([*[(i, " ".join(t)) for i, t in texts.items()], (8, None), (9, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*[(i, " ".join(t)) for i, t in enumerate(items)], (None, None), (7, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_passages(documents, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 0), (3, 1), (5, 2), (7, 0), (7, 1)}
    assert (found[1, 0]["start"], found[1, 0]["n_words"]) == (50, 40) and found[2, 0]["n_equal"] == 36
    clean = decontamination.drop_contaminated(documents.withColumn("item_id", F.lit(3)), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {4, 6, 8, 9} and clean.columns == ["doc_id", "text", "item_id"]
    assert decontamination.find_passages(documents, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    items = [(1, "too short"), (2, "Which river crosses the old town?"), (3, "..."), (4, "yes")]
    texts = {
        1: "Too short!", 2: "this text is too short", 3: "He asked: which river crosses the old town", 4: "which river crosses the new town",
        5: "yes", 6: "yes yes", 7: "...", 8: "river crosses the old town",
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 0, 2, 2), (3, 2, 2, 6, 6), (5, 4, 0, 1, 1)]


def test_every_passage_within_the_tolerance_has_a_seed():
    rng = random.Random(9)
    cases = [(n, gone) for n in range(10, 21) for r in range(n // 5 + 1) for gone in itertools.combinations(range(n), r)]
    cases += [(n, tuple(range(first, n, 5))) for n in (16, 40, 200) for first in range(5)]
    cases += [(n, tuple(sorted(rng.sample(range(n), n // 5)))) for n in range(21, 60) for _ in range(100)]
    for n in sorted({n for n, _ in cases}):
        item = [f"w{k}" for k in range(n)]
        index = decontamination.SeedIndex(pa.array([" ".join(item)]))
        own = [set(gone) for m, gone in cases if m == n]
        found = decontamination.passages(*decontamination.word_ids(pa.array([" ".join("XX" if k in gone else w for k, w in enumerate(item)) for gone in own])), index)
        for i, gone in enumerate(own):
            equal = np.array([k not in gone for k in range(n)])
            a, b = decontamination.best_stretch(equal)
            held = b - a >= min(12, 0.8 * n) and equal[a:b].mean() >= 0.8
            assert ((i, 0) in found) == held, (n, gone)


def test_packing_keeps_every_token_once(spark, documents, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*corpus, (500, "a <|endoftext|> b\u00a0 \U0001f600  c\n\n d's"), (501, "word, " * 200_000), (502, "x" + " " * 1_000_000)]
    source = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(source, packing.vocabulary()).toPandas()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert b"".join(own.ids) == ids.tobytes() and own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.doc_tokens == len(ids)).all()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, s in sequences:
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() == s.sequence_length.iloc[0]
        assert s.length.sum() & (s.length.sum() - 1) == 0 and s.length.sum() <= 1024
    steps = pieces.drop_duplicates("sequence_id").groupby("step_group").sequence_length
    assert (steps.nunique() == 1).all() and steps.sum().max() == packing.STEP_TOKENS


def test_repeated_runs_equal_brute_force(spark, documents, corpus):
    out = {r["doc_id"]: r for r in substring_dedup.remove_repeated_runs(documents).collect()}
    seen: set[tuple] = set()
    for doc_id, text in corpus:
        found = _tokens(text)
        gone = [False] * len(found)
        for k in range(len(found) - substring_dedup.WINDOW + 1):
            run = tuple(found[k : k + substring_dedup.WINDOW])
            if run in seen:
                gone[k : k + substring_dedup.WINDOW] = [True] * substring_dedup.WINDOW
            seen.add(run)
        row = out[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(found), sum(gone))
        assert row["text"].encode() == b" ".join(w for w, g in zip(found, gone) if not g)
    assert sum(r["n_removed"] for r in out.values()) > 1000


def test_similar_groups_equal_brute_force(spark, corpus):
    rng = random.Random(6)
    base = _words(rng, 150)
    near = []
    for i in range(1_200):  # more near copies than one block or small bucket holds
        copy = list(base)
        copy[rng.randint(0, 149)] = f"w{i}"
        near.append((1000 + i, " ".join(copy)))
    rows = [*corpus, *near]
    source = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("component", F.lit(1))
    out = {r["doc_id"]: r for r in jaccard_join.similar_groups(source).collect()}
    sets = {}
    for doc_id, text in rows:
        found = _tokens(text)
        sets[doc_id] = frozenset(tuple(found[k : k + 5]) for k in range(len(found) - 4)) or frozenset([tuple(found)])
    distinct = sorted({s: i for i, s in sorted(sets.items(), reverse=True)}.items(), key=lambda x: x[1])
    parent = {i: i for i in sets}
    links = dict.fromkeys((s for s, _ in distinct), 0)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (a, i) in enumerate(distinct):
        for b, j in distinct[:n]:
            if min(len(a), len(b)) >= 0.8 * max(len(a), len(b)) and len(a & b) >= 0.8 * len(a | b):
                links[a] += 1
                links[b] += 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    first = dict(distinct)
    assert {i: (r["class_id"], r["n_links"]) for i, r in out.items()} == {i: (root(first[s]), links[s]) for i, s in sets.items()}


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(empty).count() == 0
    assert line_dedup.remove_repeated_chunks(empty).count() == 0
    assert substring_dedup.remove_repeated_runs(empty).count() == 0
    assert packing.pack_documents(empty, packing.vocabulary()).count() == 0
    assert decontamination.find_passages(empty, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
    weights = quality_sampling.log_weights(empty, empty)
    assert quality_sampling.resample(weights, 5).count() == 0
    model = toxicity.fit_model(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(empty, model).count() == 0
    pages = spark.createDataFrame([], "page_id long, html string")
    assert page_text.extract_text(pages, page_text.fit_scores(pages)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.search(vector_search.build_index(vectors), vectors).count() == 0
    events = spark.createDataFrame([], "conv_id long, message long, seq long, role string, kind string, text string")
    assert chat.digest_chats(chat.format_chats(events)).count() == 0


def test_a_checksum_of_ids_is_that_of_their_bytes(spark):
    row = packing.pack_documents(spark.createDataFrame([(1, "x y")], "doc_id long, text string"), packing.vocabulary()).select("ids", F.crc32("ids")).first()
    assert row[1] == zlib.crc32(bytes(row[0]))
