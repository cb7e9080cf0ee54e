"""The reports on stored tables: their columns, types and figures, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib

import numpy as np
import pytest

import corpus_pipeline
from shoplens.llm import queries


@pytest.fixture(scope="module")
def save(spark):
    """Write tables {name: (rows, schema)} to a new folder and return it."""

    def write(**tables) -> str:
        folder = tempfile.mkdtemp(prefix="shoplens-tables-")
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(texts) -> tuple[list, str]:
    return [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], DOCUMENTS


def test_personal_data_report(spark, save):
    texts = [None, "no data", "4111111111111111 a@b.c +1 555 010 0199", "DE89370400440532013000"]
    got = queries.personal_data_found(spark, save(documents=_documents(texts)))
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_email": "bigint", "n_ip": "bigint", "n_card": "bigint", "n_phone": "bigint", "base_sha256": "string", "spans": "string"}
    found = "card:0:16,email:17:22,phone:23:38"
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, got.collect())) == [
        (0, 0, 0, 0, 0, nothing, ""), (1, 0, 0, 0, 0, nothing, ""),
        (2, 1, 0, 1, 1, hashlib.sha256(found.encode()).hexdigest(), found), (3, 0, 0, 0, 0, nothing, "iban:0:22"),
    ]


WORDS = ["".join(random.Random(i).choices("abcdefghij", k=random.Random(i).randint(2, 7))) for i in range(900)]


def _prose(rng: random.Random, n: int) -> str:
    """Sentences of made-up words, some to a line."""
    return "".join(w + (".\n" if k % 12 == 11 else " ") for k, w in enumerate(rng.choices(WORDS, k=n))).strip()


def test_packing_report(spark, save):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [None, "", "<|endoftext|> a", *[_prose(rng, rng.choice([5, 80, 1500])) for _ in range(40)]]
    got = queries.packed_documents(spark, save(documents=_documents(texts))).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = got[got.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        total = int(pieces.length.sum())
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and total <= 1024 and total & (total - 1) == 0


def test_repeated_runs_report(spark, save):
    rng = random.Random(2)
    run = " ".join(rng.choices(WORDS, k=25))
    texts = [None, f"{_prose(rng, 40)} {run}", f"{run} {_prose(rng, 30)}", _prose(rng, 19), " ".join(run.split()[:19])]
    got = {r.doc_id: r for r in queries.repeated_runs_removed(spark, save(documents=_documents(texts))).collect()}
    assert [got[i].n_removed for i in range(5)] == [0, 0, 25, 0, 0] and [got[i].n_words for i in range(5)] == [0, 65, 55, 19, 19]
    assert got[2].kept_sha256 == hashlib.sha256(" ".join(texts[2].split()[25:]).encode()).hexdigest()
    assert got[0].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_nearest_vectors_report(spark, save):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((130, 8)).astype(np.float32)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)] + [(140, None, 0), (160, [0.0] * 8, 0)]
    got = queries.nearest_vectors(spark, save(embeddings=(rows, "vec_id long, embedding array<float>, label int"))).toPandas()
    assert sorted(got.query_id.unique()) == [0, 20, 40, 60, 80, 100, 120]
    exact = vectors.astype(float)
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(130), -scores))[:20]
        assert found["rank"].tolist() == list(range(1, 21)) and found.vec_id.tolist() == best.tolist() and np.allclose(found.score, scores[best], rtol=0, atol=1e-12)


def test_vector_clusters_report(spark, save):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(rng.standard_normal((60, 64)))] + [(70, [1.0] * 63, 0)]
    got = queries.vector_clusters(spark, save(embeddings=(rows, "vec_id long, embedding array<float>, label int")))
    assert dict(got.dtypes) == {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}
    assert got.count() == 60 and {r.inertia for r in got.collect()} == {sum(r.distance for r in got.collect())}


@pytest.fixture(scope="module")
def labelled(save):
    """A corpus with one document of each kind that a stage of the pipeline looks for, and its ids by kind."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randint(60, 200)) for _ in range(400)]
    rude = ["zzgrmpf", "xxblarg", "qqfnord"]  # made-up words that stand for insults
    toxic = [i for i in range(0, 400, 4)]
    for i in toxic:
        texts[i] += " " + " ".join(rng.choices(rude, k=6)) + "."
    benchmark = [" ".join(rng.choices(WORDS, k=40)) for _ in range(5)]
    texts[1] += f" {benchmark[2]} and so on."
    texts[5] = texts[3].replace(texts[3].split()[30], "other", 1)  # nearly a copy
    passage = _prose(rng, 72)
    texts[7] += f"\n{passage}\n"
    texts[9] = f"{passage}\n{texts[9]}"
    labels = [(i, 1, int(i in toxic)) for i in range(400)]
    folder = save(documents=_documents(texts), labels=(labels, "doc_id long, quality int, toxic int"), benchmark=([(i, t) for i, t in enumerate(benchmark)], "item_id long, text string"))
    return folder, texts, set(toxic)


def test_toxicity_report(spark, labelled):
    folder, texts, toxic = labelled
    got = queries.toxicity_scores(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    assert np.mean([r.predicted == (r.doc_id in toxic) for r in got if r.held_out]) > 0.95


def test_pipeline_stages_do_what_they_say(spark, labelled):
    folder, texts, toxic = labelled
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def after(name: str) -> dict:
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        return {r.doc_id: r.text for r in kept.collect()}

    clean = after("toxicity")
    assert len(toxic & set(clean)) <= 5 and len(set(range(400)) - toxic - set(clean)) <= 5
    cut = after("line_dedup")
    assert set(cut) == set(range(400)) and len(cut[9].split()) < len(texts[9].split()) - 55 and cut[7].strip() == texts[7].strip()
    assert set(range(400)) - set(after("near_duplicates")) == {5}
    assert set(range(400)) - set(after("decontamination")) == {1}
    packed = corpus_pipeline.run(spark, folder)
    assert 1 not in (ids := {r.doc_id for r in packed.select("doc_id").distinct().collect()}) and 280 < len(ids) <= 300


def test_pipeline_takes_odd_rows(spark, save):
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, "a b", "en", "web", 3), (3, "a b", "en", "web", 3), (4, "x " * 50_000, "en", "web", 100_000)]
    empty = {"labels": ([], "doc_id long, quality int, toxic int"), "benchmark": ([], "item_id long, text string")}
    for documents in (rows, []):
        assert corpus_pipeline.run(spark, save(documents=(documents, DOCUMENTS), **empty)).select("doc_id").distinct().count() == (3 if documents else 0)  # texts without words are alike
