"""Personal data found by Spark expressions, against Python's ``re``. All data are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = [
    "a", "é", "𝄞", "@", ".", "-", " ", "  ", "+", "(", ")", "_", "%", "12", "0", "255", "256", "007", "b@c.de", "x.y@z.w.v", "1.2.3.4", "10.0.0.1.5",
    "4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "+1 (555) 010-0199", "+44 20 7946 0958", "\n", "call ", "mail: ",
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def direct(text: str | None) -> list[tuple]:
    """(start, end, kind) of the base kinds by the plain patterns."""
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            ok = {
                "email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(out)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(3000)]
    long = ["mail q@r.st or 4111 1111 1111 1111; " * 3000, "a" * 300_000, "1" * 300_000, "1 " * 100_000, "+1" + " " * 200_000, "a." * 100_000 + "@b", "x@" + "y." * 100_000 + "z"]
    return [None, "", " "] + made + made[:5] + long


def test_base_kinds_equal_the_plain_patterns(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8).withColumns({"row": F.lit(1), "email": F.lit("e"), "personal_data": F.lit(2)})
    found = personal_data.find_personal_data(rows)
    assert found.columns == ["doc_id", "row", "email", "personal_data"]
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.personal_data if s.kind in PATTERNS] for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        quick = text is None or len(text) < 1000 or "@r" in text or text.startswith("1 ")
        assert got[i] == (direct(text) if quick else [(0, len(text), "email")] if text.startswith("x@") else []), text and text[:200]


def test_checksums_and_context_decide_on_other_kinds(spark):
    texts = {
        "to GB82 WEST 1234 5698 7654 32 today": ["iban"], "to GB83 WEST 1234 5698 7654 32 today": [], "DE89370400440532013000": ["iban"],
        "please call 555-010-0199": ["local_phone"], "part 555-010-0199 is sold out": [],
    }
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: [s.kind for s in r.personal_data] for r in rows} == texts


def test_words_beside_a_span_raise_its_score(spark):
    rows = spark.createDataFrame([(1, "write to a@b.de"), (2, "see a@b.de")], "doc_id long, text string")
    near, far = [r.personal_data[0].score for r in personal_data.find_personal_data(rows).orderBy("doc_id").collect()]
    assert near > far


def test_no_python_and_no_shuffle(spark):
    plan = personal_data.find_personal_data(spark.createDataFrame([(1, "x")], "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
