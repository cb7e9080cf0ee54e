"""Column helpers and the distributed ranking, checked against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.columns import round_exact, round_half_even, strict_date, strict_stamp_parts
from shoplens.functions import ranking
from shoplens.functions.ranking import exact_quantiles, exact_rank


def test_round_exact_is_python_round(spark):
    # Values near decimal ties, where the binary value decides the direction.
    values = [0.12345, 0.12335, 0.12355, 0.03125, 2.675, 1.005, -0.12355, 0.5, 1.5, 2.5, 1e-5, 123.45675]
    rng = random.Random(7)
    values += [rng.randint(1, 5000) / rng.randint(1, 5000) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact("x", 4)).collect()]
    assert got == [round(v, 4) for v in values]
    got3 = [r[0] for r in df.select(round_exact("x", 3)).collect()]
    assert got3 == [round(v, 3) for v in values]


def test_round_half_even_is_numpy_round(spark):
    values = [0.5, 1.5, 2.5, -2.5, 0.125, 0.375, 1.2345, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_strict_date_and_stamp(spark):
    rows = [("2024-02-29",), ("2024-02-30",), ("2023-1-7",), ("12024-01-01",), (" 2024-01-01",), (None,),
            ("2024-03-01 23:59:59",), ("2024-03-01 24:00:00",), ("01/03/2024 10:00",)]
    df = spark.createDataFrame(rows, "t string")
    day, clock = strict_stamp_parts(F.col("t"))
    out = df.select(strict_date("t").cast("string"), day.cast("string"), clock).collect()
    assert [r[0] for r in out] == ["2024-02-29", None, None, None, None, None, None, None, None]
    assert [r[1] for r in out][6:] == ["2024-03-01", None, None]
    assert [r[2] for r in out][6:] == ["23:59", None, None]


def test_exact_rank_equals_row_number_with_a_hot_group(spark):
    rng = random.Random(3)
    # Group 1 holds most rows; many equal values, ties broken by the key.
    rows = [(1 if rng.random() < 0.7 else rng.randint(2, 9), rng.randint(0, 20), f"c{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v long, k string")
    ranked = exact_rank(df, ["g"], ["v", "k"], rank_col="r", size_col="n")
    w = Window.partitionBy("g").orderBy("v", "k")
    expected = df.withColumn("r", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    a = sorted(tuple(r) for r in ranked.select("g", "k", "r", "n").collect())
    b = sorted(tuple(r) for r in expected.select("g", "k", "r", "n").collect())
    assert a == b


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 50))) for g in range(4) for _ in range(rng.randint(1, 40))]
    rows += [(9, None), (9, 4.0)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.5, 0.99, 1 / 3], ["med", "p99", "t1"]).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert np.isclose(got[g]["med"], np.quantile(vals, 0.5))
        assert np.isclose(got[g]["p99"], np.quantile(vals, 0.99))
        assert np.isclose(got[g]["t1"], np.quantile(vals, 1 / 3))
        assert got[g]["n"] == len(vals)


def test_catalog_runs_from_the_command_line(spark, tiny_dir, capsys):
    from shoplens.__main__ import main
    from shoplens.catalog import REPORTS

    assert len(REPORTS) == 105 and all(callable(fn) for fn in REPORTS.values())
    assert main(["run", "shop_kpis", "--tables", tiny_dir, "--show", "2"]) == 0
    assert "avg_order_value" in capsys.readouterr().out


def test_shared_folder_falls_back_to_the_warehouse(spark, monkeypatch):
    from shoplens.sources import storage

    class NoSetting:
        def get(self, key, default=None):
            return default if key == storage.CHECKPOINT_KEY else spark.conf.get(key)

    class Context:
        folder, master = None, "local[2]"

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        conf = NoSetting()
        sparkContext = Context()

    fake = Session()
    folder = storage.shared_folder(fake)
    assert folder.endswith("/shoplens-checkpoints") and fake.sparkContext.folder == folder
    fake.sparkContext.folder, fake.sparkContext.master = None, "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(fake)


def test_command_line_passes_report_parameters(spark, tiny_dir, capsys):
    from shoplens.__main__ import main, parse_params

    assert parse_params(["shop_id=7", "min_support=0.01", "channel=E-Commerce"]) == {
        "shop_id": 7, "min_support": 0.01, "channel": "E-Commerce"}
    assert main(["run", "top_products", "--tables", tiny_dir, "--param", "n=3", "--show", "50"]) == 0
    out = capsys.readouterr().out
    assert "|4   |" not in out and "rank" in out


@pytest.mark.parametrize("accuracy", [100, 1000])
def test_quantiles_of_large_groups_are_exact(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(ranking, "BRACKET", 3 / accuracy)
    rng = np.random.default_rng(accuracy)
    groups = {
        None: rng.normal(size=20_011), "ties": rng.integers(0, 4, 15_000).astype(float), "far": np.exp(rng.normal(0, 40, 9_999)),
        "edge": np.arange(accuracy + 1.0), "two": np.array([1.0, 4.0]), "one": np.array([7.0]), "same": np.full(3_000, -2.5),
    }
    rows = [(g, v) for g, values in groups.items() for v in values.tolist()] + [("one", None), ("void", None)]
    rng.shuffle(rows)
    qs = [0.0, 1 / 3, 0.5, 0.501, 0.99, 1.0]
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double").repartition(16)
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", qs, [f"q{i}" for i in range(len(qs))]).collect()}
    assert out.keys() == groups.keys()
    for g, values in groups.items():
        assert out[g]["n"] == len(values)
        assert [out[g][f"q{i}"] for i in range(len(qs))] == pytest.approx(np.quantile(values, qs).tolist(), rel=1e-12)
