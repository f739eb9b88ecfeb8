"""Scoring of delivered folders: each delivery stands alone.  The files here are made up for the test."""

import math

import pytest

from cyclewise.plans import jobs
from cyclewise.schema import RAW_LINES_SCHEMA, TREE_NODES_SCHEMA
from cyclewise.sources import tables


def reading(unit, time, os1=1.0):
    return f"{unit} {time} {os1} 0 100 " + " ".join(["5.5"] * 21)


FILES = {
    "a/test_SET1.txt": [reading(1, 1, 9), reading(1, 2, 3), reading(1, 2, 9), "1 3 --", "", reading(2, 1, 9) + " \r"],
    "a/RUL_SET1.txt": ["30", " ", "200"],
    "b/test_SET1.txt": [reading(1, 1)],
    "c/RUL_SET2.txt": ["7"],
    "d/test_SET3.txt": ["no reading", ""],
    "d/RUL_SET3.txt": ["5"],
}


@pytest.fixture
def deliveries(spark, monkeypatch):
    # One split: os1 <= 5 gives 40, else 150.  A missing os1 has no side.
    nodes = [
        ("m", 0, 0, "os1", 5.0, None, 1, 2, None, 2.0, 1.0, 10.0),
        ("m", 0, 1, None, None, None, None, None, 30.0, 1.0, 1.0, 10.0), ("m", 0, 2, None, None, None, None, None, 140.0, 1.0, 1.0, 10.0),
    ]
    monkeypatch.setattr(tables, "tree_nodes", lambda *_: spark.createDataFrame(nodes, TREE_NODES_SCHEMA))

    def score(files, out):
        rows = [(name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1)]
        monkeypatch.setattr(tables, "raw_lines", lambda *_: spark.createDataFrame(rows, RAW_LINES_SCHEMA))
        return {(r.folder, r.subset): tuple(r)[2:] for r in jobs.raw_delivery_scoring_job(spark, "", "m", out_dir=out).collect()}

    return score


def test_every_delivery_is_scored_from_its_own_files(spark, deliveries, tmp_path):
    got = deliveries(FILES, str(tmp_path / "all"))
    # Unit 1 ends at os1 = 3: 40 against 30.  Unit 2: 150 and 200, both capped at 125.
    assert got == {("a", "SET1"): (3, 1, 2, pytest.approx(math.sqrt(50)), 5.0), ("b", "SET1"): (1, 0, 0, None, None), ("d", "SET3"): (0, 1, 0, None, None)}
    missing = spark.read.parquet(str(tmp_path / "all" / "missing_files"))
    assert {tuple(r) for r in missing.collect()} == {("b", "SET1", "truth"), ("c", "SET2", "test")}
    assert spark.read.parquet(str(tmp_path / "all" / "quarantine")).count() == 2
    without = {name: lines for name, lines in FILES.items() if not name.startswith("b/") and name != "d/RUL_SET3.txt"}
    assert deliveries(without, str(tmp_path / "fewer")) == {k: v for k, v in got.items() if k[0] != "b"}


def test_a_value_that_the_model_lacks_gives_no_prediction(deliveries, tmp_path):
    files = {"a/test_SET1.txt": [reading(1, 1, "nan")], "a/RUL_SET1.txt": ["30"]}
    assert deliveries(files, str(tmp_path / "null")) == {("a", "SET1"): (1, 0, 0, None, None)}
