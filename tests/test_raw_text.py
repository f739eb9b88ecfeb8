"""Parsing of landed text lines (made-up file contents)."""

import pytest

from cyclewise.schema import RAW_LINES_SCHEMA
from cyclewise.sources.raw_text import load_dataset, parse_trajectory_lines, parse_truth_lines

GOOD = "1 1 " + " ".join(["0.5"] * 24)


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_LINES_SCHEMA)


def test_trajectory_lines(spark):
    raw = lines(
        spark,
        [
            ("f/train_SET1.txt", 1, "unit time " + " ".join(f"c{i}" for i in range(24))),
            ("f/train_SET1.txt", 2, "  " + GOOD.replace(" ", "\t", 3) + "   \r"),
            ("f/train_SET1.txt", 3, "   "),
            ("f/train_SET1.txt", 4, "1 2 " + " ".join(["1e-3"] * 23) + " NaN"),
            ("f/train_SET1.txt", 5, "1 3 " + " ".join(["0.5"] * 23)),
            ("f/train_SET1.txt", 6, "1 4 " + " ".join(["0.5"] * 25)),
            ("f/train_SET1.txt", 7, "1 5 " + " ".join(["--"] + ["0.5"] * 23)),
            ("f/train_SET1.txt", 8, GOOD),
            ("f/RUL_SET1.txt", 1, "12"),
        ],
    )
    parsed = parse_trajectory_lines(raw)
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [2, 4, 8]
    assert rows[2].split == "train" and rows[2].subset == "SET1" and rows[2].folder == "f"
    assert rows[2].s21 == 0.5 and rows[4].s21 is None and rows[4].s20 == pytest.approx(1e-3)
    rejected = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert sorted(rejected) == [1, 5, 6, 7]


def test_truth_lines_numbered_by_position(spark):
    raw = lines(
        spark,
        [
            ("f/RUL_SET2.txt", 4, " 30 \t"),
            ("f/RUL_SET2.txt", 1, "112\r"),
            ("f/RUL_SET2.txt", 2, ""),
            ("f/RUL_SET2.txt", 3, "x"),
            ("f/RUL_SET2.txt", 6, ""),
        ],
    )
    parsed = parse_truth_lines(raw.repartition(3))
    assert sorted((r.unit, r.rul, r.line_no) for r in parsed.rows.collect()) == [(1, 112, 1), (3, 30, 4)]
    assert [r.line_no for r in parsed.quarantine.collect()] == [3]


def test_load_dataset_names_missing_file(spark):
    raw = lines(spark, [("b1/train_SET1.txt", 1, GOOD), ("b1/RUL_SET1.txt", 1, "5")])
    with pytest.raises(FileNotFoundError, match="b1/test_SET1.txt"):
        load_dataset(raw, "b1", "SET1")
    raw = raw.unionByName(lines(spark, [("b1/test_SET1.txt", 1, GOOD)]))
    got = sorted((r.split, r.unit, r.rul) for r in load_dataset(raw, "b1", "SET1").rows.collect())
    assert got == [("test", 1, None), ("train", 1, None), ("truth", 1, 5)]
