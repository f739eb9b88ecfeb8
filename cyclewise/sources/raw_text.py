"""Parsers for the raw text files of a fleet, landed one row per physical line.

The landing table holds ``(file_name, line_no, line)``.  Files come in sets
per folder and subset: ``train_<subset>.txt`` and ``test_<subset>.txt``
(26 whitespace-separated numbers per line) and ``RUL_<subset>.txt`` (one
integer per line, the n-th non-blank line belonging to test unit n).

Parsing is a narrow map with built-in regular expressions; nothing is
shuffled except the truth numbering, which uses skew-safe ordinal positions
so that numbering depends only on ``line_no``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.windows import ordinal_positions
from cyclewise.schema import READINGS

N_FIELDS = 2 + len(READINGS)
# Token shapes: an integer, a decimal number with optional exponent, and the
# missing-value marker (any case).
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
NUMBER_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING_TOKEN = r"^(?i)nan$"
TRAJECTORY_FILE = r"^(train|test)_(.+)\.txt$"
TRUTH_FILE = r"^RUL_(.+)\.txt$"


@dataclass
class Parsed:
    """Typed rows and the rejected lines with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def _folder(c: Column) -> Column:
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def _base(c: Column) -> Column:
    return F.regexp_extract(c, r"([^/]*)$", 1)


def _without_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r$", "")


def _reading(token: Column) -> Column:
    return F.when(token.rlike(MISSING_TOKEN), F.lit(None).cast("double")).otherwise(token.try_cast("double"))


def parse_trajectory_lines(raw: DataFrame) -> Parsed:
    """Typed readings of every ``train_*``/``test_*`` line, and the rejected lines.

    A reading has exactly 26 tokens split on runs of spaces and tabs: two
    integers (unit, time), then 24 numbers or ``nan`` (null).  Blank lines are
    skipped; header, truncated, over-long and non-numeric lines go to the
    quarantine with a reason.  Repeated lines are kept, each under its own
    ``line_no``.
    """
    base = _base(F.col("file_name"))
    lines = raw.select(
        _folder(F.col("file_name")).alias("folder"),
        F.regexp_extract(base, TRAJECTORY_FILE, 1).alias("split"),
        F.regexp_extract(base, TRAJECTORY_FILE, 2).alias("subset"),
        "file_name",
        "line_no",
        "line",
        F.regexp_extract_all(_without_cr(F.col("line")), F.lit(r"[^ \t]+"), 0).alias("_tok"),
    ).filter((F.col("split") != "") & (F.size("_tok") > 0))
    tok = F.col("_tok")
    unit = tok[0].try_cast("bigint")
    time = tok[1].try_cast("bigint")
    numeric = F.forall(
        F.slice(tok, 3, N_FIELDS - 2), lambda t: t.rlike(NUMBER_TOKEN) | t.rlike(MISSING_TOKEN)
    )
    keys_ok = tok[0].rlike(INTEGER_TOKEN) & tok[1].rlike(INTEGER_TOKEN) & unit.isNotNull() & time.isNotNull()
    n = F.size(tok)
    reason = (
        F.when(n != N_FIELDS, F.format_string(f"expected {N_FIELDS} fields, found %d", n))
        .when(~keys_ok, F.lit("unit and time must be integers"))
        .when(~numeric, F.lit("non-numeric reading"))
    )
    tagged = lines.withColumn("_reason", reason)
    rows = tagged.filter(F.col("_reason").isNull()).select(
        "folder",
        "split",
        "subset",
        "file_name",
        "line_no",
        unit.alias("unit"),
        time.alias("time"),
        *[_reading(tok[i + 2]).alias(c) for i, c in enumerate(READINGS)],
    )
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    return Parsed(rows, quarantine)


def parse_truth_lines(raw: DataFrame) -> Parsed:
    """Truth rows ``(folder, subset, file_name, unit, rul, line_no)`` of every ``RUL_*`` file.

    Lines are stripped of spaces, tabs and carriage returns; empty ones are
    skipped.  The remaining lines of a file are numbered 1, 2, … in
    ``line_no`` order, and that number is the test unit.  A numbered line
    that is not one integer is quarantined but keeps its number.
    """
    base = _base(F.col("file_name"))
    stripped = F.regexp_replace(F.col("line"), r"^[ \t\r]+|[ \t\r]+$", "")
    lines = raw.select(
        _folder(F.col("file_name")).alias("folder"),
        F.regexp_extract(base, TRUTH_FILE, 1).alias("subset"),
        "file_name",
        "line_no",
        "line",
        stripped.alias("_text"),
    ).filter((F.col("subset") != "") & (F.col("_text") != ""))
    numbered = ordinal_positions(lines, "file_name", "line_no", position="unit")
    rul = F.col("_text").try_cast("bigint")
    ok = F.col("_text").rlike(INTEGER_TOKEN) & rul.isNotNull()
    rows = numbered.filter(ok).select(
        "folder", "subset", "file_name", F.col("unit").cast("bigint").alias("unit"), rul.alias("rul"), "line_no"
    )
    quarantine = numbered.filter(~ok).select(
        "file_name", "line_no", "line", F.lit("truth line is not one integer").alias("reason")
    )
    return Parsed(rows, quarantine)


def with_delivery(lines: DataFrame) -> DataFrame:
    """Adds ``folder``, ``subset`` and ``role`` (train, test or truth) of each line's file; other files are left out."""
    base = _base(F.col("file_name"))
    role = F.when(base.rlike(TRUTH_FILE), "truth").otherwise(F.regexp_extract(base, TRAJECTORY_FILE, 1))
    subset = F.when(base.rlike(TRUTH_FILE), F.regexp_extract(base, TRUTH_FILE, 1)).otherwise(F.regexp_extract(base, TRAJECTORY_FILE, 2))
    return lines.withColumns({"folder": _folder(F.col("file_name")), "subset": subset, "role": role}).where("role <> ''")


def delivered_files(raw: DataFrame) -> DataFrame:
    """Per folder and subset, whether its ``test`` and ``truth`` files have any line."""
    return with_delivery(raw.select("file_name")).groupBy("folder", "subset").agg(
        *[F.max(F.col("role") == role).alias(role) for role in ("test", "truth")]
    )


def dataset_files(folder: str, subset: str) -> dict[str, str]:
    """The three file names of one folder and subset, by role."""
    prefix = f"{folder.rstrip('/')}/" if folder else ""
    return {
        "train": f"{prefix}train_{subset}.txt",
        "test": f"{prefix}test_{subset}.txt",
        "truth": f"{prefix}RUL_{subset}.txt",
    }


def load_dataset(raw: DataFrame, folder: str, subset: str) -> Parsed:
    """Train, test and truth of one folder and subset, stacked with a ``split`` column.

    Fails with ``FileNotFoundError`` naming the first of the three files
    that has no lines.  Trajectory rows carry a null ``rul``; truth rows
    (split ``truth``) carry only ``unit`` and ``rul``.
    """
    files = dataset_files(folder, subset)
    mine = raw.filter(F.col("file_name").isin(list(files.values())))
    present = {r["file_name"] for r in mine.groupBy("file_name").count().collect()}
    for role in ("train", "test", "truth"):
        if files[role] not in present:
            raise FileNotFoundError(f"{files[role]}: no lines for the {role} file")
    traj = parse_trajectory_lines(mine)
    truth = parse_truth_lines(mine)
    readings = traj.rows.select(
        "split", "unit", "time", *READINGS, F.lit(None).cast("bigint").alias("rul")
    )
    truth_rows = truth.rows.select(
        F.lit("truth").alias("split"),
        "unit",
        F.lit(None).cast("bigint").alias("time"),
        *[F.lit(None).cast("double").alias(c) for c in READINGS],
        "rul",
    )
    return Parsed(readings.unionByName(truth_rows), traj.quarantine.unionByName(truth.quarantine))


_BASE = r"regexp_extract(file_name, '([^/]*)$', 1)"
_FOLDER = r"regexp_extract(file_name, '^(.*)/[^/]*$', 1)"
_READING_COLS = ",\n       ".join(
    f"CASE WHEN lower(tok[{i + 3}]) = 'nan' THEN NULL ELSE CAST(tok[{i + 3}] AS DOUBLE) END AS {c}"
    for i, c in enumerate(READINGS)
)

# Reference SQL (DuckDB) for the two text parsers above.
READ_TRAJECTORIES_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, {_BASE} AS base,
         trim(regexp_replace(line, '\\r$', ''), ' \t') AS body
  FROM raw_lines
), t AS (
  SELECT *, regexp_split_to_array(body, '[ \t]+') AS tok,
         regexp_extract(base, '^(train|test)_(.+)\\.txt$', 1) AS split,
         regexp_extract(base, '^(train|test)_(.+)\\.txt$', 2) AS subset
  FROM l WHERE body <> '' AND regexp_matches(base, '^(train|test)_(.+)\\.txt$')
)
SELECT {_FOLDER} AS folder, split, subset, file_name, line_no,
       CAST(tok[1] AS BIGINT) AS unit, CAST(tok[2] AS BIGINT) AS time,
       {_READING_COLS}
FROM t
WHERE len(tok) = {N_FIELDS}
  AND regexp_matches(tok[1], '^[+-]?[0-9]+$') AND regexp_matches(tok[2], '^[+-]?[0-9]+$')
  AND list_bool_and(list_transform(tok[3:{N_FIELDS}],
        lambda x: regexp_matches(x, '{NUMBER_TOKEN}') OR lower(x) = 'nan'))
"""

READ_RUL_TRUTH_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, {_BASE} AS base, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body
  FROM raw_lines
), n AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS unit
  FROM l WHERE body <> '' AND regexp_matches(base, '^RUL_(.+)\\.txt$')
)
SELECT {_FOLDER} AS folder, regexp_extract(base, '^RUL_(.+)\\.txt$', 1) AS subset, file_name,
       unit::BIGINT AS unit, CAST(body AS BIGINT) AS rul, line_no
FROM n WHERE regexp_matches(body, '^[+-]?[0-9]+$')
"""
