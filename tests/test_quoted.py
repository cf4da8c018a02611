"""Loading tab-separated files with quoted texts over several lines, cut into pieces at any place."""

import random

import pytest

from patent_spark.sources import bulk

SCHEMA = "id string, title string, n int, day date, text string"


def _field(value, backslash=False):
    if value is None:
        return ""
    if not isinstance(value, str):
        return str(value)
    return '"' + (value.replace("\\", "\\\\").replace('"', '\\"') if backslash else value.replace('"', '""')) + '"'


def _write(path, rows, backslash=False):
    lines = ["\t".join(["id", "title", "n", "day", "text"])] + ["\t".join(_field(value, backslash) for value in row) for row in rows]
    path.write_bytes(("\n".join(lines) + "\n").encode())


def _rows(n, seed):
    # texts made up for the test
    chosen = random.Random(seed)
    pieces = ["plain", " outer ", '"', '""', "\n", "\n\n", "\r\n", "\r", "\t", "\\", "é", "0", "'"]
    text = lambda: None if chosen.random() < 0.1 else "".join(chosen.choices(pieces, k=chosen.choice([0, 1, 3, 40])))
    return [(f"{k:05}", text(), None if k % 4 == 0 else k, None, text()) for k in range(n)]


@pytest.mark.parametrize("piece", ["64", "1000", "128m"])
def test_loaded_values_equal_the_written_ones(spark, tmp_path, piece):
    files = {name: _rows(n, k) for k, (name, n) in enumerate({"a": 150, "b": 1, "c": 0}.items())}
    (tmp_path / "in").mkdir()
    for name, rows in files.items():
        _write(tmp_path / "in" / f"{name}.tsv", rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        got = bulk.read_bulk_table(spark, str(tmp_path / "in"), SCHEMA)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((row for rows in files.values() for row in rows), key=repr)


def test_one_text_over_many_pieces(spark, tmp_path):
    rows = [("1", "a", 1, None, "line\n" * 400), ("2", "b", 2, None, 'x"\n"' * 300), ("3", None, 3, None, "")]
    _write(tmp_path / "t.tsv", rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = bulk.read_bulk_table(spark, str(tmp_path / "t.tsv"), SCHEMA, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got.collect())) == rows


def test_backslash_escapes(spark, tmp_path):
    rows = [("1", 'say "so"\nand on', 1, None, "x"), ("2", 'ends with "', 2, None, "a\tb")]
    _write(tmp_path / "t.tsv", rows, backslash=True)
    assert sorted(map(tuple, bulk.read_bulk_table(spark, str(tmp_path / "t.tsv"), SCHEMA, backslash_escapes=True).collect())) == rows
