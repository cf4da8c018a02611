"""Hard negatives against all pairs, on rows with nulls, ties, copies and uneven lengths."""

import itertools

import numpy as np
import pytest

from patent_spark.llm import hard_negatives
from patent_spark.llm.hilbert import curve_places

SCHEMA = "id long, label long, anchor boolean, vector array<double>, place long, low string"


@pytest.mark.parametrize(("n_dims", "bits"), [(1, 4), (2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_touch(n_dims, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=n_dims)))
    places = curve_places(points, bits)
    assert sorted(places) == list(range(len(points)))
    assert set(np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1)) == {1}


def _all_pairs(rows):
    rows = [row for row in rows if None not in row[:4] and row[3] and None not in row[3]]
    score = lambda a, b: int(sum(x * y for x, y in zip(a[3], b[3])))
    found = []
    for anchor in {row[0]: row for row in rows if row[2]}.values():
        others = sorted((row for row in rows if row[0] != anchor[0]), key=lambda row: (-score(anchor, row), row[0]))
        for positive in [row for row in others if row[1] == anchor[1]][:5]:
            top = score(anchor, positive)
            hits = [row for row in others if row[1] != anchor[1] and 80 * top <= 100 * score(anchor, row) <= 100 * top][:5]
            found += [(anchor[0], positive[0], rank, row[0], top, score(anchor, row)) for rank, row in enumerate(hits, 1)]
    return sorted(found)


def _rows(n, n_centres=6, seed=1):
    chosen = np.random.default_rng(seed)
    centres = chosen.integers(-200, 200, (n_centres, 6))
    return [(k, int(chosen.integers(3)), k % 9 == 0, [float(x) for x in centres[k % n_centres] + chosen.integers(-8, 9, 6)], 1, "x") for k in range(n)]


@pytest.mark.parametrize("anchors", [7, 1000])
def test_search_matches_all_pairs(spark, tmp_path, monkeypatch, anchors):
    for name, value in {"BLOCK": 16, "REGION": 40, "ANCHORS": anchors, "SLICE": 5, "HELD": 50}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = _rows(300)
    rows += [(300 + k, k % 3, k == 0, rows[5][3], 1, "x") for k in range(40)]  # many equal vectors
    rows += [(400, None, True, rows[0][3], 1, "x"), (401, 1, True, None, 1, "x"), (402, 1, True, [None, 1.0], 1, "x"), (403, 1, True, [], 1, "x"),
             (404, 1, True, [150.0, -20.0], 1, "x"), (None, 1, True, rows[0][3], 1, "x"), (405, 1, True, [0.0] * 6, 1, "x"), (406, 7, True, rows[0][3], 1, "x")]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "store")).collect()
    assert sorted(map(tuple, got)) == _all_pairs(rows)


def test_tables_without_anchors_or_rows_give_nothing(spark, tmp_path):
    rows = spark.createDataFrame(_rows(20), SCHEMA)
    for name, part in {"none": rows.limit(0), "no anchor": rows.filter("not anchor"), "no partner": rows.filter("id = 0")}.items():
        assert hard_negatives.mine_hard_negatives(part, str(tmp_path / name)).collect() == []


def test_regions_far_from_all_windows_are_not_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "REGION", 50)
    read, search = [], hard_negatives._search

    def counted(store, *rest):
        read.append(store.select("region").distinct().count())
        return search(store, *rest)

    monkeypatch.setattr(hard_negatives, "_search", counted)
    rows = [row[:2] + (row[0] == 0,) + row[3:] for row in _rows(1000, n_centres=10)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "store")).collect()
    assert sorted(map(tuple, got)) == _all_pairs(rows)
    assert max(read) <= 10


def test_bounds_enclose_all_scores():
    chosen = np.random.default_rng(3)
    points, vectors = chosen.integers(-50, 50, (200, 5)).astype(float), chosen.integers(-50, 50, (20, 5)).astype(float)
    least, greatest = hard_negatives.score_bounds(vectors, points.min(axis=0), points.max(axis=0))
    scores = vectors @ points.T
    assert (least <= scores.min(axis=1)).all() and (greatest >= scores.max(axis=1)).all()
