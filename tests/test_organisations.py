"""Consolidated organisations against a plain union of rows in memory."""

import os
from collections import Counter, defaultdict

import pytest

from patent_spark.plans.organisations import consolidate, organisation_consolidation


def entities(rows):
    """Merge rows that share an id or a spelling, one row after the other."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for row in rows:
        key = "".join(c for c in (row["organization"] or "").lower() if c.isalpha() or c.isdecimal())
        for other in ([("id", row["assignee_id"])] if (row["assignee_id"] or "").strip() else []) + ([("name", key)] if key else []):
            parent[find(("row", row["uuid"]))] = find(other)
    groups = defaultdict(list)
    for row in rows:
        groups[find(("row", row["uuid"]))].append(row)
    want = {}
    for group in groups.values():
        names = Counter(row["organization"].strip() for row in group if (row["organization"] or "").strip())
        name = min(names, key=lambda n: (-names[n], n), default=None)
        entity = min([row["assignee_id"] for row in group if (row["assignee_id"] or "").strip()] or [row["uuid"] for row in group])
        want |= {row["uuid"]: (row["patent_id"], entity, name, len({r["patent_id"] for r in group})) for row in group}
    return want


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_assignee_table(spark, which, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = [row.asDict() for row in spark.read.parquet(f"{data_dir}/rawassignee.parquet").collect()]
    found = organisation_consolidation(spark, data_dir, str(tmp_path / "entities"))
    assert {row.uuid: tuple(row)[1:] for row in found.collect()} == entities(rows)
    assert found.count() == len(rows)


def test_long_chains_and_rows_without_a_name(spark):
    """Names made up for the test: each shares its id with the one before and its spelling with the one after."""
    rows = [(f"u{k:03}", f"p{k % 7}", f"a{(k + 1) // 2:03}", f"Firm, No. {k // 2}") for k in range(120)]
    rows += [("v1", "p1", None, None), ("v2", "p1", " ", "--"), ("v3", "p2", None, "FIRM NO 3\n"), ("v4", "p3", "b1", None), ("v5", "p4", "b1", "")]
    columns = ["uuid", "patent_id", "assignee_id", "organization"]
    found = consolidate(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    got = {row.uuid: tuple(row)[1:] for row in found.collect()}
    assert got == entities([dict(zip(columns, row)) for row in rows])
    assert len({entity for _, entity, _, _ in got.values()}) == 4
