"""The filter audit against filters that are applied one after the other."""

from collections import defaultdict
from itertools import permutations
from math import factorial

import pytest

from patent_spark.llm import filter_audit


def test_every_order_passes_every_level_once():
    steps = filter_audit.order_steps(4)
    for size in range(4):
        assert sum(orders for state, _, orders in steps if state.bit_count() == size) == factorial(4)


def test_audit_matches_filters_applied_in_order(spark):
    rows = [(f"part {k % 2}", k % 3 == 0, None if k % 5 == 0 else k % 4 == 1, k % 7 < 3, k % 2 == 0) for k in range(60)]
    docs = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, good boolean").withColumnRenamed("part", "n")
    want, shapley = defaultdict(lambda: [0] * 5), defaultdict(int)
    for order in permutations("ABC"):
        for part, *fails, good in rows:
            fails, gone = dict(zip("ABC", fails)), False
            for step, name in enumerate(order, 1):
                counts = want[part, "".join(order), step]
                counts[2] += gone and bool(fails[name])
                counts[3] += bool(fails[name]) and sum(map(bool, fails.values())) == 1
                if not gone and fails[name]:
                    gone, counts[1], counts[4] = True, counts[1] + 1, counts[4] + good
                    shapley[part, name] += 1
                counts[0] += not gone
    got = {tuple(row) for row in filter_audit.audit_filters(docs, "ABC", "n", ["good"]).collect()}
    assert got == {(part, order, step, *counts, shapley[part, order[step - 1]]) for (part, order, step), counts in want.items()}


def test_checks_on_odd_texts(spark):
    # texts made up for the test
    varied = " ".join(f"word{k}" for k in range(120))
    texts = [(1, varied, "en"), (2, varied, None), (3, None, "en"), (4, "", "en"), (5, "word " * 200, "en"), (6, varied.upper() + " é", "en"), (7, varied + " #", "en"), (None, varied, "en"), (1, varied, "en")]
    docs = spark.createDataFrame([(*row, "x", True) for row in texts], "doc_id long, text string, lang string, digest string, A boolean")
    got = sorted(((row.doc_id, row.lang, "".join(name for name in "ABCDE" if row[name])) for row in filter_audit.checked_documents(docs).collect()), key=repr)
    assert got == sorted([(1, "en", ""), (1, "en", ""), (2, "", "E"), (3, "en", "A"), (4, "en", "AE"), (5, "en", "B"), (6, "en", "C"), (7, "en", "D"), (None, "en", "")], key=repr)
    assert filter_audit.audit_filters(filter_audit.checked_documents(docs.limit(0)), "ABCDE", "lang").collect() == []


def test_number_of_filters_is_bounded(spark):
    with pytest.raises(ValueError):
        filter_audit.audit_filters(spark.range(1), "ABCDEFGH", "id")
