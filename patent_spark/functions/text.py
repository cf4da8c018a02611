"""Tokenising text columns for search and term statistics.

A token is a maximal run of letters (any script) and digits, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(c) -> Column:
    """Array of lower-cased tokens of a text column; an empty array for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def phrase_count(toks: Column, phrase: list[str]) -> Column:
    """Number of start positions where ``phrase`` occurs as consecutive tokens.

    One left fold over the tokens keeps the last ``len(phrase)`` tokens, so
    the token array is read once per row.
    """
    k = len(phrase)
    target = F.array(*[F.lit(t) for t in phrase])
    init = F.struct(F.array().cast("array<string>").alias("w"), F.lit(0).alias("c"))

    def step(acc, x):
        grown = F.concat(acc["w"], F.array(x))
        w = F.when(F.size(grown) > k, F.slice(grown, 2, k)).otherwise(grown)
        return F.struct(w.alias("w"), (acc["c"] + F.when(w == target, 1).otherwise(0)).alias("c"))

    return F.aggregate(toks, init, step, lambda acc: acc["c"])


def first_followed_by(toks: Column, a: str, b: str, n: int) -> Column:
    """Smallest 1-based position ``i`` with token ``a`` at ``i`` and ``b`` at some ``j``, ``i < j <= i + n``.

    One left fold keeps the positions of ``a`` among the last ``n`` tokens;
    NULL when there is no such pair.
    """
    init = F.struct(F.lit(0).alias("j"), F.array().cast("array<int>").alias("recent"),
                    F.lit(None).cast("int").alias("best"))

    def step(acc, x):
        j = acc["j"] + 1
        recent = F.filter(acc["recent"], lambda p: p >= j - n)
        hit = (x == b) & (F.size(recent) > 0)
        best = F.when(hit, F.least(F.coalesce(acc["best"], F.array_min(recent)), F.array_min(recent))).otherwise(
            acc["best"])
        recent = F.when(x == a, F.concat(recent, F.array(j))).otherwise(recent)
        return F.struct(j.alias("j"), recent.alias("recent"), best.alias("best"))

    return F.aggregate(toks, init, step, lambda acc: acc["best"])
