"""Search over landed tables: term, phrase, proximity and pattern predicates, filters and result slices.

Predicates return boolean columns over token arrays (see
:func:`patent_spark.functions.text.tokens`), so they combine with ``&``,
``|`` and ``~`` for AND, OR and AND NOT. Fields are tokenised once per row
by the caller; predicates only read the token arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patent_spark.functions.text import first_followed_by, phrase_count, tokens


def _lits(values):
    return F.array(*[F.lit(v) for v in values])


def field_tokens(*fields: str) -> Column:
    """Distinct tokens of several text fields together."""
    return F.array_distinct(F.flatten(F.array(*[tokens(f) for f in fields])))


def has_terms(toks: Column, terms: Sequence[str], mode: str = "any") -> Column:
    """Whether the tokens hold ``any`` or ``all`` of the (lower-cased) terms."""
    terms = [t.lower() for t in terms]
    if mode == "any":
        return F.arrays_overlap(toks, _lits(terms))
    if mode == "all":
        return F.size(F.array_except(_lits(terms), toks)) == 0
    raise ValueError(f"mode must be any or all, not {mode}")


def has_variants(toks: Column, terms: Sequence[str], variants: dict[str, Sequence[str]]) -> Column:
    """Any of the terms or of their listed variants (plural or British forms)."""
    expanded = list(terms) + [v for t in terms for v in variants.get(t, ())]
    return has_terms(toks, expanded, "any")


def has_phrase(toks: Column, phrase: str) -> Column:
    """The phrase's tokens occur consecutively."""
    return phrase_count(toks, phrase.lower().split()) > 0


def near(toks: Column, a: str, b: str, n: int) -> Column:
    """Token ``b`` follows token ``a`` within ``n`` positions."""
    return first_followed_by(toks, a.lower(), b.lower(), n).isNotNull()


def _wildcard_regex(pattern: str) -> str:
    """A pattern where ``?`` is one character, ``$`` at the end truncates, matched at the start."""
    truncated = pattern.endswith("$")
    body = pattern[:-1] if truncated else pattern
    out = "".join("." if ch == "?" else (ch if ch.isalnum() else "\\" + ch) for ch in body)
    return "^" + out


def matches_pattern(toks: Column, pattern: str) -> Column:
    """A token starts with the pattern (``thread$`` truncation, ``?`` one character)."""
    regex = _wildcard_regex(pattern.lower())
    return F.exists(toks, lambda t: t.rlike(regex))


def has_class(codes: Column, pattern: str) -> Column:
    """A class code (array of codes) starts with the pattern, ``?`` standing for one character."""
    regex = _wildcard_regex(pattern)
    return F.exists(codes, lambda c: c.rlike(regex))


def split_codes(c: Column, sep: str = ";") -> Column:
    """A delimited class-code list as a trimmed array (empty for NULL)."""
    return F.transform(F.split(F.coalesce(c, F.lit("")), sep), lambda x: F.trim(x))


def min_match(toks: Column, terms: Sequence[str], fraction: float = 1.0) -> Column:
    """At least ``ceil(fraction * len(terms))`` distinct terms occur."""
    need = math.ceil(fraction * len(terms))
    return F.size(F.array_intersect(toks, _lits([t.lower() for t in terms]))) >= need


def filter_records(df: DataFrame, equals: dict | None = None, ranges: dict | None = None,
                   contains: dict | None = None) -> DataFrame:
    """Keep rows matching all given tests; NULL values fail their test.

    ``equals`` maps a column to a value or a list of values, ``ranges`` to
    ``(low, high)`` (inclusive, either may be None), ``contains`` to a text
    searched case-insensitively.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c).isin(*v) if isinstance(v, (list, tuple, set)) else (F.col(c) == v))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (F.col(c) >= F.lit(lo).cast(df.schema[c].dataType))
        if hi is not None:
            cond = cond & (F.col(c) <= F.lit(hi).cast(df.schema[c].dataType))
    for c, text in (contains or {}).items():
        cond = cond & F.lower(F.col(c)).contains(text.lower())
    return df.filter(F.coalesce(cond, F.lit(False)))


def select_by_ids(df: DataFrame, ids: DataFrame, column: str, normalize) -> DataFrame:
    """Rows of ``df`` whose id, normalised by ``normalize`` (a Column function), is among ``ids``.

    ``ids`` holds the wanted ids in one column, in any usual form; both sides
    are normalised the same way and matched with a semi-join.
    """
    wanted = ids.select(normalize(F.col(ids.columns[0])).alias("_id")).distinct()
    keyed = df.withColumn("_id", normalize(F.col(column)))
    return keyed.join(wanted, "_id", "left_semi").drop("_id")


def search_entities(nested: DataFrame, child: str, where, fields: Sequence[str] | None = None,
                    matched_only: bool = False) -> DataFrame:
    """Rows of a nested table with a child matching ``where`` (a function of one child).

    With ``matched_only`` the child array keeps only matching children;
    ``fields`` projects the output columns (the child array is always kept).
    """
    out = nested.filter(F.exists(child, where))
    if matched_only:
        out = out.withColumn(child, F.filter(child, where))
    if fields:
        out = out.select(*[f for f in fields if f != child], child)
    return out


def flatten_records(df: DataFrame, sep: str = "; ", null_text: str | None = None,
                    defaults: dict | None = None) -> DataFrame:
    """Join list columns into text and fill missing values with defaults.

    Arrays of strings become ``sep``-joined text (``null_text`` for NULL
    elements); ``defaults`` maps columns to fill values.
    """
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() == "array" and field.dataType.elementType.typeName() == "string":
            joined = F.array_join(F.col(field.name), sep, null_text) if null_text is not None else F.array_join(
                F.col(field.name), sep)
            out = out.withColumn(field.name, joined)
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def unnest_records(df: DataFrame, path: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Struct columns expanded to top-level columns, or one row per element of the array ``path``.

    With ``path`` (an array of structs, such as ``rejections``), each element
    becomes a row of its fields plus the ``keep`` columns and a 1-based
    ``position``.
    """
    if path is None:
        cols = []
        for field in df.schema.fields:
            if field.dataType.typeName() == "struct":
                cols.append(F.col(f"`{field.name}`.*"))
            else:
                cols.append(F.col(f"`{field.name}`"))
        return df.select(*cols)
    rows = df.select(*keep, F.posexplode(path).alias("_p", "_e"))
    return rows.select(*keep, (F.col("_p") + 1).cast("int").alias("position"), "_e.*")


def collapse_families(hits: DataFrame, family: str, preference: Sequence[str], type_col: str = "type",
                      order: Sequence[Column] = ()) -> DataFrame:
    """One hit per family: the first by ``preference`` of types, then ``order``; plus the family size.

    A grouped ``min_by`` keeps it a partial aggregation, so a large family
    is reduced per task first.
    """
    rank = F.coalesce(F.array_position(_lits(preference), F.col(type_col)), F.lit(len(preference) + 1))
    key = F.struct(rank, *order)
    cols = [c for c in hits.columns if c != family]
    return hits.groupBy(family).agg(F.min_by(F.struct(*cols), key).alias("_w"),
                                    F.count(F.lit(1)).alias("n_members")).select(family, "_w.*", "n_members")


def page(df: DataFrame, order: Sequence[Column], start: int = 0, limit: int = 100) -> DataFrame:
    """Rows ``start + 1`` to ``start + limit`` under ``order`` with their 1-based ``rank``.

    A bounded top-k: each task keeps ``start + limit`` rows before the merge.
    """
    part = df.orderBy(*order).offset(start).limit(limit)
    return part.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + start).cast("bigint"))


def extremes(df: DataFrame, by: str, k: int = 20, tie: str | None = None) -> DataFrame:
    """The ``k`` largest (``end`` top) and ``k`` smallest (``end`` bottom) rows by ``by``, ranked 1-based."""
    ties = [F.col(tie).asc()] if tie else []
    top = df.orderBy(F.col(by).desc(), *ties).limit(k)
    bottom = df.orderBy(F.col(by).asc(), *ties).limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(by).desc(), *ties))).withColumn(
        "end", F.lit("top"))
    bottom = bottom.withColumn("rank", F.row_number().over(Window.orderBy(F.col(by).asc(), *ties))).withColumn(
        "end", F.lit("bottom"))
    return top.unionByName(bottom)


def combine_sets(sets: dict[str, DataFrame], label: str = "source", distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Stack result sets with their origin in ``label``, or their distinct keys when ``distinct_on`` is given."""
    parts = [df.withColumn(label, F.lit(name)) for name, df in sets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    if distinct_on:
        return out.select(*distinct_on).distinct()
    return out
