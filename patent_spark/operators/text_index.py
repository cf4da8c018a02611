"""A stored positional index: which texts hold a term, and where.

The index has one row per text and distinct term, ``(key, field, term, positions)``,
in folders by a hash of the term and sorted by term within the files. A search opens
the folders of its own terms and skips the parts of their files that hold others,
so its cost follows the postings of those terms and not the size of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patent_spark.functions.text import tokens

FOLDERS = 64


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def write_index(texts: DataFrame, path: str) -> None:
    """Index ``(key, field, text)``, one row per key and field. Positions count from 1.

    Rows are dealt to tasks in the order of folder, term and key, so the postings of a very
    common term fill several files written by several tasks.
    """
    words = texts.select("key", "field", F.posexplode(tokens("text")).alias("place", "term"))
    rows = words.groupBy("key", "field", "term").agg(F.sort_array(F.collect_list(F.col("place") + 1)).alias("positions"))
    rows = rows.withColumn("folder", _folder(F.col("term")))
    rows.repartitionByRange("folder", "term", "key").sortWithinPartitions("folder", "term", "key").write.partitionBy("folder").parquet(path)


def postings(index: DataFrame, terms: Sequence[str], field: str | None = None) -> DataFrame:
    """The index rows of some lower-case terms, in all fields unless one is given."""
    terms = sorted(set(terms))
    rows = index.filter(reduce(lambda a, b: a | b, (F.col("folder") == _folder(F.lit(term)) for term in terms), F.lit(False)) & F.col("term").isin(terms))
    return rows if field is None else rows.filter(F.col("field") == field)


def texts_with_terms(index: DataFrame, terms: Sequence[str], mode: str = "any", variants: Mapping[str, str] | None = None,
                     none_of: Sequence[str] = ()) -> DataFrame:
    """``(key, n_matched)``: keys whose fields together hold ``any`` or ``all`` of the terms and none of the excluded.

    ``variants`` maps another form (a plural, a British spelling) to the term that it
    stands for; ``n_matched`` counts distinct terms after that. Case does not matter.
    """
    if mode not in ("any", "all"):
        raise ValueError(f"mode must be any or all, not {mode}")
    forms = {term.lower(): term.lower() for term in terms} | {form.lower(): term.lower() for form, term in (variants or {}).items()}
    excluded = [term.lower() for term in none_of]
    stands_for = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])[F.col("term")]
    found = postings(index, [*forms, *excluded]).groupBy("key").agg(
        F.count_distinct(stands_for).cast("int").alias("n_matched"), F.max(F.col("term").isin(excluded)).alias("_excluded"))
    least = 1 if mode == "any" else len(set(forms.values()))
    return found.filter((F.col("n_matched") >= least) & ~F.col("_excluded")).select("key", "n_matched")


def texts_with_phrase(index: DataFrame, phrase: str, field: str) -> DataFrame:
    """``(key, n_occurrences)``: keys whose field holds the phrase's words one after the other, and how often."""
    words = re.findall(r"[^\W_]+", phrase.lower())
    places = {word: [k for k, other in enumerate(words) if other == word] for word in words}
    offsets = F.create_map(*[x for word, at in places.items() for x in (F.lit(word), F.array(*map(F.lit, at)))])[F.col("term")]
    # Every word gives the starts that it allows; the phrase starts where all its words allow it.
    starts = postings(index, words, field).select("key", "positions", F.explode(offsets).alias("offset")).select(
        "key", F.transform("positions", lambda place: place - F.col("offset")).alias("starts"))
    by_key = starts.groupBy("key").agg(F.collect_list("starts").alias("s")).filter(F.size("s") == len(words))
    common = F.aggregate(F.slice("s", 2, max(len(words) - 1, 1)), F.col("s")[0], F.array_intersect)
    return by_key.select("key", F.size(common).alias("n_occurrences")).filter("n_occurrences > 0")


def texts_with_near(index: DataFrame, a: str, b: str, n: int, field: str) -> DataFrame:
    """``(key, first_position)``: keys whose field holds ``a`` followed by ``b`` within ``n`` words, and the first such ``a``."""
    a, b = a.lower(), b.lower()

    def of(term: str) -> Column:
        return F.first(F.when(F.col("term") == term, F.col("positions")), ignorenulls=True)

    rows = postings(index, [a, b], field).groupBy("key").agg(of(a).alias("a"), of(b).alias("b")).filter("a is not null and b is not null")
    before_b = F.flatten(F.transform("b", lambda place: F.sequence(place - n, place - 1)))
    return rows.select("key", F.array_min(F.array_intersect("a", before_b)).alias("first_position")).filter("first_position is not null")
