"""Saved search hits and the documents fetched for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patent_spark.functions import columns as C


def ingest_hits(hits: DataFrame) -> DataFrame:
    """One row per input hit with a normalised id, parsed dates and defaults for missing flags.

    Ids that do not have the usual shape are flagged in ``guid_valid``
    instead of failing the batch. Missing ``familyCount`` becomes 1, missing
    ``collapsed`` and ``lastChild`` become true.
    """
    norm = C.normalize_guid("guid")
    return hits.select(
        "guid",
        norm.alias("guid_norm"),
        C.is_valid_guid(norm).alias("guid_valid"),
        "type",
        "search_label",
        C.application_digits("applicationNumber").alias("application_digits"),
        C.iso_date("datePublished").alias("published"),
        C.iso_date("applicationFilingDate").alias("filed"),
        F.col("familyIdentifierCur").alias("family_id"),
        F.coalesce(F.col("familyCount"), F.lit(1)).alias("familyCount"),
        F.coalesce(F.col("collapsed"), F.lit(True)).alias("collapsed"),
        F.coalesce(F.col("lastChild"), F.lit(True)).alias("lastChild"),
        "score",
    )


def best_per_guid(hits: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One ingested hit per normalised id: the copy with the highest score.

    Ties go to the smallest search label. ``extra`` names raw columns of
    ``hits`` to carry along. A grouped ``max_by`` keeps this a partial
    aggregation.
    """
    norm = C.normalize_guid("guid")
    cols = ["guid", "type", "search_label", "applicationNumber", "datePublished", "familyIdentifierCur", "score"]
    cols += [c for c in (extra or []) if c not in cols]
    rec = F.struct(*[F.col(c) for c in cols])
    best = hits.groupBy(norm.alias("guid_norm")).agg(
        F.min_by(rec, F.struct(-F.col("score"), F.col("search_label"))).alias("_b"))
    return best.select("guid_norm", "_b.*").withColumn("published", C.iso_date("datePublished"))


def most_complete(cols: list[str]):
    """An aggregate picking, per group, the copy of ``cols`` with the fewest NULLs (ties: smallest)."""
    rec = F.struct(*[F.col(c) for c in cols])
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return F.min_by(rec, F.struct(nulls, rec))


def documents(hits: DataFrame) -> DataFrame:
    """One document per normalised id: hits with fetched markup, with tagged markup.

    Copies of a document should agree; when some copy lacks a field, the
    copy with the fewest missing fields is used.
    """
    docs = hits.filter(F.col("abstractHtml").isNotNull())
    cols = ["applicationNumber", "type", "abstractHtml", "datePublYear", "inventorsName", "inventorCountry",
            "inventorState", "inventorCity"]
    one = docs.groupBy(C.normalize_guid("guid").alias("guid_norm")).agg(most_complete(cols).alias("_d"))
    return one.select(
        "guid_norm",
        F.col("_d.applicationNumber").alias("application_number"),
        F.col("_d.type").alias("type"),
        C.tag_markup(F.col("_d.abstractHtml")).alias("abstract_tagged"),
        F.col("_d.datePublYear").alias("datePublYear"),
        F.col("_d.inventorsName").alias("inventorsName"),
        F.col("_d.inventorCountry").alias("inventorCountry"),
        F.col("_d.inventorState").alias("inventorState"),
        F.col("_d.inventorCity").alias("inventorCity"),
    )


def split_inventors(docs: DataFrame, guid: str = "guid", application: str = "applicationNumber") -> DataFrame:
    """One row per inventor of a document's parallel ``"; "``-separated lists.

    The k-th pieces of the name, country, state and city lists form
    inventor k (a missing piece is NULL). A name splits on an optional comma
    plus white space: the first token is the last name, the second the
    first name, the rest the middle name.
    """
    lists = docs.select(
        F.col(guid).alias("guid"), F.col(application).alias("application_number"),
        F.split("inventorsName", "; ").alias("_n"), F.split("inventorCountry", "; ").alias("_c"),
        F.split("inventorState", "; ").alias("_s"), F.split("inventorCity", "; ").alias("_y"))
    rows = lists.select("guid", "application_number", "_c", "_s", "_y", F.posexplode("_n").alias("_k", "_name"))
    parts = F.split(F.regexp_replace(F.col("_name"), r",?\s+$", ""), r",?\s+")
    middle = F.array_join(F.slice(parts, 3, 1 << 20), " ")
    return rows.select(
        "guid", "application_number",
        (F.col("_k") + 1).cast("int").alias("position"),
        F.get(parts, 1).alias("first_name"),
        F.when(F.size(parts) > 2, middle).alias("middle_name"),
        F.get(parts, 0).alias("last_name"),
        F.get(F.col("_c"), F.col("_k")).alias("country"),
        F.get(F.col("_s"), F.col("_k")).alias("state"),
        F.get(F.col("_y"), F.col("_k")).alias("city"),
    )
