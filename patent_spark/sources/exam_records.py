"""Examination records: ingest, current record per application, event rows.

Landed records are nested (metadata, parties, prosecution history). One
application can arrive several times; the current record is the one with
the latest retrieval, then the greatest bundle name, then more events. It
is chosen with a grouped ``max_by`` (partial aggregation, so repeated
deliveries collapse before the shuffle), and the result is hash-partitioned
by application number, which later per-application steps reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patent_spark.functions.columns import iso_date, strict_date

META = "patentCaseMetadata"
HISTORY = "prosecutionHistoryDataBag.prosecutionHistoryData"


def application_number_of(records: DataFrame | None = None) -> Column:
    """Trimmed application number of a record (``applicationNumberText.value``)."""
    return F.trim(F.col(f"{META}.applicationNumberText.value"))


def _n_events() -> Column:
    return F.when(F.col(HISTORY).isNull(), 0).otherwise(F.size(F.col(HISTORY)))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rejected records have no application number."""
    app = application_number_of()
    ok = app.isNotNull() & (app != "")
    accepted = records.filter(ok).withColumn("application_number", app)
    rejected = records.filter(~F.coalesce(ok, F.lit(False)))
    return accepted, rejected


def current_records(records: DataFrame) -> DataFrame:
    """One row per application: its current record, plus ``n_versions`` (accepted copies seen).

    Output columns: ``application_number``, ``n_versions`` and the record's
    own columns (``patentCaseMetadata``, ``prosecutionHistoryDataBag``,
    ``source_file``, ``retrieved_at``).
    """
    accepted, _ = split_records(records)
    rank = F.struct(F.col("retrieved_at"), F.col("source_file"), _n_events())
    rec = F.struct(*[F.col(c) for c in records.columns])
    return accepted.groupBy("application_number").agg(
        F.max_by(rec, rank).alias("_r"), F.count(F.lit(1)).alias("n_versions")
    ).select("application_number", "n_versions", "_r.*")


def application_table(current: DataFrame) -> DataFrame:
    """Flat application attributes of current records."""
    def m(path: str) -> Column:
        return F.col(f"{META}.{path}")

    return current.select(
        "application_number",
        iso_date(m("filingDate")).alias("filing_date"),
        m("groupArtUnitNumber.value").alias("art_unit"),
        m("applicationStatusCategory").alias("status"),
        m("applicationTypeCategory").alias("app_type"),
        m("businessEntityStatusCategory").alias("entity_size"),
        F.coalesce(F.lower(m("firstInventorToFileIndicator")) == "true", F.lit(False)).alias("first_to_file"),
        m("patentPublicationIdentification.publicationNumber").alias("publication_number"),
        iso_date(m("patentPublicationIdentification.publicationDate")).alias("publication_date"),
        _n_events().alias("n_events"),
        "retrieved_at",
        "source_file",
        "n_versions",
    )


def event_rows(current: DataFrame) -> DataFrame:
    """One row per stored history entry of each current record, with its 1-based position.

    ``event_date`` is set only for an exact ``YYYY-MM-DD`` text that is a
    real calendar day. The explode keeps the input's partitioning by
    application number.
    """
    ev = current.select("application_number", F.posexplode(F.col(HISTORY)).alias("_p", "_e"))
    return ev.select(
        "application_number",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_e.eventDate").alias("raw_date"),
        strict_date(F.col("_e.eventDate")).alias("event_date"),
        F.col("_e.eventCode").alias("event_code"),
        strict_date(F.col("_e.eventDate")).isNotNull().alias("date_valid"),
    )


def publication_guid(c: Column) -> Column:
    """Publication number with dashes around its first digit run; empty text when missing."""
    return F.coalesce(F.regexp_replace(c, r"^(.*?)-?([0-9]+)-?", "$1-$2-"), F.lit(""))


def inventor_contacts() -> Column:
    """Every contact of every inventor of a record, in stored order."""
    bags = F.col(f"{META}.partyBag.applicantBagOrInventorBagOrOwnerBag")
    inventors = F.flatten(F.transform(
        F.filter(F.coalesce(bags, F.array()), lambda b: b["inventorOrDeceasedInventor"].isNotNull()),
        lambda b: b["inventorOrDeceasedInventor"]))
    return F.flatten(F.transform(inventors, lambda i: F.coalesce(i["contactOrPublicationContact"], F.array())))


def inventor_rows(current: DataFrame, outer: bool = False, facts: Sequence[Column] = ()) -> DataFrame:
    """Inventor contacts of current records, one row each in stored order.

    For every party bag with an inventor list, each inventor and each of
    its contacts gives a row with the contact's first structured name.
    ``position`` is 1-based across the record. With ``outer`` an
    application without inventors keeps one row with NULL names at
    position 0. ``facts`` are columns of the record to repeat on each of its rows.
    """
    base = current.select(
        publication_guid(F.col(f"{META}.patentPublicationIdentification.publicationNumber")).alias("guid"),
        "application_number",
        inventor_contacts().alias("_contacts"),
        F.struct(F.lit(0).alias("_"), *facts).alias("_facts"),
    )
    explode = F.posexplode_outer if outer else F.posexplode
    rows = base.select("guid", "application_number", "_facts", explode("_contacts").alias("_p", "_c"))
    name = F.get(F.col("_c.name.personNameOrOrganizationNameOrEntityName"), 0)["personStructuredName"]
    return rows.select(
        "guid", "application_number",
        F.coalesce(F.col("_p") + 1, F.lit(0)).cast("int").alias("position"),
        name["firstName"].alias("first_name"),
        name["middleName"].alias("middle_name"),
        name["lastName"].alias("last_name"),
        F.col("_c.countryCode").alias("country"),
        F.col("_c.geographicRegionName.value").alias("state"),
        F.col("_c.cityName").alias("city"),
        "_facts.*",
    ).drop("_")
