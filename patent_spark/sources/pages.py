"""Rows from stored HTML pages: class schedules and legacy result listings.

A page is cut into table rows and cells by array functions, and a cell counts as
the text that a reader sees. Each page is parsed on its own inside Spark, without
a shuffle of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entities of the stored pages and what they show; the ampersand comes last.
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def visible_text(html: Column) -> Column:
    """What a reader sees of a piece of HTML: no tags, plain entities, single spaces."""
    text = F.regexp_replace(html, "<[^>]*(>|$)", "")
    for entity, shown in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(shown))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _rows(html: Column) -> Column:
    """The part before the first table row, then one element per row."""
    return F.split(html, "(?i)<tr[^>]*>")


def _cells(row: Column) -> Column:
    return F.transform(F.slice(F.split(row, "(?i)<td[^>]*>"), 2, F.length(row) + 1), visible_text)


def class_schedules(pages: DataFrame, key: str = "page_id", code: str = "code", html: str = "html") -> DataFrame:
    """One row per subclass of each stored class-schedule page.

    Returns ``class``, ``description`` (the schedule's title), ``position``
    (order on the page, from 1), ``subclass``, ``subclass_number`` (null for
    foreign-art entries, which have none) and ``subclass_description``. Headings
    and notes have fewer cells and give no row, nor do pages without a schedule.
    Of a class stored more than once, the page with the last id counts.
    """
    schedule = F.substring_index(F.expr(f"substring(`{html}`, locate('<table summary', `{html}`))"), "Start global footer", 1)
    latest = (pages.filter(F.col(html).contains("<table summary")).groupBy(F.upper(F.trim(F.col(code))).alias("class"))
              .agg(F.max_by(_rows(schedule), F.col(key)).alias("rows")))
    entries = F.filter(F.transform(F.slice("rows", 2, F.size("rows")), _cells), lambda cells: (F.size(cells) == 5) & (F.get(cells, F.lit(1)) != ""))
    return (latest.select("class", visible_text(F.get("rows", F.lit(0))).alias("description"), F.posexplode(entries).alias("place", "cells"))
            .select("class", "description", (F.col("place") + 1).alias("position"), F.col("cells")[1].alias("subclass"),
                    F.expr("try_cast(cells[1] AS double)").alias("subclass_number"), F.col("cells")[4].alias("subclass_description")))


def result_listings(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per hit of each stored result listing: ``page_id``, ``index``, ``id``, ``name``, ``total``.

    ``index`` is the rank within the search, ``id`` the linked number without
    commas, ``name`` the title, and ``total`` the number of hits that the page
    reports for the whole search (null if it reports none).
    """
    total = F.regexp_extract(F.col(html), r"Results of Search.*: ([0-9,]+) (applications|patents)\.", 1)
    hits = F.filter(F.transform(_rows(F.col(html)), _cells), lambda cells: F.size(cells) >= 3)
    return (pages.select(F.col(key).alias("page_id"), F.replace(total, F.lit(","), F.lit("")).try_cast("bigint").alias("total"), F.explode(hits).alias("cells"))
            .select("page_id", F.col("cells")[0].try_cast("int").alias("index"), F.replace(F.col("cells")[1], F.lit(","), F.lit("")).alias("id"),
                    F.element_at("cells", -1).alias("name"), "total"))
