"""Cohorts, look-ups and the inventor-by-patent fact table.

Joins here are equi-joins between large tables (links, patents, assignees)
and are left to Spark's join selection; the adaptive executor splits a
partition skewed by a prolific inventor or a dominant assignee. Tables are
de-duplicated on their keys before they are joined, so repeated rows never
multiply results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patent_spark.functions.columns import pad_fips, weighted_probability
from patent_spark.operators.running import numbered


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def distinct_links(links: DataFrame, doc: str = "patent_id", member: str = "inventor_id") -> DataFrame:
    """Distinct ``(doc, member)`` pairs of a link table."""
    return links.select(doc, member).dropDuplicates([doc, member])


def first_per_key(df: DataFrame, key, order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (earliest, latest or best row).

    ``order`` must be a total order within a key (add a unique tie-break),
    so the choice is deterministic.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def restrict_to(df: DataFrame, cohort: DataFrame, on, flag: str | None = None) -> DataFrame:
    """Keep the rows of ``df`` whose key is in ``cohort``, or flag them in column ``flag``."""
    on = _cols(on)
    keys = cohort.select(*on)
    if flag is None:
        return df.join(keys, on, "left_semi")
    marked = keys.dropDuplicates(on).withColumn(flag, F.lit(True))
    return df.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def lookup(df: DataFrame, dim: DataFrame, on, cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``cols`` from ``dim`` by key; the first ``dim`` row under ``order`` wins, so rows never multiply."""
    on = _cols(on)
    best = first_per_key(dim.select(*on, *cols, *[c for c in dim.columns if c not in on and c not in cols]), on, order)
    return df.join(best.select(*on, *cols), on, "left")


def keep_supported(df: DataFrame, key: str, more_than: int, distinct: str | None = None,
                   count_name: str = "n") -> DataFrame:
    """Rows whose ``key`` has strictly more than ``more_than`` rows (or distinct ``distinct`` values).

    The count is a grouped aggregate joined back on the key, so a key holding
    many rows is counted with partial aggregation instead of inside one task.
    """
    counter = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    counts = df.groupBy(key).agg(counter.alias(count_name)).filter(F.col(count_name) > more_than)
    return df.join(counts, key, "inner")


def team_flags(links: DataFrame, members: DataFrame, flag: Column,
               doc: str = "patent_id", member: str = "inventor_id", member_id: str = "id") -> DataFrame:
    """Per document: distinct members, members carrying ``flag`` and whether any does.

    ``flag`` is a boolean expression over ``members``; members absent from
    ``members`` or with a NULL flag are not flagged.
    """
    flags = members.select(F.col(member_id).alias(member), F.coalesce(flag, F.lit(False)).alias("_flag"))
    pairs = distinct_links(links, doc, member).join(flags, member, "left")
    return pairs.groupBy(doc).agg(
        F.count(F.lit(1)).alias("n_inventors"),
        F.count_if(F.coalesce(F.col("_flag"), F.lit(False))).alias("n_flagged"),
    ).withColumn("any_flagged", F.col("n_flagged") > 0)


def flagged_groups(links: DataFrame, inventors: DataFrame) -> DataFrame:
    """``(patent_id, grp)``: group ``b`` when any linked inventor has ``male_flag`` 0, else ``a``."""
    flags = team_flags(links, inventors, F.col("male_flag") == 0)
    return flags.select("patent_id", F.when(F.col("any_flagged"), "b").otherwise("a").alias("grp"))


def primary_assignee(patents: DataFrame, assignees: DataFrame) -> DataFrame:
    """One row per patent with its primary assignee, or NULLs when it has none.

    The primary assignee is the row with ``sequence`` 0 and a non-blank
    organisation (trimmed, case kept); among several the smallest ``uuid``
    wins. The candidates are reduced to one per patent with a grouped
    ``min_by`` (partial aggregation, no sort), then left-joined.
    """
    org = F.trim(F.col("organization"))
    cand = (
        assignees.filter((F.col("sequence") == 0) & org.isNotNull() & (org != ""))
        .groupBy("patent_id")
        .agg(F.min_by(F.struct(F.col("assignee_id"), org.alias("organization")), F.col("uuid")).alias("_p"))
        .select("patent_id", "_p.assignee_id", "_p.organization")
    )
    return patents.select(F.col("id").alias("patent_id")).join(cand, "patent_id", "left")


def first_location(links: DataFrame) -> DataFrame:
    """Distinct ``(patent_id, inventor_id)`` links with the location of the lowest ``sequence``.

    Ties on ``sequence`` go to the smallest location id; NULL locations sort last.
    """
    return links.groupBy("patent_id", "inventor_id").agg(
        F.min_by(F.col("location_id"),
                 F.struct(F.col("sequence"), F.col("location_id").isNull(), F.col("location_id"))).alias("location_id")
    )


def inventor_patent_facts(links: DataFrame, patents: DataFrame, assignees: DataFrame,
                          locations: DataFrame, inventors: DataFrame) -> DataFrame:
    """The wide inventor-by-patent table used by the cohort analyses.

    One row per distinct ``(patent_id, inventor_id)`` whose location is known
    and whose patent exists. ``team_size`` counts the patent's distinct
    inventors over all links, before rows are dropped; ``n_countries`` counts
    distinct countries among the rows kept. A missing country is ``US``.
    """
    pairs = first_location(links)
    team = pairs.groupBy("patent_id").agg(F.count(F.lit(1)).alias("team_size"))
    places = locations.select(
        F.col("id").alias("location_id"),
        F.coalesce(F.col("country"), F.lit("US")).alias("country"),
        F.col("state"),
        pad_fips(F.col("county_fips"), 5).alias("county_fips"),
    )
    grants = patents.select(F.col("id").alias("patent_id"), "date", F.year("date").alias("year"))
    primary = primary_assignee(patents, assignees).select("patent_id", F.col("organization").alias("assignee"))
    flags = inventors.select(F.col("id").alias("inventor_id"), "male_flag")
    kept = (
        pairs.filter(F.col("location_id").isNotNull())
        .join(places, "location_id", "inner")
        .join(grants, "patent_id", "inner")
        .join(team, "patent_id", "inner")
    )
    countries = kept.groupBy("patent_id").agg(F.count_distinct("country").alias("n_countries"))
    return kept.join(countries, "patent_id").join(primary, "patent_id", "left").join(flags, "inventor_id", "left").select(
        "patent_id", "inventor_id", "date", "year", "team_size", "location_id", "country",
        "state", "county_fips", "n_countries", "assignee", "male_flag",
    )


def with_group_stats(links: DataFrame, locations: DataFrame) -> DataFrame:
    """Put team size and distinct inventor-country count of the patent on every link row.

    Team size counts distinct inventors of the patent; countries count
    distinct known countries (a NULL country with a state counts as ``US``)
    among links with a known location. Repeated link rows are kept.
    """
    places = locations.select(F.col("id").alias("location_id"),
                              F.coalesce("country", F.when(F.col("state").isNotNull(), "US")).alias("_country"))
    per_patent = (
        links.join(places, "location_id", "left")
        .groupBy("patent_id")
        .agg(F.count_distinct("inventor_id").alias("team_size"),
             F.count_distinct("_country").alias("n_countries"))
    )
    return links.join(per_patent, "patent_id", "left")


def expand_seed(edges: DataFrame, seed: DataFrame, item: str, via: str) -> DataFrame:
    """Two hops: seed items, the ``via`` values linked to them, every edge of those values.

    Both hops are semi-joins; the hop-1 key set is de-duplicated before it
    is used, so it stays as small as the number of distinct ``via`` values.
    """
    hop1 = edges.join(seed.select(item).distinct(), item, "left_semi").select(via).filter(
        F.col(via).isNotNull()).distinct()
    return edges.join(hop1, via, "left_semi")


def nest_children(parent: DataFrame, key: str, children: dict[str, DataFrame]) -> DataFrame:
    """Attach each child table as a sorted array of structs (or values) per parent key.

    ``children`` maps an output column to a DataFrame of ``(key, value)``
    where ``value`` is a struct or scalar column; arrays are sorted, and a
    parent without children gets an empty array.
    """
    out = parent
    for name, child in children.items():
        vcol = [c for c in child.columns if c != key][0]
        nested = child.groupBy(key).agg(F.sort_array(F.collect_list(vcol)).alias(name))
        out = out.join(nested, key, "left")
    for name in children:
        out = out.withColumn(name, F.coalesce(F.col(name), F.array()))
    return out


def pending_keys(wanted: DataFrame, landed: DataFrame, on) -> DataFrame:
    """Rows of ``wanted`` whose key has not landed yet (anti-join)."""
    return wanted.join(landed.select(*_cols(on)), _cols(on), "left_anti")


def entity_rollup(facts: DataFrame, entity: str, doc: str, date: str, partner: str | None = None) -> DataFrame:
    """Per entity: distinct documents, first and last date, distinct years, and distinct partners.

    ``partner`` names a column of co-members (for example co-inventors)
    whose distinct values are counted.
    """
    aggs = [F.count_distinct(doc).alias("n_docs"), F.min(date).alias("first_date"), F.max(date).alias("last_date"),
            F.count_distinct(F.year(date)).alias("years_active")]
    if partner:
        aggs.append(F.count_distinct(partner).alias("n_partners"))
    return facts.groupBy(entity).agg(*aggs)


def cohort_counts(df: DataFrame, by: Sequence[str], distinct: Sequence[str]) -> DataFrame:
    """Rows and distinct values of each ``distinct`` column per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               *[F.count_distinct(c).alias(f"n_{c}") for c in distinct])


def new_entrants(facts: DataFrame, entity: str, date: str, group: str | None = None) -> DataFrame:
    """Entities counted in the year they first appear (per group when given)."""
    keys = [entity] + ([group] if group else [])
    first = facts.groupBy(*keys).agg(F.min(F.year(date)).alias("year"))
    return first.groupBy("year", *([group] if group else [])).agg(F.count(F.lit(1)).alias("n_new"))


def score_by_dictionary(df: DataFrame, key: Column, dictionary: DataFrame, dict_key: str,
                        sources: Sequence[tuple[str, str]], default: float | None = None) -> DataFrame:
    """Look a normalised key up in a probability dictionary and combine its sources.

    ``sources`` lists ``(count column, probability column)`` pairs of the
    dictionary; the result ``prob`` is their count-weighted mean over
    sources with both values, ``default`` (or NULL) when the key is missing
    or no source has both. The dictionary is joined, so it may be large.
    """
    scored = dictionary.select(F.col(dict_key).alias("_key"),
                               weighted_probability([c for c, _ in sources], [p for _, p in sources]).alias("prob"))
    out = df.withColumn("_key", key).join(scored, "_key", "left").drop("_key")
    if default is not None:
        out = out.withColumn("prob", F.coalesce(F.col("prob"), F.lit(default)))
    return out


def distinct_partners(pairs: DataFrame, doc: str = "patent_id", member: str = "inventor_id") -> DataFrame:
    """``(member, n_partners)``: distinct other members sharing at least one document, exactly.

    ``pairs`` holds distinct ``(doc, member)`` rows. Members are numbered in the order
    of their first document, so a team's numbers lie close together. A team is then
    a few rows of eight whole numbers, whose bits stand for 512 members, and a member's partners are
    the bits set in any of its documents. Such rows are short and are combined in hash tables
    without sorting. No pairs of members are listed, whatever the size of a team.
    """
    words = [f"_w{i}" for i in range(8)]
    first = pairs.groupBy(member).agg(F.min(doc).alias("_first"))
    numbers = numbered(first, ["_first", member]).select(member, "idx")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("idx") % 64).cast("int"))
    placed = pairs.join(numbers, member).select(doc, F.shiftright("idx", 9).alias("_part"), (F.shiftright("idx", 6) % 8).alias("_word"), bit.alias("_bit"))
    teams = placed.groupBy(doc, "_part").agg(*[F.bit_or(F.when(F.col("_word") == i, F.col("_bit"))).alias(w) for i, w in enumerate(words)])
    n_set = sum((F.coalesce(F.bit_count(F.bit_or(w)), F.lit(0)) for w in words), F.lit(0))
    partners = pairs.join(teams, doc).groupBy(member, "_part").agg(n_set.alias("_n"))
    return partners.groupBy(member).agg((F.sum("_n") - 1).alias("n_partners"))
