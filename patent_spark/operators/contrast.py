"""Comparing two groups: shares, prevalence, contingency and profiles.

Percentages run from 0 to 100. All counts come from grouped aggregations
with partial aggregation; totals over categories are taken with a window
over the already aggregated rows (one row per category and group), never
over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(100.0 * n, total.cast("double"))


def with_percents(counts: DataFrame, percents: dict[str, str]) -> DataFrame:
    """Add each column named in ``percents`` as the percentage of its count column's total, 0 if that total is 0.

    The totals are scalar subqueries over the counts, so the rows stay where they are.
    """
    return counts.withColumns({name: F.coalesce(_pct(F.col(n), counts.agg(F.sum(n)).scalar()), F.lit(0.0)) for name, n in percents.items()})


def share_contrast(df: DataFrame, category: str, group: str, a: str, b: str,
                   distinct: str | None = None) -> DataFrame:
    """Each category's count and share within groups ``a`` and ``b``, and the difference.

    ``n_a`` counts rows (or distinct ``distinct`` values) of group ``a`` in the
    category; ``pct_a = 100 * n_a / total_a`` where ``total_a`` is the sum of
    ``n_a`` over all categories. ``difference = pct_b - pct_a``. Categories
    that neither group has are kept with zeros.
    """
    if distinct:
        df = df.select(category, group, distinct).dropDuplicates([category, group, distinct])
    counts = df.groupBy(category).agg(
        F.count_if(F.col(group) == a).alias("n_a"),
        F.count_if(F.col(group) == b).alias("n_b"),
    )
    everything = Window.partitionBy()
    return (
        counts.withColumn("pct_a", _pct(F.col("n_a"), F.sum("n_a").over(everything)))
        .withColumn("pct_b", _pct(F.col("n_b"), F.sum("n_b").over(everything)))
        .withColumn("difference", F.col("pct_b") - F.col("pct_a"))
    )


def prevalence_contrast(members: DataFrame, assignments: DataFrame, member: str, group: str,
                        category: str, a: str, b: str) -> DataFrame:
    """Percent of each group's members that carry a category, and the difference.

    The denominator is the group's size (``size_a``), members without any
    category included; ``members`` holds one row per ``(member, group)``.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    cells = (
        assignments.select(member, category).dropDuplicates([member, category])
        .join(members.select(member, group), member, "inner")
        .groupBy(category, group).agg(F.count(F.lit(1)).alias("n"))
        # one row per group: its size joins on the group key
        .join(F.broadcast(sizes), group, "inner")
    )
    wide = cells.groupBy(category).agg(
        F.coalesce(F.sum(F.when(F.col(group) == a, F.col("n"))), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum(F.when(F.col(group) == b, F.col("n"))), F.lit(0)).cast("bigint").alias("n_b"),
        F.max(F.when(F.col(group) == a, F.col("size"))).alias("size_a"),
        F.max(F.when(F.col(group) == b, F.col("size"))).alias("size_b"),
    )
    return (
        wide.withColumn("pct_a", F.coalesce(_pct(F.col("n_a"), F.col("size_a")), F.lit(0.0)))
        .withColumn("pct_b", F.coalesce(_pct(F.col("n_b"), F.col("size_b")), F.lit(0.0)))
        .withColumn("difference", F.col("pct_b") - F.col("pct_a"))
        .drop("size_a", "size_b")
    )


def crosstab_percent(df: DataFrame, row: str, col: str, normalize: str = "column",
                     distinct: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Contingency table of ``row`` by ``col`` with counts and percents.

    ``normalize="column"`` divides by the column total (each group sums to
    100); ``"row"`` by the row total. With ``by``, such as a year, every value of
    those columns has a table and totals of its own. Only non-empty cells are returned.
    """
    counter = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    cells = df.groupBy(*by, row, col).agg(counter.alias("n"))
    whole = Window.partitionBy(*by, col if normalize == "column" else row)
    return cells.withColumn("pct", _pct(F.col("n"), F.sum("n").over(whole)))


def share_by_period(df: DataFrame, period: str, category: str, doc: str) -> DataFrame:
    """Share of each category per period on a full period-by-category grid.

    ``n`` counts distinct ``doc`` per cell, 0 where absent; ``pct`` divides by
    the period's sum over categories. Categories whose counts sum to 0 never
    appear, since the grid is built from categories present. Rows with a
    NULL category add their period to the grid and nothing else.
    """
    cells = df.groupBy(period, category).agg(F.count_distinct(doc).alias("n"))
    # The grid is periods x categories present; both sets come from the
    # aggregated cells, so the window below only ever sees aggregated rows.
    with_periods = cells.withColumn("_periods", F.collect_set(period).over(Window.partitionBy()))
    per_category = with_periods.filter(F.col(category).isNotNull()).groupBy(category).agg(
        F.first("_periods").alias("_periods"),
        F.map_from_entries(F.collect_list(F.struct(period, "n"))).alias("_n"),
    )
    full = per_category.select(category, F.explode("_periods").alias(period), "_n").select(
        period, category, F.coalesce(F.element_at("_n", F.col(period)), F.lit(0)).cast("bigint").alias("n"))
    return full.withColumn("pct", _pct(F.col("n"), F.sum("n").over(Window.partitionBy(period))))


def class_profile(facts: DataFrame, assignments: DataFrame, segment: str, group: str,
                  doc: str = "patent_id", category: str = "field_id") -> DataFrame:
    """Share of each segment-and-group's fact rows per category.

    Each fact row counts once per distinct category of its document;
    ``share = n / total`` within ``(segment, group)``, 0 when the total is 0.
    """
    cats = assignments.select(doc, category).dropDuplicates([doc, category])
    counts = facts.select(doc, segment, group).join(cats, doc, "inner").groupBy(segment, group, category).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(segment, group))
    return counts.withColumn("share", F.coalesce(F.try_divide(F.col("n").cast("double"), total), F.lit(0.0)))


def group_proportion(df: DataFrame, key: str, label: str, positive, known: Sequence) -> DataFrame:
    """Share of ``positive`` labels among rows with a known label, per key.

    Keys without any known row are dropped.
    """
    lab = F.col(label)
    return (
        df.filter(lab.isin(*known)).groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_known"), F.count_if(lab == positive).alias("n_positive"))
        .withColumn("share", F.col("n_positive") / F.col("n_known"))
    )


def group_profile(df: DataFrame, group: str, metrics: dict[str, Column], a: str, b: str,
                  a_name: str = "a", b_name: str = "b") -> DataFrame:
    """Named metrics (means of expressions, NULLs skipped) per group, side by side with their difference.

    ``metrics`` maps a name to a numeric or boolean expression; booleans give
    proportions. One row per metric: ``value_<a_name>``, ``value_<b_name>``
    and ``difference = a - b``.
    """
    aggs = []
    for name, expr in metrics.items():
        expr = expr.cast("double")
        aggs.append(F.avg(F.when(F.col(group) == a, expr)).alias(f"{name}__a"))
        aggs.append(F.avg(F.when(F.col(group) == b, expr)).alias(f"{name}__b"))
    wide = df.filter(F.col(group).isin(a, b)).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"{name}__a").alias("va"), F.col(f"{name}__b").alias("vb"))
        for name in metrics
    ])
    long = wide.select(F.inline(rows))
    return long.select(
        "metric",
        F.col("va").alias(f"value_{a_name}"),
        F.col("vb").alias(f"value_{b_name}"),
        (F.col("va") - F.col("vb")).alias("difference"),
    )


def cumulative_profile(profile: DataFrame, segment: str, group: str, category: str, share: str,
                       focus: str, other: str, k: int = 20) -> DataFrame:
    """Running shares of the top ``k`` categories, ranked by the ``focus`` group's mean share over segments.

    ``profile`` holds ``(segment, group, category, share)``; absent cells
    count as 0. Every category's focus share summed over segments ranks the
    categories (dividing by the number of segments would not change the
    order). One row per (segment, rank) with ``cum_<focus>``, ``cum_<other>``
    and ``gap``; the slots per segment are generated from ``k``, and the
    ranked list (at most ``k`` rows) is broadcast.
    """
    ranked = (
        profile.groupBy(category).agg(
            F.sum(F.when(F.col(group) == focus, F.col(share)).otherwise(0.0)).alias("_s"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("_s"), category)))
        .filter(F.col("rank") <= k).select("rank", category)
    )
    slots = profile.select(segment).distinct().select(segment, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    cells = profile.groupBy(segment, category).agg(
        F.sum(F.when(F.col(group) == focus, F.col(share))).alias("_f"),
        F.sum(F.when(F.col(group) == other, F.col(share))).alias("_o"))
    grid = slots.join(F.broadcast(ranked), "rank", "inner").join(cells, [segment, category], "left")
    w = Window.partitionBy(segment).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.select(
        segment, F.col("rank").cast("int").alias("rank"), category,
        F.sum(F.coalesce(F.col("_f"), F.lit(0.0))).over(w).alias(f"cum_{focus}"),
        F.sum(F.coalesce(F.col("_o"), F.lit(0.0))).over(w).alias(f"cum_{other}"),
    )
    return out.withColumn("gap", F.col(f"cum_{focus}") - F.col(f"cum_{other}"))


def class_highlights(df: DataFrame, category: str, group: str, a: str, b: str, k: int = 10) -> DataFrame:
    """Categories at both ends of the count difference ``n_b - n_a``, and the most shared ones.

    Lists: ``more_b`` (largest ``n_b - n_a``), ``more_a`` (largest
    ``n_a - n_b``) and ``shared`` (lowest ``|n_b - n_a| - (n_a + n_b)``), each
    the top ``k`` with ties by category; the rankings run over the
    per-category counts only.
    """
    counts = df.groupBy(category).agg(F.count_if(F.col(group) == a).alias("n_a"),
                                      F.count_if(F.col(group) == b).alias("n_b"))
    lists = {
        "more_b": F.col("n_b") - F.col("n_a"),
        "more_a": F.col("n_a") - F.col("n_b"),
        "shared": (F.col("n_a") + F.col("n_b")) - F.abs(F.col("n_b") - F.col("n_a")),
    }
    parts = []
    for name, score in lists.items():
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(score.desc(), category)))
        parts.append(ranked.filter(F.col("rank") <= k).select(F.lit(name).alias("list"), F.col("rank").cast("int"),
                                                              category, "n_a", "n_b"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
