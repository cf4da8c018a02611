"""Document-by-class matrices and class membership.

The matrix is kept as triplets ``(doc, class_id, value)``: sparse, built by
one grouped aggregation (partial sums per task before the shuffle, so a
class holding a large share of rows costs no more than any other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Class column picked by the first three letters of a classification scheme.
SCHEME_COLUMNS = {
    "wip": "field_id",
    "cpc": "group_id",
    "ipc": "section",
    "nbe": "subcategory_id",
    "usp": "mainclass_id",
}


def class_column(df: DataFrame, scheme: str | None = None) -> str:
    """The class column of an assignment table, from the scheme or the columns present."""
    if scheme:
        col = SCHEME_COLUMNS.get(scheme[:3].lower())
        if col is None:
            raise ValueError(f"unknown classification scheme: {scheme}")
        if col not in df.columns:
            raise ValueError(f"column {col} for scheme {scheme} is missing")
        return col
    for col in SCHEME_COLUMNS.values():
        if col in df.columns:
            return col
    raise ValueError("no class column found; name one or pass a scheme")


def class_matrix(df: DataFrame, doc_id: str = "patent_id", class_id: str | None = None,
                 rank: str | None = "sequence", scheme: str | None = None) -> DataFrame:
    """Triplets ``(doc_id, class_id, value)``; a cell holds ``rank + 1`` (1 without a rank).

    Repeated pairs add up; absent pairs are zero and give no row.
    """
    cls = class_id or class_column(df, scheme)
    cell = (F.col(rank).cast("bigint") + 1) if rank else F.lit(1).cast("bigint")
    return df.groupBy(F.col(doc_id), F.col(cls).alias("class_id")).agg(F.sum(cell).alias("value"))


def class_index(triplets: DataFrame) -> DataFrame:
    """``(class_id, class_index, n_classes)``: distinct classes numbered from 0 in code-point order.

    The distinct classes are aggregated first; the global numbering then
    runs over that small set only.
    """
    classes = triplets.select("class_id").distinct()
    return classes.select(
        "class_id",
        (F.row_number().over(Window.orderBy(F.col("class_id").cast("binary"))) - 1).cast("int").alias("class_index"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("n_classes"),
    )


def matrix_to_vectors(triplets: DataFrame, doc_id: str = "patent_id") -> DataFrame:
    """Sparse rows: per document the sorted class indices and matching values.

    ``n_classes`` is the number of distinct classes; the dense form equals
    these rows with zeros elsewhere.
    """
    cells = triplets.join(class_index(triplets), "class_id")
    rows = cells.groupBy(doc_id).agg(
        F.first("n_classes").alias("n_classes"),
        F.sort_array(F.collect_list(F.struct("class_index", "value"))).alias("_cells"))
    return rows.select(
        doc_id, "n_classes",
        F.col("_cells.class_index").alias("indices"),
        F.col("_cells.value").alias("values"),
    )


def matrix_to_wide(triplets: DataFrame, doc_id: str = "patent_id", classes: list[str] | None = None) -> DataFrame:
    """Dense zero-filled form, one column per class in sorted order.

    ``classes`` should be given for a known vocabulary; otherwise the
    distinct classes are looked up first (bounded by the class scheme).
    """
    if classes is None:
        classes = sorted(r[0] for r in triplets.select("class_id").distinct().collect())
    return triplets.groupBy(doc_id).pivot("class_id", classes).agg(F.sum("value")).fillna(0)


def class_membership(assignments: DataFrame, a: str, b: str, doc_id: str = "patent_id",
                     class_id: str = "field_id", exclusive: bool = False) -> DataFrame:
    """Documents in class ``a``, ``b`` or both; ``exclusive`` drops the overlap."""
    rows = assignments.filter(F.col(class_id).isin(a, b)).groupBy(doc_id).agg(
        F.bool_or(F.col(class_id) == a).alias("in_a"),
        F.bool_or(F.col(class_id) == b).alias("in_b"),
    )
    rows = rows.withColumn(
        "membership",
        F.when(F.col("in_a") & F.col("in_b"), "both").when(F.col("in_a"), "a").otherwise("b"))
    if exclusive:
        rows = rows.filter(F.col("membership") != "both")
    return rows


def set_overlap(assignments: DataFrame, a: str, b: str, doc_id: str = "patent_id",
                class_id: str = "field_id") -> DataFrame:
    """Documents carrying ``a`` or ``b``: ``side`` is ``both``, ``only_a`` or ``only_b``."""
    m = class_membership(assignments, a, b, doc_id, class_id)
    side = F.when(F.col("membership") == "both", "both").when(F.col("in_a"), "only_a").otherwise("only_b")
    return m.select(doc_id, side.alias("side"))
