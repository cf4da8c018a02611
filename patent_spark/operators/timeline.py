"""Examination timelines: pairing start and end events, and per-application timings.

Span pairing is a first-in-first-out queue per (application, span): a
barrier event empties the queue, an end event takes the oldest waiting
start, a start joins the queue. It is computed with running sums over
window frames instead of a loop:

* ``seg``: running count of barriers (a barrier opens a new segment);
* ``cs``, ``ce``: running counts of starts and ends within the segment;
* ``w = ce - (cs - s)``: ends so far minus starts strictly before the row;
* ``u = max(0, max of w over earlier rows)``: ends left unmatched so far.

An end row is matched when ``w <= u``, to the ``(ce - u)``-th start of its
segment. Starts and matched ends are then brought together by one grouped
step on ``(application, span, seg, index)``. Every window and the group are
keyed by the application first, so the whole job needs one shuffle by
application (none when the input is already partitioned by it).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Span:
    """A named span: regexes (unanchored searches) for start, end and barrier event codes."""

    name: str
    start: str
    end: str
    before: str


# The three default spans of the examination timeline.
DEFAULT_SPANS = (
    Span("Initial Classification", r"^PGPC$", r"^(?:OI|PG$)", r"^DOCK$"),
    Span("Art Unit to Examiner", r"^DOCK$", r"^FWDX$", r"^(?:CTFR|EX\.R|N/=\.)"),
    Span("Examiner to Action", r"^FWDX$", r"^(?:CT|EX\.R|N/=\.)", r"^(?:DOCK$|A)"),
)


def _flag(code, pattern: str):
    return F.coalesce(F.col(code).rlike(pattern), F.lit(False)).cast("int")


def event_spans(events: DataFrame, key: str = "application_number", date: str = "event_date",
                code: str = "event_code", order: str = "position", spans: Sequence[Span] = DEFAULT_SPANS) -> DataFrame:
    """Pair start and end events per key and span; one row per pair with the days between.

    Events without a date are dropped; the rest are ordered by ``date`` and
    then ``order`` (a unique tie-break such as the stored position).
    ``start`` and ``end`` count backwards: ``n - k + 1`` for ordinal ``k``
    among the key's ``n`` dated events.
    """
    valid = events.filter(F.col(date).isNotNull()).select(key, date, code, order)
    by_key = Window.partitionBy(key)
    ev = valid.withColumn("_k", F.row_number().over(by_key.orderBy(date, order))).withColumn(
        "_n", F.count(F.lit(1)).over(by_key))
    flags = F.array(*[
        F.struct(F.lit(s.name).alias("span"), _flag(code, s.start).alias("s"), _flag(code, s.end).alias("e"),
                 _flag(code, s.before).alias("b"))
        for s in spans
    ])
    ev = ev.select(key, date, code, "_k", "_n", F.explode(flags).alias("_f")).select(
        key, date, code, "_k", "_n", "_f.*").filter((F.col("s") + F.col("e") + F.col("b")) > 0)
    upto = Window.unboundedPreceding
    w_span = Window.partitionBy(key, "span").orderBy("_k").rowsBetween(upto, 0)
    ev = ev.withColumn("seg", F.sum("b").over(w_span))
    w_seg = Window.partitionBy(key, "span", "seg").orderBy("_k")
    ev = ev.withColumn("cs", F.sum("s").over(w_seg.rowsBetween(upto, 0))).withColumn(
        "ce", F.sum("e").over(w_seg.rowsBetween(upto, 0)))
    ev = ev.withColumn("w", F.col("ce") - (F.col("cs") - F.col("s")))
    ev = ev.withColumn("u", F.greatest(F.lit(0), F.coalesce(F.max("w").over(w_seg.rowsBetween(upto, -1)), F.lit(0))))
    info = F.struct(F.col("_k"), F.col(date).alias("d"), F.col(code).alias("c"))
    roles = F.array(
        F.when(F.col("s") == 1, F.struct(F.lit("s").alias("role"), F.col("cs").alias("idx"), info.alias("i"))),
        F.when((F.col("e") == 1) & (F.col("w") <= F.col("u")),
               F.struct(F.lit("e").alias("role"), (F.col("ce") - F.col("u")).alias("idx"), info.alias("i"))),
    )
    parts = ev.select(key, "span", "seg", "_n", F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("_r"))
    pairs = parts.groupBy(key, "span", "seg", F.col("_r.idx").alias("idx")).agg(
        F.first("_n").alias("_n"),
        F.max(F.when(F.col("_r.role") == "s", F.col("_r.i"))).alias("st"),
        F.max(F.when(F.col("_r.role") == "e", F.col("_r.i"))).alias("en"),
    ).filter(F.col("st").isNotNull() & F.col("en").isNotNull())
    return pairs.select(
        key, "span",
        (F.col("_n") - F.col("st._k") + 1).cast("int").alias("start"),
        F.col("st.d").alias("start_date"),
        F.col("st.c").alias("start_event"),
        (F.col("_n") - F.col("en._k") + 1).cast("int").alias("end"),
        F.col("en.d").alias("end_date"),
        F.col("en.c").alias("end_event"),
        F.datediff(F.col("en.d"), F.col("st.d")).alias("days"),
    )


def timing_summary(applications: DataFrame, spans: DataFrame, key: str = "application_number") -> DataFrame:
    """Per application: first duration of each default span, mean action days, rounds, any acceptance.

    The first duration is that of the pair with the earliest start date
    (ties: the larger backwards ``start``, i.e. the earlier event).
    ``rounds`` counts Examiner to Action pairs (0 if none); ``any_accepts``
    is true when one of them ends in a code other than CTNF or CTFR.
    Applications without pairs keep a row.
    """
    first_key = F.struct(F.col("start_date"), -F.col("start"))

    def first_days(name: str):
        return F.min_by(F.when(F.col("span") == name, F.col("days")),
                        F.when(F.col("span") == name, first_key))

    action = F.col("span") == "Examiner to Action"
    per_app = spans.groupBy(key).agg(
        first_days("Initial Classification").alias("initial_classification_days"),
        first_days("Art Unit to Examiner").alias("art_unit_days"),
        first_days("Examiner to Action").alias("first_action_days"),
        F.avg(F.when(action, F.col("days"))).alias("mean_action_days"),
        F.count_if(action).cast("int").alias("rounds"),
        F.bool_or(action & ~F.col("end_event").isin("CTNF", "CTFR")).alias("any_accepts"),
    )
    out = applications.select(key).join(per_app, key, "left")
    return out.select(
        key,
        F.col("initial_classification_days").cast("int"),
        F.col("art_unit_days").cast("int"),
        F.col("first_action_days").cast("int"),
        "mean_action_days",
        F.coalesce(F.col("rounds"), F.lit(0)).cast("int").alias("rounds"),
        F.coalesce(F.col("any_accepts"), F.lit(False)).alias("any_accepts"),
    )


def head_cycle_days(events: DataFrame, key: str = "application_number", position: str = "position") -> DataFrame:
    """Days from the first stored ``FWDX`` to the first stored action, in stored order without sorting.

    The action is the lowest-position code starting with CTNF, CTFR, EX.R or
    N/=. ; it may precede the forward, so days can be negative. Keys lacking
    either event give no row; invalid dates give NULL days.
    """
    is_fwd = F.col("event_code") == "FWDX"
    is_act = F.col("event_code").rlike(r"^(?:CTNF|CTFR|EX\.R|N/=\.)")
    ev = F.struct(F.col(position).alias("p"), F.col("event_date").alias("d"), F.col("event_code").alias("c"))
    agg = events.groupBy(key).agg(
        F.min(F.when(is_fwd, ev)).alias("f"),
        F.min(F.when(F.coalesce(is_act, F.lit(False)), ev)).alias("a"),
    ).filter(F.col("f").isNotNull() & F.col("a").isNotNull())
    return agg.select(
        key, F.col("f.d").alias("forward_date"), F.col("a.d").alias("action_date"),
        F.col("a.c").alias("action_event"), F.datediff(F.col("a.d"), F.col("f.d")).alias("days"))
