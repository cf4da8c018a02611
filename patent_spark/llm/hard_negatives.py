"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives.

Vectors are stored along a Hilbert curve, in blocks of near neighbours, with the least
and the greatest value of every dimension per block and per region of blocks. From these
ranges follow the lowest and the highest score that an anchor can have within a block.
Regions that hold no score an anchor looks for are not read from the store, and blocks
that hold none are not multiplied. The search is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patent_spark.llm.hilbert import curve_places
from patent_spark.llm.words import mixed
from patent_spark.sources.tables import new_output_dir, read_table

BLOCK = 1024
REGION = 8 * BLOCK
# At most so many regions, so that their ranges stay small on the driver; larger tables have larger regions.
MOST_REGIONS = 1024
# Anchors that are searched for at a time, and those multiplied at a time with a block.
ANCHORS, SLICE = 32_768, 1024
# The curve runs through the dimensions that vary most.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
# Hits that a task holds before it keeps only the best ones.
HELD = 1 << 20
STORED = "region int, n_anchors long, low array<double>, high array<double>, ids binary, labels binary, anchors binary, vectors binary"


@dataclass
class Anchors:
    """Rows to search for, and the score windows that each looks into: the anchor's row, the lowest and the highest score."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels, anchor marks and vectors of a stored block."""
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["labels"], np.int64), np.frombuffer(row["anchors"], bool), np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)


def _matrix(column: pa.Array, n_dims: int) -> np.ndarray:
    """Vectors as rows of equal length; missing components are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == n_dims).all():
        return values.reshape(-1, n_dims)
    padded = np.zeros((len(column), n_dims))
    padded[np.arange(n_dims) < lengths[:, None]] = values
    return padded


def store_blocks(vectors: DataFrame, path: str) -> None:
    """Write ``id``, ``label``, ``anchor`` and ``vector`` in blocks along the curve, in one folder per region.

    Rows at one place of the curve are dealt out by id, so many equal vectors fill many regions.
    """
    ranges = vectors.select(F.posexplode("vector").alias("dim", "x")).groupBy("dim").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.variance("x").alias("spread"), F.count("*").alias("n")).orderBy("dim").collect()
    n_dims, n_rows = len(ranges), max((row.n for row in ranges), default=0)
    used = sorted(range(n_dims), key=lambda k: -(ranges[k].spread or 0))[:CURVE_DIMENSIONS]
    low = np.array([min(ranges[k].low, 0) if ranges[k].n < n_rows else ranges[k].low for k in used])
    width = np.array([max(ranges[k].high, 0) for k in used]) - low

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            points = (_matrix(part.column("vector"), n_dims)[:, used] - low) / np.where(width > 0, width, 1) * (1 << CURVE_BITS)
            places = curve_places(np.clip(points, 0, (1 << CURVE_BITS) - 1), CURVE_BITS) if used else np.zeros(part.num_rows, np.int64)
            yield pa.record_batch([*part.columns, pa.array(places)], [*part.schema.names, "place"])

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in parts:
            while part.num_rows:
                room = BLOCK - sum(batch.num_rows for batch in held)
                held.append(part.slice(0, room))
                part = part.slice(room)
                if part.num_rows or sum(batch.num_rows for batch in held) == BLOCK:
                    yield _packed(held, n_dims)
                    held = []
        if held:
            yield _packed(held, n_dims)

    regions = int(min(MOST_REGIONS, n_rows // REGION + 1))
    placed = vectors.mapInArrow(place, "id long, label long, anchor boolean, vector array<double>, place long")
    ordered = placed.repartitionByRange(regions, "place", "id").sortWithinPartitions("place", "id").withColumn("region", F.spark_partition_id())
    ordered.mapInArrow(pack, STORED).write.partitionBy("region").option("compression", "zstd").parquet(path)


def _packed(held: list[pa.RecordBatch], n_dims: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    vectors = _matrix(rows.column("vector").combine_chunks(), n_dims)
    anchors = rows.column("anchor").to_numpy()
    found = {
        "region": rows.column("region")[0].as_py(), "n_anchors": int(anchors.sum()), "low": vectors.min(axis=0).tolist(), "high": vectors.max(axis=0).tolist(),
        "ids": rows.column("id").to_numpy().tobytes(), "labels": rows.column("label").to_numpy().tobytes(), "anchors": anchors.astype(bool).tobytes(), "vectors": vectors.tobytes(),
    }
    return pa.record_batch([pa.array([value], kind) for value, kind in zip(found.values(), (pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), *[pa.binary()] * 4))], list(found))


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each vector with any point whose dimensions lie from ``low`` to ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low + down @ high, up @ high + down @ low


def best(windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Which hits are among the first ``n`` of their window: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, windows))
    first = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[place < n]


def _open_windows(anchors: Anchors, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Numbers of the windows that a score within these ranges of the dimensions can fall into."""
    least, greatest = score_bounds(anchors.vectors, low, high)
    return np.flatnonzero((greatest[anchors.rows] >= anchors.low) & (least[anchors.rows] <= anchors.high))


def _hits(anchors: Anchors, row: dict, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows, scores and ids of the rows of one block that fall into a window of an anchor."""
    wanted = _open_windows(anchors, np.array(row["low"]), np.array(row["high"]))
    if not len(wanted):
        return
    ids, labels, _, vectors = _unpacked(row)
    for part in np.split(wanted, range(SLICE, len(wanted), SLICE)):
        # The windows of one anchor stand together and share its scores.
        rows, of = np.unique(anchors.rows[part], return_inverse=True)
        scores = anchors.vectors[rows] @ vectors.T
        fits = ((anchors.labels[rows, None] == labels) == same) & (anchors.ids[rows, None] != ids)
        inside = fits[of] & (scores[of] >= anchors.low[part, None]) & (scores[of] <= anchors.high[part, None])
        window, hit = np.nonzero(inside)
        yield part[window], scores[of[window], hit], ids[hit]


def _search(store: DataFrame, anchors: Anchors, same: bool, n: int) -> DataFrame:
    """The first ``n`` rows in every window, of the anchor's own label or of the others: ``window``, ``id``, ``score``, ``rank``."""
    shared = store.sparkSession.sparkContext.broadcast(anchors)

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in parts:
            for row in part.to_pylist():
                for hits in _hits(shared.value, row, same):
                    held.append(hits)
                    size += len(hits[0])
                    if size > HELD:
                        held = [_first(held, n)]
                        size = 0
        if held:
            yield pa.record_batch(list(map(pa.array, _first(held, n))), ["window", "score", "id"])

    found = store.select("low", "high", "ids", "labels", "anchors", "vectors").mapInArrow(scan, "window long, score double, id long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def _first(held: list[tuple], n: int) -> tuple[np.ndarray, ...]:
    columns = tuple(map(np.concatenate, zip(*held)))
    kept = best(*columns, n)
    return tuple(column[kept] for column in columns)


def _regions(zones: dict[int, tuple[np.ndarray, np.ndarray]], anchors: Anchors) -> list[int]:
    """Regions that may hold a score in some window."""
    return [region for region, (low, high) in zones.items() if len(_open_windows(anchors, low, high))]


def _anchor_groups(counts: dict[int, int]) -> Iterator[tuple[list[int], int, int]]:
    """Neighbouring regions with about ``ANCHORS`` anchors in all; a region with more comes in several parts by hash."""
    group: list[int] = []
    for region, n in sorted(counts.items()):
        if group and sum(counts[k] for k in group) + n > ANCHORS:
            yield group, 0, 1
            group = []
        if n > ANCHORS:
            parts = -(-n // ANCHORS)
            yield from (([region], part, parts) for part in range(parts))
        elif n:
            group.append(region)
    if group:
        yield group, 0, 1


def _read_anchors(store: DataFrame, part: int, parts: int, n: int) -> Anchors:
    """The anchors of some regions, each with a window for its first ``n`` positives.

    The window begins at the score of the ``n``-th one in the anchor's own block, if there are so many.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, marked, vectors = _unpacked(row)
                at = np.flatnonzero(marked & (mixed(ids.view(np.uint64)) % np.uint64(parts) == part))
                if not len(at):
                    continue
                scores = vectors[at] @ vectors.T
                scores[(labels[at, None] != labels) | (ids[at, None] == ids)] = -np.inf
                low = np.partition(scores, -n, axis=1)[:, -n] if len(ids) >= n else np.full(len(at), -np.inf)
                yield pa.record_batch([pa.array(ids[at]), pa.array(labels[at]), pa.array(low), pa.array([vector.tobytes() for vector in vectors[at]])], ["id", "label", "low", "vector"])

    found = store.filter("n_anchors > 0").select("ids", "labels", "anchors", "vectors").mapInArrow(read, "id long, label long, low double, vector binary").toArrow()
    ids, first = np.unique(found.column("id").to_numpy(), return_index=True)
    vectors = np.stack([np.frombuffer(vector, np.float64) for vector in found.column("vector").take(first).to_pylist()])
    return Anchors(ids, found.column("label").to_numpy()[first], vectors, np.arange(len(ids)), found.column("low").to_numpy()[first], np.full(len(ids), np.inf))


def mine_hard_negatives(vectors: DataFrame, folder: str, n_positives: int = 5, n_negatives: int = 5, percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score within ``percent`` of the positive.

    ``vectors`` has ``id``, ``label``, ``anchor`` (boolean) and ``vector`` (whole numbers
    as doubles; scores are exact while they stay under 2 ** 53). Rows with a null among
    these, also within the vector, take no part; shorter vectors count as filled up with zeros. Scores are inner products.
    Equal scores are ordered by id. An anchor's positives are the ``n_positives``
    highest-scoring other rows of its label. Repeated rows are candidates of their own and one anchor;
    without anchors or partners the result is empty.

    The store of blocks and the results are written to new folders under ``folder``. Anchors are
    taken some ten thousand at a time and sent to all tasks, so memory is bounded at any number of them.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), "anchor", F.col("vector").cast("array<double>")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("anchor").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    store_blocks(vectors, f"{folder}/blocks")
    store = spark.read.schema(STORED).parquet(f"{folder}/blocks")
    ranges = store.select("region", F.posexplode(F.arrays_zip("low", "high")).alias("dim", "r")).groupBy("region", "dim").agg(F.min("r.low").alias("low"), F.max("r.high").alias("high"))
    zones = {row.region: (np.array([low for _, low, _ in row.r]), np.array([high for _, _, high in row.r]))
             for row in ranges.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("dim", "low", "high"))).alias("r")).collect()}
    counts = {row.region: row.n for row in store.groupBy("region").agg(F.sum("n_anchors").alias("n")).collect()}

    found = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], found).write.parquet(f"{folder}/found/group=none")
    for k, (regions, part, parts) in enumerate(_anchor_groups(counts)):
        anchors = _read_anchors(store.filter(F.col("region").isin(regions)), part, parts, n_positives)
        positives = _search(store.filter(F.col("region").isin(_regions(zones, anchors))), anchors, True, n_positives).toArrow().sort_by([("window", "ascending"), ("rank", "ascending")])
        rows, scores = positives.column("window").to_numpy(), positives.column("score").to_numpy()
        windows = Anchors(anchors.ids, anchors.labels, anchors.vectors, rows, np.ceil(percent[0] * scores / 100), np.floor(percent[1] * scores / 100))
        pairs = spark.createDataFrame(pa.table({"window": np.arange(len(rows)), "anchor_id": anchors.ids[rows], "positive_id": positives.column("id"), "positive_score": scores.astype(np.int64)}))
        negatives = _search(store.filter(F.col("region").isin(_regions(zones, windows))), windows, False, n_negatives)
        negatives.join(pairs, "window").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"),
        ).write.parquet(f"{folder}/found/group={k}")
    return spark.read.schema(found).parquet(f"{folder}/found").drop("group")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings, after one in seven labels has been replaced by the next.

    Components are scaled to whole numbers. Rows with a component that is null or not finite take no part.
    """
    rows = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.filter(finite).select(
        F.col("vec_id").alias("id"), label.alias("label"), (F.col("vec_id") % 100 == 0).alias("anchor"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"))
    return mine_hard_negatives(vectors, new_output_dir(spark, "hard-negatives"))
