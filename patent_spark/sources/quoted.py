"""Records of delimited files whose quoted fields run over several lines, read by several tasks per file.

Whether a line break ends a record depends on the number of quotes before it in the whole
file. Each piece of a file therefore counts its quotes first. From these counts,
one number per piece, follows for every piece whether it begins within a quoted field.
Then all pieces cut their lines into records at the same time; records that run
over the end of a piece are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _runs(part: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each piece within a batch: ``(file, start of the piece)`` and lines in their order."""
    files, starts = part.column("file").dictionary_encode(), part.column("start").to_numpy()
    turns = np.flatnonzero((np.diff(files.indices.to_numpy()) != 0) | (np.diff(starts) != 0)) + 1
    edges = [0, *turns.tolist(), part.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield (files[a].as_py(), int(starts[a])), part.column("value").slice(a, b - a)


def _quotes(lines: pa.Array, backslash_escapes: bool) -> np.ndarray:
    """Quotes up to the end of each line, without those behind a backslash if it escapes them."""
    if backslash_escapes:
        lines = pc.replace_substring_regex(lines, r'\\[\\"]', "")
    return np.cumsum(pc.count_substring(lines, '"').to_numpy())


def _openings(pieces: list[T.Row]) -> dict[tuple[str, int], int | None]:
    """For every piece that begins within a record: the start of the piece in which that record begins."""
    found = {}
    for file, held in groupby(sorted(pieces, key=lambda row: (row.file, row.start)), key=lambda row: row.file):
        inside, opened = False, None
        for piece in held:
            found[file, piece.start] = opened if inside else None
            # A line break ends a record where the number of quotes before it in the file is even.
            ends_one = piece.ends_odd if inside else piece.ends_even
            now_inside = inside != bool(piece.n_quotes % 2)
            if now_inside and (ends_one or not inside):
                opened = piece.start
            inside = now_inside
    return found


def read_quoted_records(spark: SparkSession, path: str, backslash_escapes: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(records, lines)``: the text of every record after each file's first line, and the lines to release after use.

    ``lines`` is kept on the executors' disks between the two passes, so both see the
    same pieces; call ``lines.unpersist()`` once the records have been read.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")).persist(StorageLevel.DISK_ONLY)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], list] = {}
        for part in parts:
            for piece, values in _runs(part):
                before, ends_even, ends_odd = held.get(piece, [0, False, False])
                quotes = before + _quotes(values, backslash_escapes)
                held[piece] = [int(quotes[-1]), ends_even or bool((quotes % 2 == 0).any()), ends_odd or bool((quotes % 2 == 1).any())]
        if held:
            rows = [(*piece, *counts) for piece, counts in held.items()]
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], ["file", "start", "n_quotes", "ends_even", "ends_odd"])

    opened = _openings(lines.mapInArrow(count, "file string, start long, n_quotes long, ends_even boolean, ends_odd boolean").collect())

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, open_lines, record_of, before = None, [], None, 0

        def rest() -> Iterator[pa.RecordBatch]:
            if open_lines:
                yield _rows(["\n".join(open_lines)], piece, piece[1] if record_of is None else record_of)

        for part in parts:
            for now, values in _runs(part):
                if now != piece:
                    yield from rest()
                    piece, open_lines, record_of = now, [], opened[now]
                    before = 0 if record_of is None else 1
                    if now[1] == 0:
                        values = values.slice(1)
                if not len(values):
                    continue
                quotes = before + _quotes(values, backslash_escapes)
                ends = np.flatnonzero(quotes % 2 == 0)
                before = int(quotes[-1]) % 2
                texts, first = values.to_pylist(), 0
                records = []
                for end in ends.tolist():
                    text = texts[end] if end == first and not open_lines else "\n".join([*open_lines, *texts[first:end + 1]])
                    first, open_lines = end + 1, []
                    if record_of is not None:
                        yield _rows([text], piece, record_of)
                        record_of = None
                    elif text:
                        records.append(text)
                open_lines += texts[first:]
                if records:
                    yield _rows(records, piece, None)
        yield from rest()

    rows = lines.mapInArrow(cut, "file string, start long, record_of long, text string")
    whole = rows.filter("record_of is null").select("text")
    parts = rows.filter("record_of is not null").groupBy("file", "record_of").agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("p"))
    return whole.unionByName(parts.select(F.array_join("p.text", "\n").alias("text"))), lines


def _rows(texts: list[str], piece: tuple[str, int], record_of: int | None) -> pa.RecordBatch:
    n = len(texts)
    return pa.record_batch([pa.array([piece[0]] * n), pa.array([piece[1]] * n), pa.array([record_of] * n, pa.int64()), pa.array(texts)], ["file", "start", "record_of", "text"])
