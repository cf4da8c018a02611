"""A Spark data source for large JSON files that hold one array of records.

``spark.read.format("json_array")`` gives the records one by one as text, in
bounded memory at any file size, and keeps the whole records of a file that was cut off.
"""

from __future__ import annotations

import io
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import TextIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "path string, source_file string, retrieved_at timestamp, position long, record string, problem string"
CHUNK = 1 << 20
# A record longer than this counts as a fault of the file, which bounds the memory for a broken one.
LONGEST_RECORD = 256 << 20
BATCH = 8 << 20


def array_records(source: TextIO, key: str) -> Iterator[str]:
    """The text of every element of the file's array, which is the file itself or the value under ``key``.

    The array may end without its closing brackets. Raises ``ValueError`` after the last
    whole element if the file ends within one, is no such array, or is not JSON.
    """
    decoder = json.JSONDecoder()
    held, at, ended = source.read(CHUNK), 0, False

    def more() -> None:
        nonlocal held, at, ended
        if len(held) - at > LONGEST_RECORD:
            raise ValueError("a record is too long or broken")
        # What is held doubles, so an element that needs many reads is not parsed once for each.
        new = source.read(max(CHUNK, len(held) - at))
        held, at, ended = held[at:] + new, 0, not new

    held = held.lstrip("\ufeff \t\r\n")
    if not held.startswith("["):
        while (place := held.find(f'"{key}"')) < 0 or (opening := held.find("[", place)) < 0:
            if ended:
                raise ValueError(f"no array under {key}")
            more()
        at = opening
    at += 1
    while True:
        while at < len(held) and held[at] in " \t\r\n,":
            at += 1
        if at == len(held):
            if ended:
                return
            more()
            continue
        if held[at] == "]":
            return
        try:
            _, end = decoder.raw_decode(held, at)
        except ValueError:
            end = None
        # A number at the end of what is held may go on in what is not.
        if end is None or (end == len(held) and not ended):
            if ended:
                raise ValueError("the file ends within a record")
            more()
            continue
        yield held[at:end]
        at = end


def _text(stream: pa.NativeFile) -> TextIO:
    """The stream as UTF-8 text; bytes that are no UTF-8 become replacement characters."""
    return io.TextIOWrapper(io.BufferedReader(stream, CHUNK), "utf-8", errors="replace", newline="")


@dataclass
class File(InputPartition):
    path: str
    changed: datetime | None


class ArrayReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.key = options["path"], options.get("key", "")

    def partitions(self) -> list[File]:
        """One file per task: every file of a folder, or the file given."""
        path = self.path if "://" in self.path or self.path.startswith("file:") else os.path.abspath(self.path)
        files, at = FileSystem.from_uri(path)
        found = [files.get_file_info(at)]
        if found[0].type == FileType.Directory:
            found = [info for info in files.get_file_info(FileSelector(at, recursive=True)) if info.type == FileType.File and not info.base_name.startswith((".", "_"))]
        elif found[0].type == FileType.NotFound:
            raise FileNotFoundError(self.path)
        root = path.removesuffix("/")
        return [File(root + info.path[len(at.rstrip("/")):], info.mtime) for info in found]

    def read(self, partition: File) -> Iterator[pa.RecordBatch]:
        files, at = FileSystem.from_uri(partition.path)
        name, held, size, n = os.path.basename(partition.path), [], 0, 0

        def batch(records: list[str | None], problem: str | None = None) -> pa.RecordBatch:
            k = len(records)
            return pa.record_batch([
                pa.array([partition.path] * k), pa.array([name] * k), pa.array([partition.changed] * k, pa.timestamp("us", "UTC")),
                pa.array(range(n - k, n), pa.int64()), pa.array(records, pa.string()), pa.array([problem] * k, pa.string())],
                ["path", "source_file", "retrieved_at", "position", "record", "problem"])

        problem = None
        with _text(files.open_input_stream(at)) as source:
            records = array_records(source, self.key)
            while True:
                try:
                    record = next(records, None)
                except ValueError as fault:
                    record, problem = None, str(fault)
                if record is None:
                    break
                held.append(record)
                size, n = size + len(record), n + 1
                if size > BATCH:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)
        if problem:
            n += 1
            yield batch([None], problem)


class JsonArraySource(DataSource):
    """``path`` names a file or a folder, ``key`` the array's name where it is not the whole file.

    ``record`` is the text of one element and ``position`` its number in the file. A file with a
    fault has one more row, with ``problem`` and no record.
    """

    @classmethod
    def name(cls) -> str:
        return "json_array"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArrayReader:
        return ArrayReader(self.options)
