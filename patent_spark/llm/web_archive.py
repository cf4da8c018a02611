"""Web archives in WARC format, compressed record by record with a Zstandard dictionary.

Every archive starts with a skippable frame that holds its dictionary, built from the
archive's own records. Each record is a frame of its own, so a reader that knows a
record's offset can open it alone, and small pages still compress well because the
dictionary holds what they share. A payload that was stored before is kept as a
``revisit`` record that names the first one.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.groups import with_group
from patent_spark.sources.tables import new_output_dir, read_table

# First bytes of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
MANIFEST = "path string, n_records long, record_bytes long, archive_bytes long"
RECORDS = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def with_first_payload(pages: DataFrame, key: str, payload: str, min_bytes: int = 100) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` and ``first_key``, the smallest key under which a row's payload stands.

    ``first_key`` is null for payloads under ``min_bytes`` and for those that stand once.
    A null payload counts as an empty one. A row without a key is never the first.
    """
    text = F.coalesce(payload, F.lit(""))
    pages = pages.withColumns({"payload_bytes": F.octet_length(text).cast("long"), "payload_digest": F.sha2(text, 256)})
    firsts = (pages.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.min(key).alias("first_key"), F.count("*").alias("_copies")).filter("_copies > 1"))
    return with_group(pages, firsts, "payload_digest", "_copies", key).drop("_copies")


def _field(value: str) -> str:
    """A header value on one line, with white space and control characters as in a URI."""
    return re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", value)


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _page_record(row: dict, date: str) -> bytes:
    """The record of one page; a revisit holds only the headers of its response."""
    again = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    return _record({
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": f"<{_field(row['record_id'])}>", "WARC-Date": date,
        "WARC-Target-URI": _field(row["target_uri"] or row["record_id"]), "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": SAME_PAYLOAD if again else None, "WARC-Refers-To": f"<{_field(row['refers_to'])}>" if again else None,
        "Content-Type": "application/http; msgtype=response",
    }, http if again else http + (row["payload"] or b""))


def _dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread over the whole archive, of a hundred times its size in all; None if they are too few."""
    step = max(1, sum(map(len, records)) // (100 * size))
    try:
        return zstandard.train_dictionary(size, [record[:CHUNK] for record in records[::step]])
    except zstandard.ZstdError:
        return None


def write_archives(records: DataFrame, folder: str, date: datetime, archive_bytes: int = 32 << 20, dictionary_bytes: int = 64 << 10, level: int = 6) -> DataFrame:
    """Write ``records`` to archives in ``folder`` when the result is computed, and return a row per archive.

    ``records`` has ``record_id`` (a URI), ``target_uri``, ``refers_to`` (the record
    that a revisit repeats, else null), ``payload_digest``, ``payload_bytes`` and
    ``payload`` (binary; not read for revisits). An archive ends when its records pass
    ``archive_bytes``, which is also what a task holds in memory besides one record.
    ``folder`` must be reachable from all executors: a shared path or the URI of a store that Arrow opens.

    Every attempt of a task writes files of its own name. Only those in the result
    are valid, so store it and read the archives through it; files of attempts
    that were lost or doubled are left behind and never read.
    """
    stamp = date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def store(held: list[bytes]) -> pa.RecordBatch:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        about = _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp, "WARC-Filename": name, "Content-Type": "application/warc-fields"},
                        b"format: WARC File Format 1.1\r\n")
        shared = _dictionary(held, dictionary_bytes)
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            if shared:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared.as_bytes())
            for record in [about, *held]:
                out.write(packer.compress(record))
            size = out.tell()
        return pa.record_batch([[f"{folder}/{name}"], [len(held)], [sum(map(len, held))], [size]], ["path", "n_records", "record_bytes", "archive_bytes"])

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        size = 0
        for part in parts:
            for row in zip(*part.columns):
                held.append(_page_record({name: value.as_py() for name, value in zip(part.schema.names, row)}, stamp))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield store(held)
                    held, size = [], 0
        if held:
            yield store(held)

    columns = ["record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")]
    return records.select(*columns).mapInArrow(write, MANIFEST)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the next empty line, with names in lower case, and their size; both empty at the end of the stream."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.strip().decode()
    return fields, size


def read_records(source: io.RawIOBase, with_payload: bool) -> Iterator[tuple]:
    """The page records of one archive, read from its start to its end in bounded memory."""
    head, shared = source.read(8), None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", head[4:])[0]))
    else:
        source.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(source, read_across_frames=True), CHUNK)
    while fields := _headers(stream)[0]:
        left = int(fields["content-length"])
        if fields["warc-type"] == "warcinfo":
            stream.read(left + 4)
            continue
        http, size = _headers(stream)
        left -= size
        digest, size, kept = hashlib.sha256(), 0, []
        while left > 0 and (data := stream.read(min(left, CHUNK))):
            digest.update(data)
            size, left = size + len(data), left - len(data)
            if with_payload:
                kept.append(data)
        if left:
            raise ValueError("an archive ends within a record")
        stream.read(4)
        again = fields["warc-type"] == "revisit"
        said = fields["warc-payload-digest"].removeprefix("sha256:")
        if not again and said != digest.hexdigest():
            raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
        yield (fields["warc-record-id"][1:-1], fields["warc-target-uri"], fields["warc-type"], fields["warc-refers-to"][1:-1] if again else None,
               int(http["content-length"]) if again else size, said, b"".join(kept) if with_payload and not again else None)


def read_archives(manifest: DataFrame, tasks: int, with_payload: bool = False) -> DataFrame:
    """Every page record of the archives that ``manifest`` lists by ``path``, dealt to ``tasks`` tasks.

    Digests of full payloads are recomputed from what was read, and a difference is an
    error. A revisit has the size and digest of the payload that it refers to.
    ``payload`` is null unless asked for, and for revisits.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path in part.column("path").to_pylist():
                files, at = FileSystem.from_uri(path)
                with files.open_input_file(at) as source:
                    held, size = [], 0
                    for record in read_records(source, with_payload):
                        held.append(record)
                        size += 1000 + len(record[-1] or b"")
                        if size > 8 * CHUNK:
                            yield _batch(held, names)
                            held, size = [], 0
                    if held:
                        yield _batch(held, names)

    return manifest.select("path").repartition(tasks).mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, equal payloads once, and report what the archives hold for each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    uri = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    first = F.concat(F.lit("urn:page:"), F.col("first_key").cast("string"))
    records = with_first_payload(pages, "page_id", "html").select(
        uri.alias("record_id"), F.col("url").alias("target_uri"), F.when(~F.col("page_id").eqNullSafe(F.col("first_key")), first).alias("refers_to"),
        "payload_digest", "payload_bytes", F.encode("html", "utf-8").alias("payload"))
    folder = new_output_dir(spark, "archives")
    write_archives(records, folder, datetime.now(timezone.utc)).write.parquet(f"{folder}-manifest")
    manifest = spark.read.parquet(f"{folder}-manifest")
    tasks = max(1, min(manifest.count(), 4 * spark.sparkContext.defaultParallelism))
    return read_archives(manifest, tasks).select(
        F.expr("try_cast(substring(record_id, 10) as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(substring(refers_to, 10) as bigint)").alias("refers_to"))
