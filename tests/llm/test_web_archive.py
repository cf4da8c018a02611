"""Archives are read back as written, also by a plain decoder, and equal payloads are stored once."""

import glob
import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.sql import functions as F

from patent_spark.llm import groups, web_archive

DAY = datetime(2024, 5, 17, tzinfo=timezone.utc)
RECORDS = "record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _pages(spark):
    # pages made up for the test
    long = "<p>" + "word " * 40
    texts = [long, long, "short", "short", None, "", "é" * 60, "é" * 60, long, "x" * 300_000, "a\r\n\r\nWARC/1.1\r\n" * 20]
    rows = [(k, f"http://a.example/{k}", text, 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no key", long, 1), (90, None, "y" * 100, 1), (91, "http://a b\nc", "z", 1)], "page_id long, url string, html string, payload_bytes_ int")


def test_first_payload_is_the_smallest_key(spark):
    found = web_archive.with_first_payload(_pages(spark), "page_id", "html").collect()
    first = {row.page_id: row.first_key for row in found}
    assert len(found) == 15
    assert first == {0: 0, 1: 0, 2: None, 3: None, 4: None, 5: None, 6: 6, 7: 6, 8: 0, 9: None, 10: None, None: 0, 90: None, 91: None}
    assert all(row.payload_digest == hashlib.sha256((row.html or "").encode()).hexdigest() and row.payload_bytes == len((row.html or "").encode()) for row in found)


@pytest.mark.parametrize("largest", [0, 1, 1000])
def test_group_join_is_a_left_join(spark, monkeypatch, largest):
    monkeypatch.setattr(groups, "LARGEST", largest)
    rows = spark.createDataFrame([(k, None if k % 10 == 0 else "hot" if k % 3 else f"k{k % 7}") for k in range(100)], "id long, key string")
    sizes = rows.filter("key is not null and key != 'k1'").groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("low"))
    want = {(row.id, row.key, row.n, row.low) for row in rows.join(sizes, "key", "left").collect()}
    got = groups.with_group(rows, sizes, "key", "n", "id").collect()
    assert len(got) == 100 and {tuple(row) for row in got} == want


def _records(spark, payloads):
    rows = [(f"urn:page:{k}", None, None, hashlib.sha256(payload).hexdigest(), len(payload), payload) for k, payload in enumerate(payloads)]
    return spark.createDataFrame(rows + [("urn:page:again", "http://a.example/", "urn:page:0", rows[0][3], rows[0][4], None)] if rows else [], RECORDS)


def test_archives_are_read_back_in_full(spark, tmp_path):
    payloads = [f"<html><title>page {k}</title><p>the same words stand on every page".encode() * (k % 9) for k in range(400)]
    manifest = web_archive.write_archives(_records(spark, payloads).coalesce(1), str(tmp_path / "a"), DAY, archive_bytes=50_000, dictionary_bytes=2_000)
    manifest.write.parquet(str(tmp_path / "manifest"))
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    assert manifest.count() > 1 and manifest.agg(F.sum("n_records")).first()[0] == 401
    got = {row.record_id: row for row in web_archive.read_archives(manifest, 3, with_payload=True).collect()}
    assert {k: bytes(row.payload) for k, row in got.items() if row.record_type == "response"} == {f"urn:page:{k}": payload for k, payload in enumerate(payloads)}
    again = got["urn:page:again"]
    assert (again.record_type, again.refers_to, again.payload_bytes, again.payload) == ("revisit", "urn:page:0", len(payloads[0]), None)

    data = open(sorted(glob.glob(str(tmp_path / "a/*.zst")))[0], "rb").read()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    one = reader.decompressobj()
    assert one.decompress(data[8 + size:]).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    two = reader.decompressobj()
    assert two.decompress(one.unused_data).endswith(b"\r\n\r\n") and two.unused_data


def test_small_and_empty_tables_make_archives_too(spark, tmp_path):
    for name, payloads in (("few", [b"", b"x"]), ("none", [])):
        web_archive.write_archives(_records(spark, payloads), str(tmp_path / name), DAY).write.parquet(str(tmp_path / f"{name}-manifest"))
        assert web_archive.read_archives(spark.read.parquet(str(tmp_path / f"{name}-manifest")), 1).count() == len(payloads) + bool(payloads)


def test_a_changed_payload_is_noticed(spark, tmp_path):
    wrong = _records(spark, [b"page"]).withColumn("payload_digest", F.lit("0" * 64))
    web_archive.write_archives(wrong, str(tmp_path / "a"), DAY).write.parquet(str(tmp_path / "manifest"))
    with pytest.raises(Exception, match="differs from its digest"):
        web_archive.read_archives(spark.read.parquet(str(tmp_path / "manifest")), 1).collect()


def test_every_page_has_its_record(spark, tmp_path):
    _pages(spark).write.parquet(str(tmp_path / "pages.parquet"))
    rows = web_archive.archived_pages(spark, str(tmp_path)).collect()
    assert len(rows) == 15
    assert {row.page_id: row.refers_to for row in rows if row.record_type == "revisit"} == {1: 0, 7: 6, 8: 0, None: 0}
