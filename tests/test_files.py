import io
import json
import lzma
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from patent_spark.plans.search import reload_searches
from patent_spark.sources import bundles, files


def _records(spark, data_dir, n):
    df = spark.read.parquet(os.path.join(data_dir, "exam_record.parquet")).select(
        "patentCaseMetadata", "prosecutionHistoryDataBag").limit(n)
    return df.schema, [json.loads(r) for r in df.toJSON().collect()]


def test_bundles_with_truncated_file_and_rejects(spark, small_dir):
    schema, recs = _records(spark, small_dir, 6)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(root, "bundle-1.json"), "w") as f:
        json.dump({"PatentData": recs[:3]}, f)
    with open(os.path.join(root, "bundle-2.json"), "w") as f:
        f.write(json.dumps({"PatentData": recs[3:5]})[:-2])  # cut off after its last record
    with open(os.path.join(root, "saved.json"), "w") as f:
        json.dump(recs[5:], f)
    with open(os.path.join(root, "broken.json"), "w") as f:
        f.write('{"PatentData": [{"patentCaseMetadata": ')
    records, rejects = files.read_exam_records(spark, root, schema)
    got = sorted(r.source_file for r in records.select("source_file").collect())
    assert got == ["bundle-1.json"] * 3 + ["bundle-2.json"] * 2 + ["saved.json"]
    assert [r.source_file for r in rejects.collect()] == ["broken.json"]
    assert records.filter(F.col("patentCaseMetadata").isNull()).count() == 0


def test_a_bundle_cut_off_within_a_record_keeps_the_others(spark, small_dir, tmp_path):
    schema, recs = _records(spark, small_dir, 5)
    whole = json.dumps({"count": 5, "PatentData": recs})
    (tmp_path / "bundle.json").write_text(whole[:-50])
    records, rejects = files.read_exam_records(spark, str(tmp_path / "bundle.json"), schema)
    assert records.select("patentCaseMetadata").collect() == spark.createDataFrame(recs[:4], schema).select("patentCaseMetadata").collect()
    assert [(r.source_file, r.problem) for r in rejects.collect()] == [("bundle.json", "the file ends within a record")]


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_array_records_in_pieces_of_any_size(monkeypatch, chunk):
    monkeypatch.setattr(bundles, "CHUNK", chunk)
    elements = ['{"a": "]},{ \\" é"}', "12345", '[1, {"b": []}]', '"x"', "{}"]
    for text in ("[" + ", ".join(elements) + "]", '\n {"n": 1, "rows" : [ ' + " ,\n".join(elements) + "]}", "[" + ",".join(elements)):
        assert list(bundles.array_records(io.StringIO(text), "rows")) == elements
    assert list(bundles.array_records(io.StringIO("[]"), "rows")) == []
    for text in ("", "{}", '{"rows": 5}', "not JSON"):
        with pytest.raises(ValueError, match="no array"):
            list(bundles.array_records(io.StringIO(text), "rows"))


def test_memory_stays_bounded_by_the_record(monkeypatch):
    class Endless(io.TextIOBase):
        """A made-up file of two million records, never held as a whole."""
        def __init__(self):
            self.left, self.most = 2_000_000, 0

        def read(self, size):
            self.most = max(self.most, size)
            n = min(self.left, max(1, size // 10))
            self.left -= n
            return "[" * (self.left == 2_000_000 - n) + '{"a": 12},' * n

    source = Endless()
    assert sum(1 for _ in bundles.array_records(source, "")) == 2_000_000
    assert source.most <= 2 * bundles.CHUNK


def test_documents_plain_and_xz(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up documents
    docs = [{"guid": "US-1-A1", "abstractHtml": "a", "score": "1.5"}, {"guid": "US-2-A1", "abstractHtml": "b", "score": 2}]
    with open(os.path.join(root, "US-1-A1.json"), "w") as f:
        json.dump(docs[0], f)
    with open(os.path.join(root, "US-2-A1.json.xz"), "wb") as f:
        f.write(lzma.compress(json.dumps(docs[1]).encode()))
    out = files.read_documents(spark, root, "guid string, abstractHtml string, score string")
    assert sorted((r.guid, r.score) for r in out.collect()) == [("US-1-A1", 1.5), ("US-2-A1", 2.0)]


def test_results_csv_and_export_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "results.csv")
    with open(src, "w") as f:
        f.write('guid,inventionTitle,familyCount\nUS-1-A1,"A ""quoted""\ntitle",NA\nUS-2-A1,Plain,2\n')
    df = files.read_results(spark, src, "guid string, inventionTitle string, familyCount int")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("US-1-A1", 'A "quoted"\ntitle', None), ("US-2-A1", "Plain", 2)]
    out = os.path.join(root, "export")
    files.export(df.withColumn("grp", F.lit("x")), out, by="grp")
    back = files.read_results(spark, out, "guid string, inventionTitle string, familyCount int, grp string")
    assert sorted(tuple(r) for r in back.drop("grp").collect()) == rows


def test_saved_searches_show_what_is_still_to_fetch(spark, tmp_path):
    # made-up hits and documents
    header = "guid,guid_norm,guid_valid,type,application_digits,published,filed,family_id,familyCount,collapsed,lastChild,score\n"
    hit = lambda guid, score: f"{guid},{guid},true,USPAT,16000001,2020-01-07,NA,NA,1,true,true,{score}\n"
    for label, hits in {"first": hit("US-1-A1", 2) + hit("US-1-A1", 3) + hit("US-2-A1", 1), "second": hit("US-1-A1", 5)}.items():
        folder = tmp_path / "results" / f"search_label={label}"
        folder.mkdir(parents=True)
        (folder / "hits.csv").write_text(header + hits)
    (tmp_path / "documents").mkdir()
    docs = [{"guid_norm": "US-1-A1", "abstractHtml": "[0001] A\nlamp", "inventorsName": ["Doe, Ann", "Roe, Bo"], "inventorCity": []}, {"guid_norm": "US-9-A1", "abstractHtml": "unused"}]
    (tmp_path / "documents" / "a.json").write_text("\n".join(map(json.dumps, docs)) + "\n")
    rows = reload_searches(spark, str(tmp_path / "results"), str(tmp_path / "documents"), str(tmp_path / "out")).collect()
    text = ("SECID SEC0001 A\nlamp", "Doe, Ann; Roe, Bo", "N/A", "N/A", "N/A")
    assert sorted(map(tuple, rows)) == [("first", "US-1-A1", 3.0, 2, True, *text), ("first", "US-2-A1", 1.0, 1, False, *[None] * 5), ("second", "US-1-A1", 5.0, 2, True, *text)]
    assert [tuple(row) for row in spark.read.parquet(str(tmp_path / "out" / "to_fetch")).collect()] == [("US-2-A1", "first")]
