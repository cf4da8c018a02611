from pyspark.sql import functions as F

from patent_spark.functions.text import tokens
from patent_spark.operators import search as S


def _df(spark):
    # made-up titles
    rows = [("1", "Threaded layer of signals", "H04L12/28;G06F17/30"), ("2", "A wet silicon wafer", "F01D5/02"),
            ("3", None, None)]
    return spark.createDataFrame(rows, "id string, title string, codes string").withColumn("t", tokens("title"))


def test_predicates(spark):
    df = _df(spark)

    def ids(cond):
        return sorted(r.id for r in df.filter(cond).collect())

    assert ids(S.has_terms(F.col("t"), ["signal", "wafer"])) == ["2"]
    assert ids(S.has_variants(F.col("t"), ["signal"], {"signal": ["signals"]})) == ["1"]
    assert ids(S.has_terms(F.col("t"), ["wet", "wafer"], "all")) == ["2"]
    assert ids(S.has_phrase(F.col("t"), "silicon wafer")) == ["2"]
    assert ids(S.near(F.col("t"), "wet", "wafer", 2)) == ["2"]
    assert ids(S.near(F.col("t"), "wet", "wafer", 1)) == []
    assert ids(S.matches_pattern(F.col("t"), "thread$")) == ["1"]
    assert ids(S.has_class(S.split_codes(F.col("codes")), "F01?")) == ["2"]
    assert ids(S.min_match(F.col("t"), ["a", "wet", "layer"], 0.6)) == ["2"]
    assert ids(~S.has_terms(F.col("t"), ["wet"]) & S.has_terms(F.col("t"), ["layer"])) == ["1"]


def test_page_and_extremes(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    p = S.page(df, [F.col("v").desc(), F.col("id")], start=10, limit=5).orderBy("rank").collect()
    assert [r.rank for r in p] == list(range(11, 16)) and [r.v for r in p] == [989, 988, 987, 986, 985]
    e = S.extremes(df, "v", k=3, tie="id").collect()
    assert sorted(r.v for r in e if r.end == "top") == [997, 998, 999]


def test_flatten_unnest_and_families(spark):
    df = spark.createDataFrame([("a", ["x", "y"], None, [("r1", "1,2")])],
                               "id string, names array<string>, n int, rej array<struct<t:string,c:string>>")
    flat = S.flatten_records(df.drop("rej"), defaults={"n": 1}).first()
    assert flat.names == "x; y" and flat.n == 1
    rows = S.unnest_records(df, "rej", keep=["id"]).collect()
    assert [(r.id, r.position, r.t, r.c) for r in rows] == [("a", 1, "r1", "1,2")]
    hits = spark.createDataFrame([("f", "g1", "FPRS"), ("f", "g2", "USPAT"), ("f", "g3", "US-PGPUB")],
                                 "fam string, guid string, type string")
    best = S.collapse_families(hits, "fam", ["USPAT", "US-PGPUB", "FPRS"], order=[F.col("guid")]).first()
    assert (best.guid, best.n_members) == ("g2", 3)
