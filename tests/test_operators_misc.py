import datetime as dt

from pyspark.sql import functions as F

from patent_spark.functions import columns as C
from patent_spark.operators import classes, cohorts


def test_matrix_dense_and_vectors(spark):
    df = spark.createDataFrame([("a", "1", 1), ("a", "3", 0), ("b", "2", 0)], "patent_id string, cls string, sequence int")
    trip = classes.class_matrix(df, "patent_id", "cls", "sequence")
    assert sorted(tuple(r) for r in trip.collect()) == [("a", "1", 2), ("a", "3", 1), ("b", "2", 1)]
    wide = {r.patent_id: (r["1"], r["2"], r["3"]) for r in classes.matrix_to_wide(trip).collect()}
    assert wide == {"a": (2, 0, 1), "b": (0, 1, 0)}
    vec = {r.patent_id: (r.n_classes, r.indices, r.values) for r in classes.matrix_to_vectors(trip).collect()}
    assert vec == {"a": (3, [0, 2], [2, 1]), "b": (3, [1], [1])}


def test_repeated_pairs_add_up(spark):
    df = spark.createDataFrame([("a", "1", 0), ("a", "1", 2)], "patent_id string, cls string, sequence int")
    assert [tuple(r) for r in classes.class_matrix(df, "patent_id", "cls").collect()] == [("a", "1", 4)]


def test_share_and_prevalence_differ(spark):
    from patent_spark.operators import contrast
    # one group: patent p in classes x and y, patent q in x
    members = spark.createDataFrame([("p", "g"), ("q", "g")], "patent_id string, grp string")
    cats = spark.createDataFrame([("p", "x"), ("p", "y"), ("q", "x")], "patent_id string, c string")
    share = {r.c: r.pct_a for r in contrast.share_contrast(cats.join(members, "patent_id"), "c", "grp", "g", "h",
                                                             distinct="patent_id").collect()}
    prev = {r.c: r.pct_a for r in contrast.prevalence_contrast(members, cats, "patent_id", "grp", "c", "g", "h").collect()}
    assert round(share["x"], 2) == 66.67 and prev["x"] == 100.0


def test_lookup_never_multiplies(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    dim = spark.createDataFrame([("a", "t1", 2), ("a", "t2", 1)], "k string, title string, o int")
    rows = sorted(tuple(r) for r in cohorts.lookup(df, dim, "k", ["title"], [F.col("o")]).collect())
    assert rows == [("a", "t2"), ("b", None)]


def test_column_helpers(spark):
    df = spark.createDataFrame([("2020-03-04T00:00:00Z", 150, "6", "6037", None, "CA")],
                               "d string, n int, sf string, cf string, country string, state string")
    r = df.select(C.year_of("d").alias("y"), C.cap("n", 100).alias("c"), C.pad_fips("sf", 2).alias("s"),
                  C.pad_fips("cf", 5).alias("f"), C.state_of(C.pad_fips("cf", 5)).alias("st"),
                  C.fill_country("country", "state").alias("co"), C.main_class(F.lit("H04L12/28")).alias("m"),
                  C.short_org_name(F.lit("Acme Corp., Inc.")).alias("o")).first()
    assert (r.y, r.c, r.s, r.f, r.st, r.co, r.m, r.o) == (2020, 100, "06", "06037", "06", "US", "L12", "Acme Corp")
