import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from patent_spark.functions import columns as C
from patent_spark.functions.text import first_followed_by, phrase_count, tokens
from patent_spark.plans import search as jobs
from patent_spark.sources.search_hits import split_inventors


def test_ingest_matches_sql(spark, odd_dir):
    assert_same(jobs.search_hit_ingest(spark, odd_dir), odd_dir, jobs.SEARCH_HIT_INGEST_SQL)


def test_id_forms(spark):
    df = spark.createDataFrame([("US20040216465A1", "16/978,600"), ("US-2004-A1", "US9748552"), ("XX", "10612573")],
                               "g string, a string")
    got = df.select(C.normalize_guid("g"), C.is_valid_guid(C.normalize_guid("g")), C.normalize_number("a"),
                    C.format_application_number("a")).collect()
    assert [tuple(r) for r in got] == [
        ("US-20040216465-A1", True, "US16978600", "16/978,600"),
        ("US-2004-A1", True, "US9748552", "US97/48552"),
        ("XX", False, "US10612573", "10/612573"),
    ]


def test_markup_tokens(spark):
    df = spark.createDataFrame([('[0001] see <figref idref="DRAWINGS">FIG. 6</figref>.',)], "h string")
    assert df.select(C.tag_markup("h")).first()[0] == "SECID SEC0001 see FIGREF FIGTYPEDRAWINGS FIGID6."


def test_split_inventors_names(spark):
    # made-up inventor lists
    df = spark.createDataFrame([("g", "1", "Doe, Jo Ann; Roe, Al", "US; DE", "CA; N/A", "X; Y")],
                               "guid string, applicationNumber string, inventorsName string, inventorCountry string, "
                               "inventorState string, inventorCity string")
    got = [(r.first_name, r.middle_name, r.last_name, r.state) for r in split_inventors(df).orderBy("position").collect()]
    assert got == [("Jo", "Ann", "Doe", "CA"), ("Al", None, "Roe", "N/A")]


def test_phrase_and_tokens(spark):
    df = spark.createDataFrame([("A plurality of x, plurality OF y; plurality",), ("of",), (None,)], "t string")
    got = [r[0] for r in df.select(phrase_count(tokens("t"), ["plurality", "of"])).collect()]
    assert got == [2, 0, 0]


def _brute_first(toks, a, b, n):
    for i, t in enumerate(toks):
        if t == a and b in toks[i + 1:i + 1 + n]:
            return i + 1
    return None


def test_proximity_equals_brute_force(spark):
    import random
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice(["signal", "layer", "x", "y"]) for _ in range(rnd.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts] + [("signal signal",)], "t string")
    got = [r[0] for r in df.select(first_followed_by(tokens("t"), "signal", "layer", 4)).collect()]
    want = [_brute_first(t.split(), "signal", "layer", 4) for t in texts] + [None]
    assert got == want
    same = spark.createDataFrame([("signal x signal",)], "t string")
    assert same.select(first_followed_by(tokens("t"), "signal", "signal", 4)).first()[0] == 1


def test_results_page_is_exact_slice(spark, mid_dir):
    page = jobs.results_page(spark, mid_dir).orderBy("rank").collect()
    assert [r["rank"] for r in page] == list(range(101, 101 + len(page)))
    assert len(page) == 50


@pytest.mark.parametrize("name", ["guid_normalization", "markup_tagging", "inventors_from_search_hits",
                                  "family_collapse", "combined_result_sets", "select_by_ids", "class_highlights",
                                  "class_pattern_search", "term_search", "phrase_search", "proximity_search"])
def test_jobs_run_on_odd_rows(spark, odd_dir, name):
    getattr(jobs, name)(spark, odd_dir).collect()


def test_term_search_equals_brute_force(spark, mid_dir):
    import re
    docs = {r.guid_norm: r.abstract_tagged for r in jobs.documents(spark, mid_dir).collect()}
    titles = {}
    for r in spark.read.parquet(f"{mid_dir}/search_hit.parquet").select("guid", "inventionTitle").collect():
        g = r.guid if "-" in r.guid else re.sub(r"^([^0-9]*)([0-9]+)", r"\1-\2-", r.guid)
        titles.setdefault(g, set()).update(re.findall(r"[^\W_]+", (r.inventionTitle or "").lower()))
    want = {}
    for g, text in docs.items():
        toks = set(re.findall(r"[^\W_]+", text.lower())) | titles.get(g, set())
        hit = {t.rstrip("s") for t in toks & {"signal", "layer", "signals", "layers"}}
        if hit and "toza" not in toks:
            want[g] = len(hit)
    got = {r.guid_norm: r.n_matched for r in jobs.term_search(spark, mid_dir).collect()}
    assert got == want
