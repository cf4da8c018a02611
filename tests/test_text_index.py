"""Searches of the stored positional index against a scan of the words."""

import random

import pytest
from pyspark.sql import functions as F

from patent_spark.operators import text_index

WORDS = ["signal", "signals", "layer", "of", "the", "x"]


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(4)
    rows = [(f"d{k}", field, " ".join(chosen.choices(WORDS, k=chosen.randint(0, 14)))) for k in range(150) for field in ("abstract", "title 0")]
    return rows + [("null", "abstract", None), ("case", "abstract", "Signal-LAYER, of THE x"), ("other", "abstract", "étage 7")]


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "t")
    text_index.write_index(spark.createDataFrame(texts, "key string, field string, text string"), path)
    return spark.read.parquet(path)


def _words(text):
    return (text or "").lower().replace("-", " ").replace(",", "").split()


@pytest.mark.parametrize("mode", ["any", "all"])
def test_terms(index, texts, mode):
    held = {}
    for key, _, text in texts:
        held.setdefault(key, set()).update(_words(text))
    folded = {key: {"signal" if word == "signals" else word for word in words} & {"signal", "layer"} for key, words in held.items()}
    want = {key: len(words) for key, words in folded.items() if len(words) >= (1 if mode == "any" else 2) and "x" not in held[key]}
    got = text_index.texts_with_terms(index, ["Signal", "layer"], mode, {"signals": "signal"}, ["X"]).collect()
    assert {row.key: row.n_matched for row in got} == want and want


@pytest.mark.parametrize("phrase", ["signal", "of the", "the x the", "signal layer of the", "never written"])
def test_phrases(index, texts, phrase):
    wanted, want = phrase.split(), {}
    for key, field, text in texts:
        words = _words(text)
        n = sum(words[i:i + len(wanted)] == wanted for i in range(len(words)))
        if field == "abstract" and n:
            want[key] = n
    assert {row.key: row.n_occurrences for row in text_index.texts_with_phrase(index, phrase, "abstract").collect()} == want


@pytest.mark.parametrize(("a", "b", "n"), [("signal", "layer", 1), ("signal", "layer", 4), ("of", "of", 3)])
def test_near(index, texts, a, b, n):
    want = {}
    for key, field, text in texts:
        words = _words(text)
        starts = [i + 1 for i, word in enumerate(words) if word == a and b in words[i + 1:i + 1 + n]]
        if field == "abstract" and starts:
            want[key] = starts[0]
    assert {row.key: row.first_position for row in text_index.texts_with_near(index, a, b, n, "abstract").collect()} == want


def test_a_search_opens_only_the_folders_of_its_terms(index):
    found = text_index.postings(index, ["signal"])
    assert found.select(F.input_file_name()).distinct().count() < len(index.inputFiles())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "PushedFilters: [IsNotNull(term), EqualTo(term,signal)]" in plan
