"""Benchmark passages in a corpus, found through a distributed positional inverted index.

The index is split by document: each task stores the postings (the sorted
positions) of the benchmark's terms for its own documents. A phrase is looked up
from its rarest term: that term's positions, less its offset in the phrase, are
the only possible starts, and each further term's shifted positions are
intersected with them. With a slack, terms may stand a few words off their place,
which gives proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.words import WORD_BYTES, texts
from patent_spark.sources.tables import read_table

# Benchmark text that is broadcast at once; a larger benchmark goes through the index in several blocks.
BLOCK_BYTES = 32 << 20


class PhraseBook:
    """The windows of a block of benchmark items, as rows of term numbers."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.names = [name for name, _ in items]
        self.terms: dict[bytes, int] = {}
        # (terms per window, one row of term numbers per distinct window, the items that hold each window)
        self.phrases: list[tuple[int, np.ndarray, list[list[int]]]] = []
        by_length: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for k, (_, text) in enumerate(items):
            words = [self.terms.setdefault(word, len(self.terms)) for word in text.translate(WORD_BYTES).split()]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                holders = by_length.setdefault(size, {}).setdefault(tuple(words[start: start + size]), [])
                if k not in holders:
                    holders.append(k)
        for size, found in by_length.items():
            self.phrases.append((size, np.array(list(found)), list(found.values())))


def _phrases_near(book: PhraseBook, terms: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[int, list[int], np.ndarray, np.ndarray]]:
    """For every window that occurs within ``slack``: its size, its items, and its near and its exact starts.

    ``terms`` are sorted and ``places`` rise within a term: together they are the postings.
    """
    begin = np.searchsorted(terms, np.arange(len(book.terms) + 1))
    counts = np.diff(begin)

    def starts_of(phrase: np.ndarray, reach: int) -> np.ndarray:
        order = np.argsort(counts[phrase], kind="stable")
        starts = places[begin[phrase[order[0]]]: begin[phrase[order[0]] + 1]] - order[0]
        for offset in order[1:]:
            own, wanted = places[begin[phrase[offset]]: begin[phrase[offset] + 1]], starts + offset
            nearest = own[np.minimum(np.searchsorted(own, wanted - reach), len(own) - 1)]
            starts = starts[np.abs(nearest - wanted) <= reach]
            if not len(starts):
                break
        return starts

    for size, phrases, holders in book.phrases:
        for k in np.flatnonzero(counts[phrases].min(axis=1) > 0):
            near = starts_of(phrases[k], slack)
            if len(near):
                yield size, holders[k], near, starts_of(phrases[k], 0)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """Look for every run of ``window`` consecutive item words in every document.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are not used. An item with fewer words is one
    window; one without words never matches, nor does a null text. Returns one
    row per input document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    exact matches), ``items`` (sorted ids of the items with exact matches) and
    ``near_items`` (those with a window whose terms all stand within ``slack``
    words of their place; exact matches included). Repeated items count once.
    """
    docs, items = docs.select("doc_id", "text"), items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).filter("text is not null")
    books = _books(items, window)

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            documents = [text.translate(WORD_BYTES).split() for text in texts(part)]
            lengths = np.array([len(words) for words in documents], np.int64)
            # Documents stand apart by more than a window, so that no match spans two of them.
            first = np.cumsum(lengths + window + 2 * slack) - lengths
            edges = np.zeros(int(first[-1] + lengths[-1]) + 1 if len(first) else 1, np.int32)  # +1 where a match begins, -1 after its end
            exact: list[set[str]] = [set() for _ in documents]
            close: list[set[str]] = [set() for _ in documents]
            for shared in books:
                book = shared.value
                get = book.terms.get
                terms = np.concatenate([np.fromiter((get(word, -1) for word in words), np.int64, len(words)) for words in documents] or [np.empty(0, np.int64)])
                places = np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(terms))
                known = np.flatnonzero(terms >= 0)
                known = known[np.argsort(terms[known], kind="stable")]
                terms, places = terms[known], places[known]
                for size, holders, near, starts in _phrases_near(book, terms, places, slack):
                    names = [book.names[item] for item in holders]
                    for found, at in ((close, near + slack), (exact, starts)):
                        for document in set((np.searchsorted(first, at, side="right") - 1).tolist()):
                            found[document].update(names)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + size, -1)
            total = np.concatenate(([0], np.cumsum(np.cumsum(edges) > 0)))
            yield pa.record_batch([
                part.column("doc_id"), pa.array(lengths), pa.array(total[first + lengths] - total[first], pa.int64()),
                pa.array([sorted(names) for names in exact], pa.list_(pa.string())),
                pa.array([sorted(names) for names in close], pa.list_(pa.string())),
            ], ["doc_id", "n_words", "n_hit", "items", "near_items"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(search, f"doc_id {id_type}, n_words long, n_hit long, items array<string>, near_items array<string>")


def _books(items: DataFrame, window: int) -> list[Broadcast]:
    """The benchmark as broadcast phrase books of bounded size; one block at a time passes through the driver."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    context = items.sparkSession.sparkContext
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found.append(context.broadcast(PhraseBook([tuple(row) for row in own.collect()], window)))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat ten or more consecutive words of a benchmark item, and which items they give away."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "near_items")
