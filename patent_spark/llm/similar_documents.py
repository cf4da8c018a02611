"""Near-duplicate classes: a set-similarity join with a token-group matrix.

A document is the set of its word shingles. Similar documents are filed into
groups; each group keeps the union of its members' shingles, and a document's
overlap with that union bounds its overlap with every member. Only groups whose
bound reaches the threshold are opened and compared member by member.

The groups that a document has to visit follow from its rarest shingles. If two
sets are similar enough, they share some of the first ``(1 - similarity) * size``
shingles of any common order, so documents are sent to the groups of those
shingles alone. No link is lost, whatever the order; putting frequent shingles
last keeps passages that many documents share from filling the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.words import LOWER, WordHasher, signed, texts, window_hashes
from patent_spark.operators.components import connected
from patent_spark.sources.tables import checkpointed, read_table

# Counters of the shingle order: a fixed number, whatever the input.
COUNTER_BITS = 20
COUNTERS = 1 << COUNTER_BITS
# A shingle is counted as frequent where so many of this many shingles, read one after the other, are the same.
FREQUENT, READ_TOGETHER = 4, 4_000_000
# Shingles that one task compares at once; larger groups are split into slices that meet in pairs.
GROUP_SHINGLES = 6_000_000
# Similar sets share one rare shingle, and one more for every further shingle that counts as rare. One in this many is added,
# so that documents which only share a passage have too few in common and need not be compared.
SPARE = 12
_hash_words = WordHasher(LOWER)


def _shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; the whole sequence counts as one if it is shorter."""
    found = _hash_words(text)
    return np.unique(window_hashes(found, min(words, len(found)))) if len(found) else found


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_frequent(held: list[np.ndarray], counts: np.ndarray) -> None:
    """Add the shingles that many of the held sets share to the counters, and let go of the sets."""
    if held:
        shingles, seen = np.unique(np.concatenate(held), return_counts=True)
        often = seen >= FREQUENT
        np.add.at(counts, _counter(shingles[often]), seen[often])
        held.clear()


def _digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Link documents whose shingle sets have ``100 * intersection >= percent * union``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. ASCII
    letters are compared in lower case. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that the
    document reaches over links. A document without words is linked with
    nothing. Rows that share an id count as one document; a row without an id
    takes part in no link and has no component.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "n_shingles", "digest", "counter", "n"]
        held, waiting = [], 0
        for part in parts:
            sizes, digests = [], []
            for text in texts(part):
                found = _shingles(text, words)
                held.append(found)
                waiting += len(found)
                if waiting > READ_TOGETHER:
                    _count_frequent(held, counts)
                    waiting = 0
                sizes.append(len(found))
                digests.append(_digest(found))
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), signed(np.array(digests, np.uint64)), none, none], names)
        _count_frequent(held, counts)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.record_batch([none.cast(id_arrow), none, none, pa.array(used), pa.array(counts[used])], names)

    id_arrow = pa.string() if id_type == "string" else {"int": pa.int32()}.get(id_type, pa.int64())
    found = checkpointed(docs.mapInArrow(sets, f"doc_id {id_type}, n_shingles long, digest long, counter long, n long"))
    base = found.filter("counter is null").select("doc_id", "n_shingles", "digest")
    # One document stands for all that have the same set.
    stands = base.filter("doc_id is not null and n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))
    counts = np.zeros(COUNTERS, np.int64)
    frequent = found.filter("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[frequent.column("counter").to_numpy()] = frequent.column("n").to_numpy()
    frequency = docs.sparkSession.sparkContext.broadcast(counts)

    def rarest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for text in texts(part):
                own = _shingles(text, words)
                first = len(own) - -(-percent * len(own) // 100) + 1 + len(own) // SPARE if len(own) else 0
                found.append(own[np.argsort(frequency.value[_counter(own)], kind="stable")[:first]])
            rows = np.repeat(np.arange(len(found)), [len(own) for own in found])
            # 48 bits are enough to find candidates and shuffle better; the comparison uses whole hashes.
            yield pa.record_batch([signed((np.concatenate(found) if found else np.empty(0, np.uint64)) >> np.uint64(16)), part.column("doc_id").take(pa.array(rows))], ["token", "doc_id"])

    rare = docs.filter("doc_id is not null").mapInArrow(rarest, f"token long, doc_id {id_type}")
    shared = rare.groupBy("token").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).filter("n > 1").select("token", "lead")
    # Only the documents that stand for their set go on, each with the leads of the rare shingles that it shares.
    able = (rare.join(shared, "token").select("doc_id", "lead").join(stands, F.col("doc_id") == F.col("node"))
            .groupBy("node").agg(F.count("*").alias("n"), F.max("size").alias("size"), F.collect_set("lead").alias("leads"))
            .filter(F.col("n") >= 1 + F.floor(percent * F.col("size") / (100 * SPARE))))
    members = checkpointed(able.select("node", "size", F.explode("leads").alias("lead")))
    slices = members.groupBy("lead").agg(F.ceil(F.sum("size") / GROUP_SHINGLES).alias("slices"), F.count("*").alias("n")).filter("n > 1").drop("n")
    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    visits = (members.join(slices, "lead")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
              .select("node", F.struct("lead", F.least(own, "other").alias("a"), F.greatest(own, "other").alias("b")).alias("visit"))
              .groupBy("node").agg(F.collect_set("visit").alias("visits")))

    def compressed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for part in parts:
            yield pa.record_batch([part.column("doc_id"), pa.array([pack(text) for text in texts(part)], pa.binary())], ["doc_id", "packed"])

    def links(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        sets = [_shingles(unpack(text), words) for text in texts(group, "packed")]
        nodes = group.column("node")
        one, other = link_sets(sets, percent)
        return pa.table({"a": nodes.take(pa.array(one, pa.int64())), "b": nodes.take(pa.array(other, pa.int64()))})

    # Texts travel compressed, since some visit several groups.
    sent = docs.filter("doc_id is not null").mapInArrow(compressed, f"doc_id {id_type}, packed binary")
    edges = (sent.join(visits, F.col("doc_id") == F.col("node")).select("node", "packed", F.explode("visits").alias("visit"))
             .groupBy("visit").applyInArrow(links, f"a {id_type}, b {id_type}"))
    roots = connected(edges).withColumnRenamed("id", "node")
    classes = stands.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("class"))
    linked = F.col("n_shingles") > 0
    return (base.join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(linked, F.col("class")).otherwise(F.col("doc_id"))).alias("component_id")))


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever similar sets connect, as two lists of positions.

    Sets join the group of the first similar member found. For each further set,
    the overlap with every group's union of tokens is counted at once; groups
    that reach the bound and are not yet connected with the set are opened.
    """
    sizes = np.array([len(tokens) for tokens in sets], np.int64)
    if len(sets) < 2:
        return [], []
    _, flat, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    flat = np.where(seen[flat] > 1, flat, -1)  # a token of one set overlaps with nothing
    ends = np.cumsum(sizes)
    holder = np.full(len(seen), -1, np.int64)  # the first group whose union has the token
    more: dict[int, list[int]] = {}  # further groups, for tokens in several unions
    mark = np.zeros(len(seen), bool)
    groups: list[list[np.ndarray]] = []
    members: list[list[int]] = []
    above: list[int] = []
    links: tuple[list[int], list[int]] = ([], [])

    def top(group: int) -> int:
        while above[group] != group:
            above[group] = group = above[above[group]]
        return group

    for k in np.argsort(sizes, kind="stable"):
        tokens = flat[ends[k] - sizes[k]: ends[k]]
        tokens = tokens[tokens >= 0]
        held = holder[tokens]
        overlap = np.bincount(held[held >= 0], minlength=len(groups))
        crowded = [t for t in tokens[held >= 0].tolist() if t in more] if more else []
        for t in crowded:
            overlap[more[t]] += 1
        mark[tokens] = True
        home = -1
        able = np.flatnonzero(100 * overlap >= percent * sizes[k]) if sizes[k] else []
        for group in sorted(able, key=lambda g: -overlap[g]):
            if home >= 0 and top(group) == top(home):
                continue
            partner = _similar_member(mark, sizes[k], groups[group], members[group], sizes, percent)
            if partner >= 0:
                links[0].append(int(k))
                links[1].append(partner)
                if home < 0:
                    home = group
                else:
                    above[top(group)] = top(home)
        mark[tokens] = False
        if home < 0:
            home = len(groups)
            groups.append([])
            members.append([])
            above.append(home)
        groups[home].append(tokens)
        members[home].append(int(k))
        holder[tokens[held < 0]] = home
        for t in tokens[(held >= 0) & (held != home)].tolist():
            others = more.setdefault(t, [])
            if home not in others:
                others.append(home)
    return links


def _similar_member(mark: np.ndarray, size: int, group: list[np.ndarray], members: list[int], sizes: np.ndarray, percent: int) -> int:
    """A member of an opened group whose set is similar to the marked one, or -1; looks at ever more members at once."""
    start, step = 0, 4
    while start < len(group):
        part = group[start: start + step]
        lengths = np.array([len(tokens) for tokens in part])
        hits = np.zeros(len(part) + 1, np.int64)
        hits[1:] = np.cumsum(lengths)
        common = np.concatenate(([0], np.cumsum(mark[np.concatenate(part)])))
        common = common[hits[1:]] - common[hits[:-1]]
        good = np.flatnonzero(100 * common >= percent * (size + sizes[members[start: start + step]] - common))
        if len(good):
            return members[start + int(good[0])]
        start, step = start + step, step * 4
    return -1


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: five-word shingles, similarity of 0.75 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"))
