"""Removal of line passages that the corpus holds more than once.

Texts are cut into chunks of a few lines. A rolling hash over the last two lines
decides where a chunk ends, so boundaries depend on the content alone: the same
passage falls into the same chunks wherever it stands. Of equal multi-line
chunks, the first stays; the others go once their bytes have been compared.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patent_spark.llm.groups import with_group
from patent_spark.sources.tables import read_table

# Marks a chunk's end while a text is being cut; the same character in a text is escaped meanwhile.
ESCAPE = "\u0001"
BLANK = " \t\n\r\v\f"
# Copies of one chunk that a task compares with the first.
COMPARED = 10_000


def _chunks(text: Column, lines_per_chunk: int) -> Column:
    """The text's chunks; joined, they give the text again."""
    lines = F.split(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "0")), "\n", -1)
    own = F.transform(lines, lambda line: F.xxhash64(line))
    before = F.concat(F.array(F.lit(0).cast("long")), own)
    ends = F.zip_with(own, before, lambda line, last: F.pmod(F.xxhash64(last, line), F.lit(lines_per_chunk)) == 0)
    # ``before`` is one longer, so the pair past the last line has no line of its own and is dropped.
    marked = F.zip_with(lines, ends, lambda line, end: F.concat(line, F.when(end, F.lit("\n" + ESCAPE + "1")).otherwise(F.lit("\n"))))
    joined = F.array_join(marked, "")
    whole = F.regexp_replace(joined, f"\n({ESCAPE}1)?\\z", "")
    return F.transform(F.split(whole, ESCAPE + "1", -1), lambda chunk: F.replace(chunk, F.lit(ESCAPE + "0"), F.lit(ESCAPE)))


def _is_line(chunk: Column) -> Column:
    return F.instr(F.btrim(chunk, F.lit(BLANK)), "\n") == 0


def _key(chunk: Column) -> Column:
    """Equal for equal chunks, also if only one of them ends its text and so lacks the last line break."""
    return F.xxhash64(F.rtrim(chunk, F.lit("\n")))


def _cut_once(rows: DataFrame, text: Column, lines_per_chunk: int) -> DataFrame:
    """Add ``chunks``. As the output of a generator they are computed once per row, and not again for every chunk that a later step looks at."""
    return rows.withColumn("chunks", F.explode(F.array(_chunks(text, lines_per_chunk))))


def remove_repeated_chunks(docs: DataFrame, lines_per_chunk: int = 4) -> DataFrame:
    """Drop every chunk of two or more lines that stands earlier in the corpus, with equal single lines beside it.

    ``docs`` needs ``doc_id`` and ``text``; all columns are returned, with the
    shortened ``text``, one row per input row. Earlier means a smaller id, or a
    smaller place in the same text. Blank lines do not count as lines of a
    chunk. A null text stays null, and a row without an id stays as it is.
    Repeated rows are one document and stay equal. On average a chunk has
    ``lines_per_chunk`` lines. Time grows with the length of a text, however long it is.
    """
    texts = docs.select("doc_id", "text")
    cut = texts.filter("doc_id is not null and text is not null").select("doc_id", F.posexplode(_chunks(F.col("text"), lines_per_chunk)).alias("place", "chunk"))
    several = cut.filter(~_is_line(F.col("chunk"))).select("doc_id", "place", _key(F.col("chunk")).alias("hash"))
    repeated = (several.groupBy("hash").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last"), F.count("*").alias("n"))
                .filter("first != last").drop("last"))
    marks = with_group(several, repeated, "hash", "n", "doc_id").filter("first is not null").groupBy("doc_id").agg(F.collect_set(F.struct("place", "hash", "first", "n")).alias("marks"))

    def beside(place: Column) -> Column:
        """The chunk at a place if it is a single line."""
        chunk = F.get("chunks", place)
        return F.when(_is_line(chunk), chunk)

    marked = _cut_once(texts.join(marks, "doc_id"), F.col("text"), lines_per_chunk).select("doc_id", F.explode(F.transform("marks", lambda mark: F.struct(
        mark.alias("mark"), F.get("chunks", mark["place"]).alias("chunk"), beside(mark["place"] - 1).alias("above"), beside(mark["place"] + 1).alias("below")))).alias("m"))
    opened = marked.select("doc_id", "m.mark.*", "m.chunk", "m.above", "m.below").filter(_key(F.col("chunk")) == F.col("hash"))

    # A chunk that stands very often is compared by several tasks, each with a copy of the first one.
    parts = F.floor(F.col("n") / COMPARED) + 1
    is_first = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.place") == F.col("place"))
    firsts = opened.filter(is_first).dropDuplicates(["hash"]).select("hash", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.struct("chunk", "above", "below").alias("kept"))
    others = opened.filter(~is_first).withColumn("part", F.pmod(F.xxhash64("doc_id", "place"), parts))
    equal = {name: F.rtrim(F.col(name), F.lit("\n")) == F.rtrim(F.col(f"kept.{name}"), F.lit("\n")) for name in ("chunk", "above", "below")}
    found = F.array(*[F.when(equal[name], F.struct((F.col("place") + step).alias("place"), _key(F.col(name)).alias("hash"))) for name, step in (("chunk", 0), ("above", -1), ("below", 1))])
    gone = (others.join(firsts, ["hash", "part"]).filter(equal["chunk"]).select(F.col("doc_id").alias("gone_from"), F.explode(found).alias("g"))
            .groupBy("gone_from").agg(F.collect_set("g").alias("gone")))

    rows = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("gone_from"), "left")
    rows = _cut_once(rows, F.when(F.col("gone").isNotNull(), F.col("row.text")), lines_per_chunk)
    # Rows may share an id but not the text, so a chunk goes only where its hash agrees.
    places = F.transform(F.filter("gone", lambda chunk: _key(F.get("chunks", chunk["place"])) == chunk["hash"]), lambda chunk: chunk["place"])
    left = F.array_except(F.sequence(F.lit(0), F.size("chunks") - 1), places)
    shortened = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda place: F.get("chunks", place)), ""))
    return rows.select(*[shortened.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the multi-line chunks that an earlier place in the corpus already holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)
