"""Jobs over saved search hits: ingest, id handling, result slices, families and text search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patent_spark.functions import columns as C
from patent_spark.functions.text import tokens
from patent_spark.operators import contrast
from patent_spark.operators.text_index import texts_with_near, texts_with_phrase, texts_with_terms, write_index
from patent_spark.sources import search_hits as H
from patent_spark.sources.derived import derived_folder, source_version
from patent_spark.sources.files import read_documents, read_results
from patent_spark.sources.tables import new_output_dir, read_table


def _hits(spark, data_dir):
    return read_table(spark, data_dir, "search_hit")


def search_hit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved search hits with normalised ids, parsed dates and default flags; repeated rows stay."""
    return H.ingest_hits(_hits(spark, data_dir))


SEARCH_HIT_INGEST_SQL = r"""
WITH h AS (SELECT *, CASE WHEN contains(guid, '-') THEN guid
                          ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm FROM search_hit)
SELECT guid, guid_norm, coalesce(regexp_matches(guid_norm, '[A-Z]{2}-[0-9]+-[A-Z][0-9]'), false) AS guid_valid,
       type, search_label, replace(replace(applicationNumber, '/', ''), ',', '') AS application_digits,
       try_strptime(substr(datePublished, 1, 10), '%Y-%m-%d')::DATE AS published,
       try_strptime(substr(applicationFilingDate, 1, 10), '%Y-%m-%d')::DATE AS filed,
       familyIdentifierCur AS family_id, coalesce(familyCount, 1) AS familyCount,
       coalesce(collapsed, true) AS collapsed, coalesce(lastChild, true) AS lastChild, score
FROM h
"""


def guid_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct publication id of hits and records with its normalised form and validity."""
    hit_ids = _hits(spark, data_dir).select(F.col("guid").alias("raw_id"), F.lit("hit").alias("src"))
    rec_ids = read_table(spark, data_dir, "exam_record").select(
        F.col("patentCaseMetadata.patentPublicationIdentification.publicationNumber").alias("raw_id"),
        F.lit("record").alias("src"))
    ids = hit_ids.unionByName(rec_ids).filter(F.col("raw_id").isNotNull()).groupBy("raw_id").agg(
        F.count_distinct("src").alias("_n"), F.first("src").alias("_s"))
    norm = C.normalize_guid("raw_id")
    return ids.select("raw_id", norm.alias("normalized"), C.is_valid_guid(norm).alias("valid"),
                      F.when(F.col("_n") > 1, "both").otherwise(F.col("_s")).alias("source"))


GUID_NORMALIZATION_SQL = r"""
WITH ids AS (SELECT guid AS raw_id, 'hit' AS src FROM search_hit
             UNION ALL SELECT patentCaseMetadata.patentPublicationIdentification.publicationNumber, 'record' FROM exam_record),
d AS (SELECT raw_id, CASE WHEN count(DISTINCT src) > 1 THEN 'both' ELSE min(src) END AS source FROM ids
      WHERE raw_id IS NOT NULL GROUP BY 1),
n AS (SELECT raw_id, CASE WHEN contains(raw_id, '-') THEN raw_id ELSE regexp_replace(raw_id, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS normalized, source FROM d)
SELECT raw_id, normalized, coalesce(regexp_matches(normalized, '[A-Z]{2}-[0-9]+-[A-Z][0-9]'), false) AS valid, source FROM n
"""


def markup_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document markup with paragraph markers and figure references replaced by plain tokens."""
    docs = _hits(spark, data_dir).filter(F.col("abstractHtml").isNotNull()).select("guid", "abstractHtml").distinct()
    sections = F.regexp_replace("abstractHtml", C.SECTION_MARKER, "SECID SEC$1")
    return docs.select(
        "guid", C.tag_markup("abstractHtml").alias("tagged"),
        C.count_matches("abstractHtml", C.SECTION_MARKER).cast("int").alias("n_sections"),
        C.count_matches(sections, C.FIGURE_REFERENCE).cast("int").alias("n_figures"))


MARKUP_TAGGING_SQL = r"""
WITH d AS (SELECT DISTINCT guid, abstractHtml FROM search_hit WHERE abstractHtml IS NOT NULL),
s AS (SELECT guid, abstractHtml, regexp_replace(abstractHtml, '\[([0-9]+)\]', 'SECID SEC\1', 'g') AS sec FROM d)
SELECT guid, regexp_replace(sec, '<figref idref="([^"]+)">FIG\. ([0-9]+)</figref>', 'FIGREF FIGTYPE\1 FIGID\2', 'g') AS tagged,
       len(regexp_extract_all(abstractHtml, '\[([0-9]+)\]'))::INTEGER AS n_sections,
       len(regexp_extract_all(sec, '<figref idref="([^"]+)">FIG\. ([0-9]+)</figref>'))::INTEGER AS n_figures
FROM s
"""


def inventors_from_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per inventor of each fetched document, names split into parts."""
    docs = _hits(spark, data_dir).filter(F.col("inventorsName").isNotNull())
    cols = ["applicationNumber", "inventorsName", "inventorCountry", "inventorState", "inventorCity"]
    one = docs.groupBy("guid").agg(H.most_complete(cols).alias("_d")).select("guid", "_d.*")
    return H.split_inventors(one)


INVENTORS_FROM_SEARCH_HITS_SQL = r"""
WITH d AS (SELECT guid, arg_min((applicationNumber, inventorsName, inventorCountry, inventorState, inventorCity),
                               ((applicationNumber IS NULL)::INT + (inventorsName IS NULL)::INT + (inventorCountry IS NULL)::INT
                                + (inventorState IS NULL)::INT + (inventorCity IS NULL)::INT,
                                (applicationNumber, inventorsName, inventorCountry, inventorState, inventorCity))) AS r
           FROM search_hit WHERE inventorsName IS NOT NULL GROUP BY 1),
s AS (SELECT guid, r[1] AS application_number, string_split(r[2], '; ') AS nm, string_split(r[3], '; ') AS co,
             string_split(r[4], '; ') AS st, string_split(r[5], '; ') AS ci FROM d),
x AS (SELECT guid, application_number, unnest(nm) AS name, generate_subscripts(nm, 1) AS k, co, st, ci FROM s),
p AS (SELECT *, string_split_regex(regexp_replace(name, ',?\s+$', ''), ',?\s+') AS parts FROM x)
SELECT guid, application_number, k::INTEGER AS position, parts[2] AS first_name,
       CASE WHEN len(parts) > 2 THEN array_to_string(parts[3:], ' ') END AS middle_name, parts[1] AS last_name,
       co[k] AS country, st[k] AS state, ci[k] AS city
FROM p
"""


def family_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hit per patent family: grants first, then pre-grant publications, then foreign members."""
    best = H.best_per_guid(_hits(spark, data_dir))
    pref = (F.when(F.col("type") == "USPAT", 0).when(F.col("type") == "US-PGPUB", 1)
            .when(F.col("type") == "FPRS", 2).otherwise(3))
    # min over (preference, -published, guid_norm): unpublished rows sort after dated ones
    order = F.struct(pref, F.coalesce(-F.unix_date("published"), F.lit(1 << 30)), F.col("guid_norm"))
    return best.groupBy(F.col("familyIdentifierCur").alias("family_id")).agg(
        F.min_by(F.struct("guid_norm", "type", "published"), order).alias("_w"),
        F.count(F.lit(1)).alias("n_members"),
    ).select("family_id", "_w.guid_norm", "_w.type", "_w.published", "n_members")


FAMILY_COLLAPSE_SQL = r"""
WITH h AS (SELECT CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, * FROM search_hit),
b AS (SELECT guid_norm, arg_min(familyIdentifierCur, (-score, search_label)) AS family_id,
             arg_min(type, (-score, search_label)) AS type,
             arg_min(try_strptime(substr(datePublished, 1, 10), '%Y-%m-%d')::DATE, (-score, search_label)) AS published
      FROM h GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY family_id ORDER BY
             CASE type WHEN 'USPAT' THEN 0 WHEN 'US-PGPUB' THEN 1 WHEN 'FPRS' THEN 2 ELSE 3 END,
             published DESC NULLS LAST, guid_norm) AS rn,
             count(*) OVER (PARTITION BY family_id) AS n_members FROM b)
SELECT family_id, guid_norm, type, published, n_members FROM r WHERE rn = 1
"""


def results_page(spark: SparkSession, data_dir: str, start: int = 100, limit: int = 50) -> DataFrame:
    """Rows ``start + 1`` to ``start + limit`` of the hits, newest first, ties by id.

    The slice is a bounded top-k (``start + limit`` rows per task), never a
    global sort of all hits.
    """
    best = H.best_per_guid(_hits(spark, data_dir)).select("guid_norm", "published", "score")
    order = [F.col("published").desc_nulls_last(), F.col("guid_norm").asc()]
    page = best.orderBy(*order).offset(start).limit(limit)
    return page.select(
        (F.row_number().over(Window.orderBy(*order)) + start).cast("bigint").alias("rank"),
        "guid_norm", "published", "score")


RESULTS_PAGE_SQL = r"""
WITH h AS (SELECT CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, search_label, score,
                  try_strptime(substr(datePublished, 1, 10), '%Y-%m-%d')::DATE AS published FROM search_hit),
b AS (SELECT guid_norm, arg_min(published, (-score, search_label)) AS published, max(score) AS score FROM h GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY published DESC NULLS LAST, guid_norm) AS rank, guid_norm, published, score FROM b)
SELECT rank, guid_norm, published, score FROM r WHERE rank BETWEEN 101 AND 150
"""


def combined_result_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked result sets: copies and best score per (set, hit), and how many sets hold the hit."""
    hits = H.ingest_hits(_hits(spark, data_dir))
    per_set = hits.groupBy("search_label", "guid_norm").agg(
        F.count(F.lit(1)).alias("n_copies"), F.max("score").alias("max_score"))
    return per_set.withColumn("in_sets", F.count(F.lit(1)).over(Window.partitionBy("guid_norm")))


COMBINED_RESULT_SETS_SQL = r"""
WITH h AS (SELECT search_label, CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, score FROM search_hit),
c AS (SELECT search_label, guid_norm, count(*) AS n_copies, max(score) AS max_score FROM h GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY guid_norm) AS in_sets FROM c
"""


def select_by_ids(spark: SparkSession, data_dir: str, seed_label: str = "seed") -> DataFrame:
    """Hits whose application number, in any usual form, is one of the seed set's numbers."""
    hits = _hits(spark, data_dir).select("guid", "search_label",
                                         C.normalize_number("applicationNumber").alias("normalized_id"))
    wanted = hits.filter(F.col("search_label") == seed_label).select("normalized_id").distinct()
    return hits.join(wanted, "normalized_id", "left_semi").select("guid", "search_label", "normalized_id")


SELECT_BY_IDS_SQL = r"""
WITH h AS (SELECT guid, search_label,
                  CASE WHEN regexp_matches(replace(replace(applicationNumber, '/', ''), ',', ''), '^[A-Za-z]{2}')
                       THEN replace(replace(applicationNumber, '/', ''), ',', '')
                       ELSE 'US' || replace(replace(applicationNumber, '/', ''), ',', '') END AS normalized_id
           FROM search_hit)
SELECT guid, search_label, normalized_id FROM h
WHERE normalized_id IN (SELECT normalized_id FROM h WHERE search_label = 'seed')
"""


def class_highlights(spark: SparkSession, data_dir: str, a: str = "inventor-a", b: str = "inventor-b",
                     k: int = 10) -> DataFrame:
    """Main classes at both ends of the count difference between two result sets, and the most shared."""
    hits = _hits(spark, data_dir).filter(F.col("search_label").isin(a, b))
    one = hits.groupBy("search_label", C.normalize_guid("guid").alias("guid_norm")).agg(
        F.max("cpcInventiveFlattened").alias("cpc"))  # copies may disagree
    classes = one.select("search_label", C.main_class("cpc").alias("main_class")).filter(
        F.col("main_class").isNotNull() & (F.col("main_class") != ""))
    return contrast.class_highlights(classes, "main_class", "search_label", a, b, k)


CLASS_HIGHLIGHTS_SQL = r"""
WITH h AS (SELECT search_label, CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, cpcInventiveFlattened FROM search_hit
           WHERE search_label IN ('inventor-a', 'inventor-b')),
one AS (SELECT search_label, guid_norm, max(cpcInventiveFlattened) AS cpc
        FROM h GROUP BY 1, 2),
c AS (SELECT substr(cpc, 4, 3) AS main_class, count(*) FILTER (WHERE search_label = 'inventor-a') AS n_a,
             count(*) FILTER (WHERE search_label = 'inventor-b') AS n_b
      FROM one WHERE substr(cpc, 4, 3) <> '' GROUP BY 1)
SELECT 'more_b' AS list, row_number() OVER (ORDER BY n_b - n_a DESC, main_class)::INTEGER AS rank, main_class, n_a, n_b
FROM c QUALIFY rank <= 10
UNION ALL
SELECT 'more_a', row_number() OVER (ORDER BY n_a - n_b DESC, main_class)::INTEGER AS rank, main_class, n_a, n_b
FROM c QUALIFY rank <= 10
UNION ALL
SELECT 'shared', row_number() OVER (ORDER BY abs(n_b - n_a) - (n_a + n_b), main_class)::INTEGER AS rank, main_class, n_a, n_b
FROM c QUALIFY rank <= 10
"""


def _codes(col: str):
    return F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ";"), lambda x: F.trim(x))


def class_pattern_search(spark: SparkSession, data_dir: str, class_pattern: str = "H0?",
                         title_prefix: str = "sig") -> DataFrame:
    """Hits with a class code matching a prefix pattern (``?`` is one character) or a truncated title term."""
    best = H.best_per_guid(_hits(spark, data_dir), extra=["ipcCodeFlattened", "cpcInventiveFlattened",
                                                          "cpcAdditionalFlattened", "inventionTitle"])
    regex = "^" + "".join("." if ch == "?" else ("\\" + ch if not ch.isalnum() else ch) for ch in class_pattern)
    codes = F.concat(_codes("ipcCodeFlattened"), _codes("cpcInventiveFlattened"), _codes("cpcAdditionalFlattened"))
    by_class = F.exists(codes, lambda c: c.rlike(regex))
    by_title = F.exists(tokens("inventionTitle"), lambda t: t.startswith(title_prefix.lower()))
    return best.select("guid_norm", by_class.alias("by_class"), by_title.alias("by_title")).filter(
        F.col("by_class") | F.col("by_title"))


CLASS_PATTERN_SEARCH_SQL = r"""
WITH h AS (SELECT CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, * FROM search_hit),
b AS (SELECT guid_norm, arg_min((ipcCodeFlattened, cpcInventiveFlattened, cpcAdditionalFlattened, inventionTitle),
                                (-score, search_label)) AS r FROM h GROUP BY 1),
f AS (SELECT guid_norm,
             len(list_filter(list_concat(string_split(coalesce(r[1], ''), ';'), string_split(coalesce(r[2], ''), ';'),
                                         string_split(coalesce(r[3], ''), ';')),
                             lambda c: regexp_matches(trim(c), '^H0.'))) > 0 AS by_class,
             len(list_filter(regexp_extract_all(lower(coalesce(r[4], '')), '[\p{L}\p{Nd}]+'),
                             lambda w: starts_with(w, 'sig'))) > 0 AS by_title
      FROM b)
SELECT * FROM f WHERE by_class OR by_title
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetched document per normalised id with tagged markup (lazy)."""
    return H.documents(_hits(spark, data_dir))


def _text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index of the documents' abstracts and of the titles of all their copies."""
    def write(folder: str) -> None:
        docs = documents(spark, data_dir).select(F.col("guid_norm").alias("key"), F.lit("abstract").alias("field"), F.col("abstract_tagged").alias("text"))
        titles = _hits(spark, data_dir).groupBy(C.normalize_guid("guid").alias("key")).agg(F.sort_array(F.collect_set("inventionTitle")).alias("t"))
        titles = titles.join(docs, "key", "left_semi").select("key", F.posexplode("t").alias("k", "text"))
        write_index(docs.unionByName(titles.select("key", F.concat(F.lit("title "), F.col("k").cast("string")).alias("field"), "text")), f"{folder}/index")

    folder = derived_folder(spark, "text-index", source_version(spark, data_dir, ["search_hit"]), write)
    return spark.read.parquet(f"{folder}/index")


def term_search(spark: SparkSession, data_dir: str, any_of=("signal", "layer"),
                variants=("signals", "layers"), none_of=("toza",)) -> DataFrame:
    """Documents whose title or abstract holds any of the terms (or their variants) and none of the excluded."""
    found = texts_with_terms(_text_index(spark, data_dir), any_of, variants=dict(zip(variants, any_of)), none_of=none_of)
    return found.withColumnRenamed("key", "guid_norm")


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = "plurality of") -> DataFrame:
    """Documents whose abstract holds the phrase as consecutive tokens, with the number of occurrences."""
    return texts_with_phrase(_text_index(spark, data_dir), phrase, "abstract").withColumnRenamed("key", "guid_norm")


PHRASE_SEARCH_SQL = r"""
WITH h AS (SELECT CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, * FROM search_hit WHERE abstractHtml IS NOT NULL),
docs AS (SELECT guid_norm, arg_min(abstractHtml,
                   ((applicationNumber IS NULL)::INT + (type IS NULL)::INT + (datePublYear IS NULL)::INT
                    + (inventorsName IS NULL)::INT + (inventorCountry IS NULL)::INT
                    + (inventorState IS NULL)::INT + (inventorCity IS NULL)::INT,
                    (applicationNumber, type, abstractHtml, datePublYear, inventorsName, inventorCountry,
                     inventorState, inventorCity))) AS html FROM h GROUP BY 1),
toks AS (SELECT guid_norm, regexp_extract_all(lower(
           regexp_replace(regexp_replace(html, '\[([0-9]+)\]', 'SECID SEC\1', 'g'),
                          '<figref idref="([^"]+)">FIG\. ([0-9]+)</figref>', 'FIGREF FIGTYPE\1 FIGID\2', 'g')),
           '[\p{L}\p{Nd}]+') AS t FROM docs)
SELECT guid_norm, len(list_filter(range(1, len(t)), lambda i: t[i] = 'plurality' AND t[i + 1] = 'of'))::INTEGER
       AS n_occurrences
FROM toks WHERE len(list_filter(range(1, len(t)), lambda i: t[i] = 'plurality' AND t[i + 1] = 'of')) > 0
"""


def proximity_search(spark: SparkSession, data_dir: str, a: str = "signal", b: str = "layer", n: int = 4) -> DataFrame:
    """Documents where term ``a`` is followed by ``b`` within ``n`` tokens; the first such position of ``a``."""
    return texts_with_near(_text_index(spark, data_dir), a, b, n, "abstract").withColumnRenamed("key", "guid_norm")


PROXIMITY_SEARCH_SQL = r"""
WITH h AS (SELECT CASE WHEN contains(guid, '-') THEN guid ELSE regexp_replace(guid, '^([^0-9]*)([0-9]+)', '\1-\2-') END AS guid_norm, * FROM search_hit WHERE abstractHtml IS NOT NULL),
docs AS (SELECT guid_norm, arg_min(abstractHtml,
                   ((applicationNumber IS NULL)::INT + (type IS NULL)::INT + (datePublYear IS NULL)::INT
                    + (inventorsName IS NULL)::INT + (inventorCountry IS NULL)::INT
                    + (inventorState IS NULL)::INT + (inventorCity IS NULL)::INT,
                    (applicationNumber, type, abstractHtml, datePublYear, inventorsName, inventorCountry,
                     inventorState, inventorCity))) AS html FROM h GROUP BY 1),
toks AS (SELECT guid_norm, regexp_extract_all(lower(
           regexp_replace(regexp_replace(html, '\[([0-9]+)\]', 'SECID SEC\1', 'g'),
                          '<figref idref="([^"]+)">FIG\. ([0-9]+)</figref>', 'FIGREF FIGTYPE\1 FIGID\2', 'g')),
           '[\p{L}\p{Nd}]+') AS t FROM docs)
, p AS (SELECT guid_norm, list_min(list_filter(range(1, len(t) + 1),
                 lambda i: t[i] = 'signal' AND list_contains(t[i + 1:i + 4], 'layer'))) AS first_position FROM toks)
SELECT guid_norm, first_position::INTEGER AS first_position FROM p WHERE first_position IS NOT NULL
"""


# Columns of a saved search, as search_hit_ingest gives them, and of the documents fetched for it.
SAVED_HIT = ("guid string, guid_norm string, guid_valid boolean, type string, application_digits string, published date, filed date, family_id string, "
             "familyCount int, collapsed boolean, lastChild boolean, score double, search_label string")
SAVED_DOCUMENT = "guid_norm string, abstractHtml string, inventorsName array<string>, inventorCountry array<string>, inventorState array<string>, inventorCity array<string>"


def reload_searches(spark: SparkSession, results: str, documents: str, output: str | None = None) -> DataFrame:
    """Saved searches and their fetched documents, read back from the files of earlier runs.

    ``results`` holds a folder ``search_label=<name>`` of CSV files for each search,
    ``documents`` JSON files with one document per line, shared by all searches. Writes
    two tables under ``output`` (a new folder by default): ``hits``, one row per search and
    publication, which is returned, and ``to_fetch``, the publications each search still lacks,
    in a folder per search. Missing lists of inventors and places become the text "N/A".
    """
    base = output or new_output_dir(spark, "saved_searches")
    hits = read_results(spark, results, SAVED_HIT).groupBy("search_label", "guid_norm").agg(F.max("score").alias("score"))
    hits = hits.withColumn("n_searches", F.count("search_label").over(Window.partitionBy("guid_norm")))
    found = read_documents(spark, documents, SAVED_DOCUMENT, lines=True)
    lists = {"inventors": "inventorsName", "countries": "inventorCountry", "states": "inventorState", "cities": "inventorCity"}
    found = found.groupBy("guid_norm").agg(H.most_complete(["abstractHtml", *lists.values()]).alias("_d")).select(
        "guid_norm", F.lit(True).alias("has_document"), C.tag_markup(F.col("_d.abstractHtml")).alias("abstract_tagged"),
        *[F.when(F.size(f"_d.{field}") > 0, F.array_join(f"_d.{field}", "; ")).otherwise("N/A").alias(name) for name, field in lists.items()])
    rows = hits.join(found, "guid_norm", "left").withColumn("has_document", F.coalesce("has_document", F.lit(False)))
    rows.select("search_label", "guid_norm", "score", "n_searches", "has_document", "abstract_tagged", *lists).write.parquet(f"{base}/hits")
    saved = spark.read.parquet(f"{base}/hits")
    saved.filter("NOT has_document").select("search_label", "guid_norm").write.partitionBy("search_label").parquet(f"{base}/to_fetch")
    return saved
