"""Personal data in text: fixed patterns, and further spans found by weak supervision.

E-mail, IP, card and phone patterns give spans that always count. Other suspicious
strings (keys, account and phone numbers in groups, spelled-out addresses) are put
to labelers that look at the string's shape, at a list of telling words before it
and at the characters around it. Expectation-maximisation estimates from the
labelers' agreement how reliable each one is, and a span classifier trained on its
estimates decides. Unbroken tokens and strings of several parts are estimated
apart, as the labelers are not equally reliable on both. Everything in the data path is built from Spark SQL functions;
the models only see counts per vote pattern, of which there are a fixed number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patent_spark.sources.tables import checkpointed, read_table

KINDS = ("email", "ip", "card", "phone", "secret")
# A match can only begin at the start of a run of its characters, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+(?![A-Za-z0-9])",
    "number": r"(?<![A-Za-z0-9+])(?<![0-9][ ./-])(?<![A-Z]{2}[0-9]{2} )(?:\((?=[0-9]++\)))?+[0-9]{1,8}+(?:\)?+[ ./-]{1,2}+\(?+[0-9]{2,8}+)++(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "address": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?: at | ?[(\[{] ?at ?[)\]}] ?)[a-z0-9-]++(?:(?: dot | ?[(\[{] ?dot ?[)\]}] ?|\.)[a-z0-9-]++)++",
}
# Patterns whose matches only count if the labelers and the classifier say so; they all give the kind "secret".
ASKED = ("secret", "number", "iban", "address")
# What a text must hold for its pattern to match at all.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
SPELLED = r"(?i)[ (\[{]dot[ )\]}]|[(\[{] ?at ?[)\]}]"
TELLING_WORDS = ("token", "key", "secret", "password", "passwd", "account", "iban", "card", "phone", "tel", "mail", "id", "ssn", "login")
DATE = r"^(?:(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}[ ./-][0-9]{1,2}|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)?[0-9]{2}|(?:19|20)[0-9]{2}[ ./-]+(?:19|20)[0-9]{2})$"
# Social security numbers, ten-digit phone numbers, and phone numbers with a leading zero.
NUMBER = r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:1[ .-])?\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|\(?0[1-9][0-9]*\)?[ /-].*)$"
LABELERS = ("shape", "gazetteer", "context")
AROUND = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    weighted = F.transform(F.split(F.reverse(digits), ""), lambda digit, place: F.when(place % 2 == 0, digit.cast("int")).otherwise(
        2 * digit.cast("int") - F.when(digit.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _iban(value: Column) -> Column:
    """Whether an account number in groups has valid check digits."""
    joined = F.replace(value, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(joined, 5, 40), F.left(joined, F.lit(4))), "")
    return F.aggregate(signs, F.lit(0), lambda rest, sign: F.when(F.ascii(sign) < 58, rest * 10 + F.ascii(sign) - 48).otherwise(
        rest * 100 + F.ascii(sign) - 55) % 97) == 1


def _valid() -> Column:
    """Whether a match of a fixed pattern passes its kind's check."""
    value, kind = F.col("value"), F.col("kind")
    parts_fit = F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(F.right(F.concat(F.lit("0"), part), F.lit(4)).cast("int"), F.lit(0)) <= 255)
    return (F.when(kind == "ip", parts_fit).when(kind == "card", _luhn(_digits(value)))
            .when(kind == "phone", F.length(_digits(value)).between(9, 15)).otherwise(kind == "email"))


def _matches(texts: DataFrame) -> DataFrame:
    """One row per pattern match: ``key``, ``kind``, ``start``, ``end`` (code points), ``value`` and the characters ``before``."""
    def found(kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        values = F.regexp_extract_all("text", pattern, F.lit(0))
        own = F.struct(F.lit(kind).alias("kind"), values.alias("values"), F.split("text", PATTERNS[kind], -1).alias("gaps"))
        needed = F.contains("text", F.lit(NEEDS[kind])) if kind in NEEDS else F.col("text").rlike(SPELLED) if kind == "address" else F.lit(True)
        return F.when(needed, own)

    kinds = texts.select("key", F.explode(F.array(*map(found, PATTERNS))).alias("own")).filter(F.size("own.values") > 0)
    rows = kinds.select("key", "own.kind", F.posexplode(F.zip_with("own.gaps", "own.values", lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(AROUND)).alias("before"), value.alias("value")))).alias("place", "m"))
    rows = rows.filter("m.value is not null").select("key", "kind", "place", "m.*").dropDuplicates(["key", "kind", "place"])
    past = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("key", "kind").orderBy("place"))
    return rows.select("key", "kind", (past - F.length("value")).alias("start"), past.alias("end"), "value", "before")


def _votes() -> list[Column]:
    """1, 0 or, to abstain, null for each of :data:`LABELERS`."""
    value, before, kind = F.col("value"), F.lower("before"), F.col("kind")
    digits = F.length(_digits(value)) / F.length(value)
    shape = (F.when(kind == "iban", _iban(value).cast("int"))
             .when(kind == "number", F.when(value.rlike(DATE), 0).when(value.rlike(NUMBER), 1))
             .when(kind == "address", F.when(value.rlike(r"(?i)[(\[{]|[ .](?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)$"), 1))
             .when((F.length(value) >= 16) & (digits >= 0.25), 1).when(F.length(value) < 14, 0))
    told = before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(TELLING_WORDS)})[^a-z]*$")
    # People write numbers and addresses into plain sentences, so there neither a missing word nor prose before them speaks against a telling shape.
    gazetteer = F.when(told, 1).when((kind == "secret") | F.coalesce(shape != 1, F.lit(True)), 0)
    context = F.when(before.rlike(r"""[=:"'#] ?["']?$"""), 1).when((kind == "secret") & before.rlike(r"[a-z.,] $"), 0)
    return [vote.alias(name) for name, vote in zip(LABELERS, (shape, gazetteer, context))]


def estimate_reliabilities(patterns: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a span is personal data, per vote pattern, by expectation-maximisation.

    Each labeler is right with its own rate on spans of either kind, independent
    of the others; abstaining says nothing. The first guess is the majority.
    """
    belief = {votes: (1 + sum(v for v in votes if v is not None)) / (2 + sum(v is not None for v in votes)) for votes in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        prior = (1 + sum(n * belief[votes] for votes, n in patterns.items())) / (2 + total)
        odds = {votes: math.log(prior / (1 - prior)) for votes in patterns}
        for k in range(len(LABELERS)):
            given = [(votes, n) for votes, n in patterns.items() if votes[k] is not None]
            yes, no = sum(n * belief[votes] for votes, n in given), sum(n * (1 - belief[votes]) for votes, n in given)
            # A labeler starts from being right in four of five cases.
            hit = (4 + sum(n * belief[votes] for votes, n in given if votes[k])) / (5 + yes)
            false = (1 + sum(n * (1 - belief[votes]) for votes, n in given if votes[k])) / (5 + no)
            for votes, _ in given:
                odds[votes] += math.log(hit / false) if votes[k] else math.log((1 - hit) / (1 - false))
        belief = {votes: 1 / (1 + math.exp(-max(-30, min(30, value)))) for votes, value in odds.items()}
    return belief


def fit_classifier(rows: list[tuple[tuple[float, ...], float, int]], rounds: int = 500, rate: float = 1.0) -> list[float]:
    """Logistic regression on (features, probability, count) rows by gradient steps; the bias comes last."""
    size = len(rows[0][0]) + 1 if rows else 1
    weights, total = [0.0] * size, sum(n for *_, n in rows) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for features, wanted, n in rows:
            given = (*features, 1.0)
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, given)))) - wanted
            slope = [s + n / total * error * x for s, x in zip(slope, given)]
        weights = [w - rate * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data: one row per input row with ``doc_id`` and ``spans``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. ``spans``
    is an array of (order, start, end, kind, value), sorted by the order of
    :data:`KINDS` and by place; ``end`` is exclusive and places count code
    points. A null text is empty and has no spans. Repeated rows give equal rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    found = checkpointed(_matches(texts))
    fixed = found.filter(~F.col("kind").isin(*ASKED)).filter(_valid())
    # A digit string that a fixed pattern has already judged is no secret of its own; longer numbers in groups are left to the card pattern.
    features = [*LABELERS, "long", "mixed"]
    asked = (found.filter(F.col("kind").isin(*ASKED)).filter((F.col("kind") != "number") | F.length(_digits(F.col("value"))).between(7, 15))
             .join(fixed.select("key", F.col("start").alias("s"), F.col("end").alias("e")).withColumnRenamed("key", "k"),
                   F.expr("key = k and start < e and end > s"), "left_anti")
             .select("*", *_votes(), (F.length("value") >= 24).cast("int").alias("long"), F.col("value").rlike("[A-Za-z]").cast("int").alias("mixed"),
                     (F.col("kind") == "secret").alias("unbroken")))
    counts = asked.groupBy("unbroken", *features).count().collect()

    def score(unbroken: bool) -> Column:
        counted = [tuple(row)[1:] for row in counts if row.unbroken == unbroken]
        patterns: dict[tuple, int] = {}
        for row in counted:
            patterns[row[:len(LABELERS)]] = patterns.get(row[:len(LABELERS)], 0) + row[-1]
        belief = estimate_reliabilities(patterns)
        weights = fit_classifier([(tuple(0.5 if v is None else float(v) for v in row[:-1]), belief[row[:len(LABELERS)]], row[-1]) for row in counted])
        total = F.lit(weights[-1])
        for name, weight in zip(features, weights[:-1]):
            total += weight * F.coalesce(F.col(name).cast("double"), F.lit(0.5))
        return total

    secrets = asked.filter(F.when(F.col("unbroken"), score(True)).otherwise(score(False)) > 0).withColumn("kind", F.lit("secret"))
    spans = fixed.unionByName(secrets.select(fixed.columns)).select("key", F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("order"), "start", "end", "kind", "value").alias("span"))
    per_text = spans.groupBy(F.col("key").alias("k")).agg(F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.array().cast("array<struct<order:int,start:bigint,end:bigint,kind:string,value:string>>")
    return texts.select("doc_id", "key").join(per_text, F.col("key") == F.col("k"), "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, without repeating the data itself."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda span: span["kind"] != "secret")
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])
