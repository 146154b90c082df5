"""Personal data in texts, found by weak supervision.

Four kinds follow fixed patterns and checks: e-mail addresses, IP addresses,
card numbers and phone numbers. Further candidates, long tokens and long
numbers that fit none of these, are voted on by labelers that know shapes, a
gazetteer of telling words, or the context. Expectation maximisation over the
vote patterns of all documents estimates how reliable each labeler is; its
probabilities train a logistic span classifier, which is compiled into a
column expression and decides which candidates count as secrets.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwx.llm.common import let, read_table, whole_text

#: Possessive and anchored at the start of a run, so that time grows with the
#: text alone; \G lets a match begin right after the one before it.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Runs of letters, digits and a few signs that hold a digit and at least 12 characters.
TOKEN = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+"

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
#: Words that announce a secret or an account.
GAZETTEER = (
    "token", "secret", "password", "passwd", "pwd", "key", "apikey", "bearer", "credential",
    "auth", "account", "card", "iban", "passport", "pin",
)
BEFORE = 24
LABELERS = ("shape", "gazetteer", "context", "number")
FEATURES = (
    "is_hex", "is_long", "is_number", "has_lower", "has_upper", "has_sign", "told", "assigned", "quoted"
)
_SPANS = "array<struct<start:int,end:int,found:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of start, end (code points, exclusive) and found."""

    def place(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def add(acc: Column, match: Column) -> Column:
                start = acc["upto"] + F.length(F.get(gaps, F.size(acc["spans"])))
                end = start + F.length(match)
                span = F.struct(start.alias("start"), end.alias("end"), match.alias("found"))
                return F.struct(F.concat(acc["spans"], F.array(span)).alias("spans"), end.alias("upto"))

            none = F.struct(F.array().cast(_SPANS).alias("spans"), F.lit(0).alias("upto"))
            return F.aggregate(found, none, add, lambda acc: acc["spans"])

        return F.when(F.size(found) == 0, F.array().cast(_SPANS)).otherwise(
            let(F.split(text, pattern, -1), with_gaps)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.split(found, r"\.")
        return F.forall(parts, lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        digits = _digits(found)
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Array of kind, start, end of the four fixed kinds, by kind as listed, then start."""

    def of(kind: str, pattern: str) -> Column:
        spans = F.filter(find_spans(text, pattern), lambda s: _valid(kind, s["found"]))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))

    # One quick look for the sign that a kind can't do without spares most texts the slower patterns.
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    emails = F.when(text.contains("@"), of("email", EMAIL)).otherwise(none)
    numbers = F.concat(of("ip", IP), of("card", CARD), of("phone", PHONE))
    return F.concat(emails, F.when(text.rlike("[0-9]"), numbers).otherwise(none))


def _signals(text: Column, span: Column) -> Column:
    """What labelers and classifier see of a candidate, as 0 or 1 each."""
    found = span["found"]
    near = F.lower(F.substring(text, F.greatest(span["start"] - (BEFORE - 1), F.lit(1)), F.least(span["start"], F.lit(BEFORE))))

    def signals(before: Column) -> Column:
        return F.struct(
            found.rlike(r"^(?:[0-9a-f]+|[0-9A-F]+)$").cast("int").alias("is_hex"),
            (F.length(found) >= 20).cast("int").alias("is_long"),
            found.rlike(r"^[0-9-]+$").cast("int").alias("is_number"),
            found.rlike("[a-z]").cast("int").alias("has_lower"),
            found.rlike("[A-Z]").cast("int").alias("has_upper"),
            found.rlike("[_/+-]").cast("int").alias("has_sign"),
            before.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")\b").cast("int").alias("told"),
            before.rlike(r"[=:]\s*[\"']?$").cast("int").alias("assigned"),
            before.rlike(r"[\"']$").cast("int").alias("quoted"),
        )

    return let(near, signals)


def candidates(text: Column, base: Column) -> Column:
    """Array of start, end and signals of long tokens that touch no span of ``base``."""
    tokens = F.when(text.rlike("[0-9]"), find_spans(text, TOKEN)).otherwise(F.array().cast(_SPANS))
    free = F.filter(
        tokens, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    return F.transform(free, lambda s: F.struct(s["start"], s["end"], _signals(text, s).alias("signals")))


def votes(signals: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for a secret, -1 against, 0 for no opinion."""
    s = signals
    return {
        "shape": F.when((s["is_hex"] == 1) & (s["is_long"] == 1), 1).when(s["is_long"] == 0, -1).otherwise(0),
        "gazetteer": F.when(s["told"] == 1, 1).otherwise(-1),
        "context": F.when((s["assigned"] == 1) | (s["quoted"] == 1), 1).otherwise(-1),
        "number": F.when(s["is_number"] == 1, -1).otherwise(0),
    }


def label_probabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Chance that a candidate is a secret, for each (votes, count), by expectation maximisation.

    Labelers are taken as independent given the truth. Rates start in favour
    of every labeler and are smoothed, so that none becomes certain.
    """
    width = len(patterns[0][0]) if patterns else 0
    rate = [[{1: 0.7, 0: 0.2, -1: 0.1}, {1: 0.1, 0: 0.2, -1: 0.7}] for _ in range(width)]
    prior, chances = 0.5, [0.5] * len(patterns)
    for _ in range(rounds):
        for k, (vote, _) in enumerate(patterns):
            yes = math.log(prior) + sum(math.log(rate[i][0][v]) for i, v in enumerate(vote))
            no = math.log(1 - prior) + sum(math.log(rate[i][1][v]) for i, v in enumerate(vote))
            chances[k] = 1 / (1 + math.exp(min(no - yes, 700)))
        mass = [sum(n * c for (_, n), c in zip(patterns, chances)), 0.0]
        mass[1] = sum(n for _, n in patterns) - mass[0]
        prior = (mass[0] + 1) / (mass[0] + mass[1] + 2)
        for i in range(width):
            for side in (0, 1):
                for v in (1, 0, -1):
                    seen = sum(n * (c if side == 0 else 1 - c) for (vote, n), c in zip(patterns, chances) if vote[i] == v)
                    rate[i][side][v] = (seen + 1) / (mass[side] + 3)
    return chances


def fit_span_classifier(documents: DataFrame) -> dict[str, float]:
    """Weights of the span classifier, learned from the candidates of all documents.

    Candidates are counted by their signals, at most 2^9 different ones; that
    count is all that reaches the driver. Without candidates the classifier
    is empty and adds nothing.
    """
    text = whole_text()
    found = documents.select(F.explode(let(base_spans(text), lambda base: candidates(text, base))).alias("c")).select("c.signals")
    counted = found.groupBy("signals").count()
    rows = counted.select("signals", "count", *[v.alias(k) for k, v in votes(F.col("signals")).items()]).collect()
    if not rows:
        return {}
    chances = label_probabilities([(tuple(r[k] for k in LABELERS), r["count"]) for r in rows])
    training = [
        (*[float(r["signals"][f]) for f in FEATURES], float(label), r["count"] * min(max(p, 0.001), 0.999))
        for r, chance in zip(rows, chances)
        for label, p in ((1, chance), (0, 1 - chance))
    ]
    schema = ", ".join(f"{c} double" for c in (*FEATURES, "label", "weight"))
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        documents.sparkSession.createDataFrame(training, schema)
    )
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(data)
    return dict(zip(FEATURES, map(float, model.coefficients))) | {"intercept": float(model.intercept)}


def personal_spans(text: Column, weights: dict[str, float]) -> Column:
    """The base spans of a text, then the secrets that the classifier adds."""

    def secret(c: Column) -> Column:
        score = F.lit(weights["intercept"])
        for name in FEATURES:
            score = score + c["signals"][name] * F.lit(weights[name])
        return score > 0

    def add(base: Column) -> Column:
        more = F.filter(candidates(text, base), secret)
        return F.concat(base, F.transform(more, lambda c: F.struct(F.lit(SECRET).alias("kind"), c["start"], c["end"])))

    return let(base_spans(text), add) if weights else base_spans(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first stands."""

    def cut(acc: Column, s: Column) -> Column:
        piece = F.concat(
            F.substring(text, acc["upto"] + 1, s["start"] - acc["upto"]), F.lit("["), F.upper(s["kind"]), F.lit("]")
        )
        fits = s["start"] >= acc["upto"]
        return F.struct(
            F.when(fits, F.concat(acc["out"], F.array(piece))).otherwise(acc["out"]).alias("out"),
            F.greatest(acc["upto"], s["end"]).alias("upto"),
        )

    def rest(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["upto"] + 1, F.length(text)))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("upto"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, cut, rest))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with personal data in ``text`` masked; a null text stays null."""
    weights = fit_span_classifier(documents)
    spans = personal_spans(F.col("text"), weights)
    return documents.withColumn(
        "text", F.when(F.col("text").isNotNull(), let(spans, lambda s: masked(F.col("text"), s)))
    )


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; a null text has none."""
    documents = read_table(spark, data_dir, "documents")
    weights = fit_span_classifier(documents)
    found = documents.select("doc_id", personal_spans(whole_text(), weights).alias("found"))

    def count_kind(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    def of(spans: Column) -> Column:
        base = F.filter(spans, lambda s: s["kind"] != SECRET)
        counts = [count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
        return F.struct(*counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))

    return found.select("doc_id", let(F.col("found"), of).alias("r")).select("doc_id", "r.*")
