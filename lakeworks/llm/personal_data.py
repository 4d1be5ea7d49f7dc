"""Personal data in text: certain patterns, and secrets found by weak supervision.

Addresses, cards and phone numbers follow fixed rules.  Long runs of letters,
digits, - and _ may be access keys or harmless codes, and what follows a word
like "password" may be one or not; no rule is certain there.  Three kinds of
labelers vote on each such run: a shape rule, a gazetteer of
words that announce a secret, and the marks around it.  Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is, and
its probabilities train the final span classifier, a logistic regression.

Everything runs as built-in expressions.  The driver sees only the counts of
the possible vote patterns, of which there are sixteen."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
# Possessive quantifiers keep the matcher from recursing on very long runs, and
# a match may only start where a run does or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth trying.
_SIGNS = {"email": "@", "phone": "+", "ip": "."}
#: Words that announce a secret (gazetteer).
ANNOUNCING = ("token", "secret", "key", "apikey", "password", "passwd", "pwd", "credential", "bearer")
_WORD = "(?<![A-Za-z])(?i:" + "|".join(ANNOUNCING) + ")"
_VALUE = r"""[^\s"'<>]*[^\s"'<>.,;:)]"""
#: A value assigned to an announcing word, one with a digit right after such a
#: word, or a long run with a digit.
_RUN = "|".join((
    rf"""(?<=[\s"'=:])(?<={_WORD}["']?[ \t]{{0,3}}(?:[=:]|\bis[ \t])[ \t]{{0,3}}["']?)(?![=:]){_VALUE}""",
    rf"""(?<=[ \t])(?<={_WORD}[ \t]{{1,3}})(?=[^\s"'<>0-9]*+[0-9]){_VALUE}""",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"))
VOTES = ("shape", "announced", "assigned", "mixed")
#: Context before a run that labelers look at, in characters.
_CONTEXT = 32


def _found(text: Column, pattern: str, context: int = 0) -> Column:
    """Matches as an array of (start, end, value, before, after), in characters."""
    parts = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(parts, matches, lambda p, m: F.struct(p.alias("gap"), m.alias("value")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string,after:string>>)")

    def add(at: Column, pair: Column) -> Column:
        start = at["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["value"]), F.lit(0))
        before = F.right(pair["gap"], F.lit(context)) if context else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        before.alias("before"), F.lit("").alias("after"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), at["out"])
                        .otherwise(F.concat(at["out"], F.array(span))).alias("out"))

    folded = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda a: a["out"])
    return F.when(F.regexp_like(text, F.lit(pattern)), folded).otherwise(empty)


def _luhn(digits: Column) -> Column:
    n = F.char_length(digits)
    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda s, i: s + F.when(
        (n - i) % 2 == 0, F.substr(digits, i, F.lit(1)).cast("int")).otherwise(
        F.substr(F.lit("0246813579"), F.substr(digits, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(
            p, F.lit("^0*+([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?$")))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _certain(text: Column) -> Column:
    """Spans of the fixed rules as (start, kind number, end)."""
    def spans(number: int, kind: str) -> Column:
        found = F.transform(F.filter(_found(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])),
                            lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"),
                                               s["end"].alias("end")))
        none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
        return F.when(F.contains(text, F.lit(_SIGNS[kind])), found).otherwise(none) if kind in _SIGNS else found

    return F.concat(*[spans(i, k) for i, k in enumerate(KINDS[:4])])


def _runs(text: Column) -> Column:
    """Runs that may be secrets with the labelers' votes (0 or 1) and
    two more features for the classifier."""
    def judged(s: Column) -> Column:
        value, before = s["value"], s["before"]
        size = F.char_length(value)
        digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
        said = F.regexp_like(before, F.lit(r"(?i)(^|[^a-z])(" + "|".join(ANNOUNCING) + r")([^a-z0-9]+is)?[^a-z0-9]*$"))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            F.regexp_like(value, F.lit("^([0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pos]_?[A-Za-z0-9]{30,}|"
                                         "(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}))$"))
            .cast("int").alias("shape"),
            said.cast("int").alias("announced"),
            F.regexp_like(before, F.lit("([=:]|\\bis)\\s*[\"']?$")).cast("int").alias("assigned"),
            digits.between(1, size - 3).cast("int").alias("mixed"),
            F.least(F.floor(size / 8), F.lit(8)).cast("int").alias("size"),
            F.floor(4 * digits / size).cast("int").alias("digits"))

    return F.transform(_found(text, _RUN, _CONTEXT), judged)


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the votes and features, and each labeler's estimated rates of
    voting for secrets and for other runs."""

    weights: tuple[float, ...]
    bias: float
    reliability: dict[str, tuple[float, float]]

    def accepts(self, run: Column) -> Column:
        score = F.lit(self.bias)
        for name, weight in zip((*VOTES, "size", "digits"), self.weights):
            score = score + run[name] * weight
        return score > 0


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[dict, dict]:
    """Expectation-maximisation for independent labelers over the counts of
    vote patterns: the probability of a secret for each pattern, and each
    labeler's rate of positive votes on secrets and on other runs.  It starts
    from labelers that are right four times in five."""
    labelers = range(len(VOTES))
    rates = [(0.8, 0.2) for _ in labelers]
    prior, chance = 0.5, {}
    for _ in range(rounds):
        for votes in patterns:
            odds = [math.prod(r[c] if v else 1 - r[c] for v, r in zip(votes, rates)) for c in (0, 1)]
            chance[votes] = prior * odds[0] / (prior * odds[0] + (1 - prior) * odds[1])
        total = sum(patterns.values())
        secret = sum(n * chance[v] for v, n in patterns.items())
        prior = (secret + 1) / (total + 2)
        rates = [((sum(n * chance[v] for v, n in patterns.items() if v[j]) + 1) / (secret + 2),
                  (sum(n * (1 - chance[v]) for v, n in patterns.items() if v[j]) + 1) / (total - secret + 2))
                 for j in labelers]
    return chance, dict(zip(VOTES, rates))


def fit_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier | None:
    """Learn from all such runs in the corpus which are secrets; None if there
    are none.  Runs are counted by votes and features first, so the regression
    works on at most a few hundred weighted rows."""
    runs = docs.select(F.explode(_runs(F.col(text_col))).alias("r")).groupBy(
        *[F.col(f"r.{c}").alias(c) for c in (*VOTES, "size", "digits")]).count()
    rows = runs.collect()
    if not rows:
        return None
    patterns: dict[tuple[int, ...], int] = {}
    for r in rows:
        votes = tuple(r[v] for v in VOTES)
        patterns[votes] = patterns.get(votes, 0) + r["count"]
    chance, reliability = estimate_reliability(patterns)
    spark = docs.sparkSession
    soft = spark.createDataFrame(
        [(*map(float, r[:-1]), float(label), r["count"] * weight) for r in rows
         for label, weight in ((1, chance[tuple(r[v] for v in VOTES)]), (0, 1 - chance[tuple(r[v] for v in VOTES)]))],
        ", ".join(f"{c} double" for c in (*VOTES, "size", "digits", "label", "weight")))
    features = VectorAssembler(inputCols=[*VOTES, "size", "digits"], outputCol="features").transform(soft)
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(features.coalesce(1))
    return SpanClassifier(tuple(map(float, model.coefficients)), float(model.intercept), reliability)


def find_personal_data(docs: DataFrame, text_col: str = "text",
                       classifier: SpanClassifier | None = None) -> DataFrame:
    """Add ``spans``: array of (start, kind, end) in characters, end exclusive,
    by start and then by kind (a number in ``KINDS``).

    Without a ``classifier`` one is learned from ``docs``.  Spans of the fixed
    rules always stay; secrets that overlap none of them are added.  A null or
    empty text has no spans; a column named ``spans`` is replaced; repeated
    rows get equal results."""
    classifier = classifier or fit_span_classifier(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.drop("spans").withColumn("spans", _certain(text))
    if classifier:
        secrets = F.filter(_runs(text), lambda r: classifier.accepts(r) & ~F.exists(
            "spans", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
        marked = marked.withColumn("spans", F.concat("spans", F.transform(secrets, lambda r: F.struct(
            r["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), r["end"].alias("end")))))
    return marked.withColumn("spans", F.sort_array("spans"))


def mask_personal_data(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets and drop ``spans``.  Of
    overlapping spans the first covers the rest."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col(text_col)

    def step(at: Column, s: Column) -> Column:
        gap = F.substr(text, at["at"] + 1, F.greatest(s["start"] - at["at"], F.lit(0)))
        return F.when(s["start"] < at["at"], F.struct(F.greatest(at["at"], s["end"]).alias("at"), at["out"].alias("out"))) \
            .otherwise(F.struct(s["end"].alias("at"), F.concat(at["out"], gap, names[s["kind"]]).alias("out")))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))
    return found.withColumn(text_col, F.when(text.isNull() | (F.size("spans") == 0), text).otherwise(masked)) \
        .drop("spans")


def spans_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def run_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per fixed rule, a digest of
    those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    certain = F.filter("spans", lambda s: s["kind"] < 4)

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])],
        F.sha2(spans_text(certain), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
