"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the spans that always count.  Looser patterns propose further candidates: numbers
that stand so close together that the strict patterns take them for one, a phone number without its
country code, an address written with "(at)".  Other numbers look just like these, and nobody
labels data for them, so four weak labelers vote on every candidate: its checksum or length, a gazetteer (top-level domains, dialling codes, card issuers, routable networks), the
words before the candidate, and the variety of its characters.  Expectation-maximisation over
the counts of vote patterns estimates how reliable each labeler is and how likely a pattern is
to mean personal data; a logistic classifier over votes and surroundings learns from these
probabilities and decides on the candidates.

Everything on texts is a Spark SQL expression.  Only the counts of vote patterns, at most 64
per kind, reach the driver, where the two small models are fitted.  Positions are counted in
code points from 0, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonflow.llm.staging import unused_name, write_once
from seasonflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MIN_PROBABILITY = 0.9
CONTEXT_CHARS = 30

# Strict patterns.  Possessive repeats and the look-behinds only save fruitless attempts on long
# runs of characters; \G lets a match begin where the last one ended.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser patterns, for candidates that need the labelers' votes.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z.])[0-9]{4}(?:[./\x20-]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9+.-])(?:\+[0-9]{1,3}[\x20-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9-])",
}
# A text without this string cannot match.
NEEDS = {("email", True): "@", ("phone", True): "+", ("email", False): "at"}

GAZETTEER = {
    "email": r"(?i)(?:\.|dot[)\]]\x20?)(?:com|org|net|edu|gov|info|io|biz|de|fr|es|it|nl|uk|eu|ch|at|be|pl|ca|us|au|jp|br|mx)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|3[068]|6011|65)",
    "phone": r"^(?:\+1[\x20(-]*[2-9]|\+[2-9]|\(?[2-9])",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|login|address|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|appelez|llame)\b",
}
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
VOTES = ("checked", "listed", "cued", "varied")
FEATURES = (*VOTES, "stands_before", "stands_after")
SPANS = "array<struct<start:int,kind:int,end:int,strict:boolean,hit:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        value = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return _let(_digits(hit), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, strict: bool) -> Column:
    """Matches of a pattern as an array of (start, kind, end, strict, hit); those of a strict one are valid."""
    pattern = (STRICT if strict else LOOSE)[kind]
    none = F.array().cast(SPANS)

    def place(hits: Column) -> Column:
        def step(done: Column, item: Column) -> Column:
            start = done["at"] + item["gap"]
            end = start + F.length(item["hit"])
            span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                            F.lit(strict).alias("strict"), item["hit"].alias("hit"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        gaps = F.split(text, pattern)  # what lies before, between and after the matches
        items = _let(gaps, lambda g: F.transform(
            hits, lambda hit, i: F.struct(hit.alias("hit"), F.length(F.get(g, i)).alias("gap"))
        ))
        first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.size(hits) > 0, F.aggregate(items, first, step, lambda done: done["spans"])).otherwise(none)

    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    needed = NEEDS.get((kind, strict))
    found = F.when(F.contains(text, F.lit(needed)), found).otherwise(none) if needed else found
    return F.filter(found, lambda span: _valid(kind, span["hit"])) if strict else found


def _by_kind(kind: Column, patterns: dict[str, str], value: Column) -> Column:
    """Whether ``value`` matches the pattern of its kind."""
    result = F.lit(False)
    for i, name in enumerate(KINDS):
        result = F.when(kind == i, value.rlike(patterns[name])).otherwise(result)
    return result


def candidates(text: Column) -> Column:
    """All candidates of a text with the labelers' votes, by start and kind; null texts have none."""
    whole = F.coalesce(text, F.lit(""))
    strict = F.concat(*[_matches(whole, kind, True) for kind in KINDS])
    loose = F.concat(*[_matches(whole, kind, False) for kind in LOOSE])

    def apart(found: Column) -> Column:
        free = F.filter(found["loose"], lambda x: ~F.exists(
            found["strict"], lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])
        ))
        return F.array_sort(F.concat(found["strict"], free))

    def vote(span: Column) -> Column:
        before = F.substring(whole, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(span["start"], F.lit(CONTEXT_CHARS)))
        after = F.substring(whole, span["end"] + 1, F.lit(1))
        kinds = F.array_distinct(F.split(F.regexp_replace(span["hit"], r"[^A-Za-z0-9]", ""), ""))
        valid = F.lit(False)
        for i, kind in enumerate(KINDS):
            valid = F.when(span["kind"] == i, _valid(kind, span["hit"])).otherwise(valid)
        return F.struct(
            span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
            span["strict"].alias("strict"), (span["strict"] | valid).alias("checked"),
            _by_kind(span["kind"], GAZETTEER, span["hit"]).alias("listed"),
            _by_kind(span["kind"], CUES, before).alias("cued"), (F.size(kinds) >= 4).alias("varied"),
            (~before.rlike(r"[A-Za-z0-9]$")).alias("stands_before"), (~after.rlike(r"^[A-Za-z0-9]")).alias("stands_after"),
        )

    return F.transform(_let(F.struct(strict.alias("strict"), loose.alias("loose")), apart), vote)


def estimate_reliability(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability of personal data per vote pattern, by expectation-maximisation.

    Two hidden classes, labelers independent within a class.  The starting values, which say that
    labelers are right more often than not, count as ten observations each.
    """
    labelers = range(len(next(iter(counts), ())))
    start = {True: 0.8, False: 0.2}
    prior, rate = 0.5, {z: [start[z]] * len(labelers) for z in (True, False)}
    belief: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            weight = {z: (prior if z else 1 - prior) * math.prod(
                rate[z][j] if votes[j] else 1 - rate[z][j] for j in labelers) for z in (True, False)}
            belief[votes] = weight[True] / (weight[True] + weight[False])
        share = {z: {v: n * (belief[v] if z else 1 - belief[v]) for v, n in counts.items()} for z in (True, False)}
        total = {z: sum(share[z].values()) for z in (True, False)}
        prior = (total[True] + 5) / (total[True] + total[False] + 10)
        rate = {z: [(sum(n for v, n in share[z].items() if v[j]) + 10 * start[z]) / (total[z] + 10) for j in labelers]
                for z in (True, False)}
    return belief


def fit_classifier(rows: list[tuple[tuple[bool, ...], int, float]], steps: int = 400) -> list[float]:
    """Weights (intercept first) of a logistic classifier on (features, count, probability)."""
    total = sum(n for _, n, _ in rows)
    weights = [0.0] * (len(FEATURES) + 1)
    for _ in range(steps):
        slope = [0.002 * w for w in weights]
        for features, n, target in rows:
            inputs = [1.0, *map(float, features)]
            off = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, inputs)))) - target
            slope = [s + off * x * n / total for s, x in zip(slope, inputs)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def train(found: DataFrame) -> list[list[float]]:
    """Classifier weights per kind, from a column ``candidates`` (no labels needed)."""
    each = found.select(F.explode("candidates").alias("c")).select("c.*")
    patterns = each.groupBy("kind", *FEATURES).count().collect()  # at most 64 rows per kind
    models = []
    for kind in range(len(KINDS)):
        own = sorted((tuple(r[f] for f in FEATURES), r["count"]) for r in patterns if r["kind"] == kind)
        votes: dict[tuple[bool, ...], int] = {}
        for features, n in own:
            votes[features[:len(VOTES)]] = votes.get(features[:len(VOTES)], 0) + n
        belief = estimate_reliability(votes)
        models.append(fit_classifier([(f, n, belief[f[:len(VOTES)]]) for f, n in own]) if own
                      else [0.0] * (len(FEATURES) + 1))
    return models


def accepted(found: Column, models: list[list[float]], min_probability: float = MIN_PROBABILITY) -> Column:
    """The candidates that count: all strict ones, and others that the classifier is sure of."""
    def sure(span: Column) -> Column:
        weights = F.array(*[F.array(*map(F.lit, own)) for own in models])[span["kind"]]
        score = weights[0]
        for i, feature in enumerate(FEATURES):
            score = score + weights[i + 1] * span[feature].cast("double")
        return span["strict"] | (score >= math.log(min_probability / (1 - min_probability)))

    return F.filter(found, sure)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"])
            .otherwise(F.concat(done["out"], gap, names[span["kind"]])).alias("out"),
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = F.length(text)
    masked = F.aggregate(spans, first, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, end)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _count_of(kind: int, spans: Column) -> Column:
    """How many spans are of this kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: strict spans counted by kind and digested, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = write_once(docs.select("doc_id", candidates(F.col("text")).alias("candidates")), "candidates")
    models = train(found)
    base = F.filter("candidates", lambda s: s["strict"])
    counts = [_count_of(k, F.col("base")).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.withColumn("base", base).select(
        "doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(accepted(F.col("candidates"), models)).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ``n_chars``, if there, follows the new length.

    Null texts stay null, and repeated rows are masked alike.
    """
    spans = unused_name(docs, "_candidates")
    found = docs.withColumn(spans, candidates(F.col("text")))
    models = train(found.select(F.col(spans).alias("candidates")))
    masked = found.withColumn("text", mask_spans(F.col("text"), accepted(F.col(spans), models)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)
