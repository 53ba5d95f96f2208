"""Finding personal data by weak supervision, in DataFrame functions throughout.

Strict patterns give the base spans. Looser patterns propose further ones. Four labelers (the
strict pattern, a gazetteer, words before the span, its shape) vote on every candidate;
expectation-maximisation estimates how reliable each labeler is from how they agree, and a
logistic classifier trained on the resulting odds decides on the proposals.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import settled, without

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "gazetteer", "context", "shape")

# Strict patterns. Repeated parts are possessive and of one character each, so that texts of
# any length are matched in linear time and constant stack; lookarounds keep the same matches.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
             r"(?:[A-Za-z0-9.-](?<!\.(?![A-Za-z0-9-])))*+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-](?![0-9])))++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals: spelled-out addresses, and ten-digit numbers in groups without a country code.
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\])\x20?"
             r"[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{2,63}){1,4}",
    "phone": r"(?<![0-9A-Za-z+.-])(?<![0-9+)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}"
             r"(?![0-9A-Za-z]|[\x20.-][0-9])",
}
# What a text must hold for the slower patterns to have a match.
NEEDED = {STRICT["email"]: "@", LOOSE["email"]: r"[aA][tT][)\]]"}
CUES = {"email": "mail|contact|write|reach", "ip": "ip|host|server|address",
        "card": "card|visa|credit|pay", "phone": "call|phone|tel|mobile|fax|contact"}
OTHER_CUES = r"version|isbn|order|invoice|serial|part|no\.|#"
KNOWN = {"email": r"(?i)(com|org|net|edu|gov|io|co|de|fr|es|uk|eu|info)$", "ip": r"^(?!0|10\.|127\.)",
         "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)", "phone": r"^[^0-9]*[1-9]"}
SHAPES = {"email": r"^[^@]{2,64}@[^@]{4,}$", "ip": r"^[0-9.]{7,15}$",
          "card": r"^([0-9]+|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]+)$",
          "phone": r"^(\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"}


def spans(text: Column, pattern: str) -> Column:
    """All matches, leftmost first: ``start``, ``end`` (code points), ``match``, ``before``.

    The text between matches and the matches themselves come from the same search, so their
    lengths add up to the offsets.
    """
    mark = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, mark, F.lit(0)).alias("match"))
    none = F.expr("cast(array() as array<struct<start:long,end:long,match:string,before:string>>)")

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["match"].alias("match"),
            F.lower(F.right(part["gap"], F.lit(40))).alias("before")))).alias("found"))

    found = F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()),
                        F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")),
                        step, lambda seen: seen["found"])
    return F.when(text.rlike(NEEDED[pattern]), found).otherwise(none) \
        if pattern in NEEDED else found


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, F.length(number) - place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """The conditions of a kind that its pattern leaves open."""
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(\.{part}){{3}}$")
    number = digits(match)
    if kind == "card":
        return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)
    return F.length(number).between(10, 15) if kind == "phone" else F.lit(True)


def _valid_only(kind: str) -> Column:
    return F.filter(f"_{kind}", lambda span: valid(kind, span["match"]))


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """Strict and proposed spans of each text, as arrays ``strict`` and ``loose``."""
    body = F.coalesce(F.col(text), F.lit(""))

    def tagged(kind: str, found: Column, strict: bool) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"], s["match"], s["before"],
            F.lit(1 if strict else -1).alias("pattern")))

    for kind in KINDS:
        docs = docs.withColumn(f"_{kind}", spans(body, STRICT[kind]))
    docs = docs.withColumn("strict", F.array_sort(F.concat(*(
        tagged(kind, _valid_only(kind), True) for kind in KINDS))))
    proposed = F.concat(*(tagged(kind, spans(body, LOOSE[kind]), False) for kind in LOOSE))
    docs = docs.withColumn("loose", proposed)
    clear = F.filter("loose", lambda p: ~F.exists(
        "strict", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])))
    return docs.withColumn("loose", clear).drop(*(f"_{k}" for k in KINDS), text)


def _votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 for, -1 against, 0 nothing."""
    def by_kind(of: dict[str, str], subject: Column) -> Column:
        out = F.lit(False)
        for kind, pattern in of.items():
            out = F.when(span["kind"] == KINDS.index(kind), subject.rlike(pattern)).otherwise(out)
        return out

    return {
        "pattern": span["pattern"],
        "gazetteer": F.when(by_kind(KNOWN, span["match"]), 1).otherwise(-1),
        "context": F.when(by_kind(CUES, span["before"]), 1)
                    .when(span["before"].rlike(OTHER_CUES), -1).otherwise(0),
        "shape": F.when(by_kind(SHAPES, span["match"]), 1).otherwise(-1),
    }


def reliabilities(votes: list[tuple[tuple[int, ...], int]], rounds: int = 25
                  ) -> tuple[float, list[float]]:
    """Share of true candidates and accuracy of each labeler, by expectation-maximisation.

    ``votes`` has each distinct combination with its count: at most 3 to the number of labelers.
    """
    share, right = 0.5, [0.75] * len(LABELERS)
    for _ in range(rounds):
        sure = [(v, n, odds_of(v, share, right)) for v, n in votes]
        total = sum(n for _, n in votes)
        share = (1 + sum(n * p for _, n, p in sure)) / (2 + total)
        right = [(3 + sum(n * (p if v[j] > 0 else 1 - p) for v, n, p in sure if v[j]))
                 / (4 + sum(n for v, n, _ in sure if v[j])) for j in range(len(LABELERS))]
    return share, right


def odds_of(votes: tuple[int, ...], share: float, right: list[float]) -> float:
    """Probability that a candidate with these votes is personal data."""
    log = math.log(share / (1 - share))
    log += sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right, strict=True))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, log))))


def _classifier(found: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights of the votes in the final classifier."""
    spans_of = found.select(F.explode(F.concat("strict", "loose")).alias("span"))
    votes = [(tuple(row[name] for name in LABELERS), row["n"]) for row in
             spans_of.select(*(v.alias(k) for k, v in _votes(F.col("span")).items()))
             .groupBy(*LABELERS).agg(F.count("*").alias("n")).collect()]
    if not votes:
        return 0.0, [0.0] * len(LABELERS)
    share, right = reliabilities(votes)
    rows = [(*v, label, n * (p if label else 1 - p)) for v, n in votes
            for p in [odds_of(v, share, right)] for label in (0, 1)]
    table = found.sparkSession.createDataFrame(
        rows, ", ".join(f"{name} int" for name in LABELERS) + ", label int, weight double")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=20).fit(
        VectorAssembler(inputCols=list(LABELERS), outputCol="features").transform(
            table.coalesce(1)))
    return float(model.intercept), [float(w) for w in model.coefficients]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` less the text, with its personal data in ``strict`` and ``spans``.

    Both are arrays of ``start``, ``kind`` (place in ``KINDS``) and ``end`` in code points, in
    order. ``strict`` holds what the strict patterns find; ``spans`` also the proposals that the
    classifier accepts, none of which overlaps a strict span. Null and empty texts have none;
    repeated rows are kept; input columns with the added names are replaced.
    """
    found = settled(_candidates(without(docs, "strict", "loose", "spans"), text))
    intercept, weights = _classifier(found)

    def accepted(span: Column) -> Column:
        score = F.lit(intercept)
        for vote, weight in zip(_votes(span).values(), weights, strict=True):
            score = score + vote * weight
        return score > 0

    def bare(of: Column) -> Column:
        return F.transform(of, lambda s: F.struct(s["start"], s["kind"], s["end"]))

    return found.select(
        *(f"`{c}`" for c in found.columns if c not in ("strict", "loose")),
        bare(F.col("strict")).alias("strict"),
        F.array_sort(bare(F.concat("strict", F.filter("loose", accepted)))).alias("spans"))
