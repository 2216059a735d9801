"""Personal data in texts, found by labelers whose reliability is learned without labels.

1. Patterns find candidate spans with their places in the text.
2. Labelers vote on every candidate: format checks, gazetteers and the words
   just before it.  A labeler may abstain.
3. Expectation-maximisation estimates from the agreement of the votes how
   reliable each labeler is and how likely each combination of votes marks
   personal data.
4. A naive Bayes classifier on plain features of the span (kind, length,
   share of digits, capitals, context) is trained on those likelihoods and
   decides on the candidates.

E-mail addresses, IP addresses, card and phone numbers whose format is valid
are always reported; the classifier decides on secrets (tokens, keys), which no
format proves.  Texts are read by built-in Spark expressions only.  What
reaches Spark's driver is one row per combination of votes or feature value,
whose number depends on the labelers, not on the data.

Null texts count as empty and have no spans.  Repeated rows get equal results;
on an empty table or one without candidates the classifier keeps its prior.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns start at the left edge of a run of their characters (or where the last match ended) and
#: repeat possessively, so a long run is read once and never recursed into.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+=*+"

IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
#: Names under which credentials are usually written down.
SECRET_NAMES = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "auth", "bearer", "credential")
#: Openings of credentials that well-known issuers give out.
SECRET_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "AIza", "eyJ")
#: Characters before a candidate that count as its context.
CONTEXT = 24
#: Matches merged at once when their places in a text are worked out, and characters of a block of text.
RUN = 128
BLOCK = 512


class Kind(NamedTuple):
    """A kind of candidate: cheap test for its presence, pattern, and the format check that proves it."""

    name: str
    hint: str
    pattern: str


KINDS = (
    Kind("email", "@", EMAIL),
    Kind("ip", r"[0-9]\.[0-9]", IP),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12}", CARD),
    Kind("phone", r"\+[0-9]", PHONE),
    Kind("secret", r"[A-Za-z0-9+/_-]{20}", SECRET),
)
PROVEN = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_PARTS),
        "card": n.between(13, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": n.between(9, 15),
        "secret": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    }[kind]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often and deep inside it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _before(values: Column, merge: Callable[[Column, Column], Column], use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(before)``, where ``before(i)`` merges all values (from 0 up) that precede place ``i``.

    Values are merged in runs of ``RUN`` first, so that a place costs a run at
    most and not all that precedes it.
    """
    def merged(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), merge)

    def with_values(values: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor(F.size(values) / RUN).cast("int"))
        totals = F.transform(runs, lambda r: merged(F.slice(values, r * RUN + 1, F.lit(RUN))))
        return _let(totals, lambda totals: _let(
            F.transform(totals, lambda _, r: merged(F.slice(totals, F.lit(1), r))),
            lambda starts: use(lambda i: merge(
                F.get(starts, F.floor(i / RUN).cast("int")),
                merged(F.slice(values, F.floor(i / RUN).cast("int") * RUN + 1, i % RUN)),
            )),
        ))

    return _let(values, with_values)


def _located(text: Column, kind: Kind) -> Column:
    """Matches of one kind with start, end and context, null where the text has no hint of it.

    The text between matches comes from splitting on the same pattern, so each
    start is the length of all that precedes it.
    """
    def spans(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))

        def span(pair: Column, start: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(pair["value"])).alias("end"),
                pair["value"].alias("value"), F.lower(F.right(pair["gap"], F.lit(CONTEXT))).alias("context"),
            )

        found = _before(lengths, lambda a, b: a + b, lambda before: F.transform(
            pairs, lambda pair, i: F.when(
                pair["value"].isNotNull() & _valid(kind.name, pair["value"]), span(pair, before(i) + F.length(pair["gap"]))
            )
        ))
        return F.filter(found, lambda s: s.isNotNull())

    pairs = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value")
    )
    return F.when(text.rlike(kind.hint), _let(pairs, spans))


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``candidates``: valid-looking spans by kind, then start; places count code points, ends exclusive."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,context:string>>")
    found = [F.coalesce(_located(text, kind), empty) for kind in KINDS]
    return docs.withColumn("candidates", F.concat(*found))


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a span: 1 personal, 0 not, null no opinion."""
    value, context, kind = span["value"], span["context"], span["kind"]
    secret = kind == "secret"
    distinct = F.size(F.array_distinct(F.split(value, "")))
    named = context.rlike(r"\b(?:" + "|".join(SECRET_NAMES) + r")\b")
    return {
        "assigned": F.when(secret, context.rlike("[=:]\\s*[\"']?$").cast("int")),
        "named": F.when(secret, named.cast("int")),
        "issuer": F.when(secret & value.rlike("^(?:" + "|".join(SECRET_PREFIXES) + ")"), 1),
        "random": F.when(secret, ((distinct >= 10) & (F.length(_digits(value)) * 10 >= F.length(value))).cast("int")),
        "format": F.when(~secret, 1),
        "public_address": F.when(kind == "ip", (~value.rlike(r"^(?:0|127|255)\.")).cast("int")),
        "mail_domain": F.when(kind == "email", value.rlike(r"\.[A-Za-z]{2,}$").cast("int")),
        "card_issuer": F.when(kind == "card", value.rlike("^[2-6]").cast("int")),
        "contact_word": F.when((kind == "phone") & context.rlike("call|phone|tel|fax|mobil"), 1),
    }


def features(span: Column) -> dict[str, Column]:
    """Plain properties of a span, each with a handful of values."""
    value = span["value"]
    length = F.length(value)
    return {
        "kind": span["kind"],
        "length": F.least(F.floor(length / 8), F.lit(8)).cast("string"),
        "digits": F.floor(F.length(_digits(value)) * 4 / length).cast("string"),
        "capitals": F.floor(F.length(F.regexp_replace(value, "[^A-Z]", "")) * 4 / length).cast("string"),
        "before": F.when(span["context"] == "", "start").otherwise(F.regexp_extract(span["context"], "[=:\"'(]$", 0)),
    }


def estimate_reliability(counted: list[tuple[tuple[int | None, ...], int]], steps: int = 50) -> list[float]:
    """Probability of personal data for each combination of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth.  The start trusts the
    majority of the votes cast; counts are smoothed by one.
    """
    chance = [
        (sum(v for v in pattern if v is not None) + 0.5) / (sum(v is not None for v in pattern) + 1)
        for pattern, _ in counted
    ]
    total = sum(n for _, n in counted)
    labelers = range(len(counted[0][0])) if counted else range(0)
    for _ in range(steps):
        prior = (sum(n * p for (_, n), p in zip(counted, chance)) + 1) / (total + 2)
        says_yes = []
        for j in labelers:
            cast = [(pattern[j], n, p) for (pattern, n), p in zip(counted, chance) if pattern[j] is not None]
            says_yes.append((
                (sum(v * n * p for v, n, p in cast) + 1) / (sum(n * p for _, n, p in cast) + 2),
                (sum(v * n * (1 - p) for v, n, p in cast) + 1) / (sum(n * (1 - p) for _, n, p in cast) + 2),
            ))
        chance = []
        for pattern, _ in counted:
            odds = math.log(prior / (1 - prior))
            for j in labelers:
                if pattern[j] is not None:
                    yes, no = says_yes[j]
                    odds += math.log(yes / no) if pattern[j] else math.log((1 - yes) / (1 - no))
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return chance


class SpanClassifier(NamedTuple):
    """Log-odds of personal data: a constant and one weight per feature value."""

    constant: float
    weights: dict[str, dict[str, float]]

    def is_personal(self, span: Column) -> Column:
        score = F.lit(self.constant)
        for name, value in features(span).items():
            known = self.weights.get(name, {})
            if known:
                table = F.create_map(*[F.lit(x) for item in known.items() for x in item])
                score = score + F.coalesce(F.try_element_at(table, value), F.lit(0.0))
        return score > 0


def train(located: DataFrame) -> SpanClassifier:
    """Learn the labelers' reliability and the classifier from the candidates of all documents."""
    spans = located.select(F.explode("candidates").alias("span"))
    labelers = votes(F.col("span"))
    counted = (
        spans.select(*[v.alias(f"vote_{n}") for n, v in labelers.items()], *[v.alias(n) for n, v in features(F.col("span")).items()])
        .groupBy(*[f"vote_{n}" for n in labelers], *features(F.col("span")))
        .count()
        .collect()
    )
    by_votes: dict[tuple, int] = {}
    for row in counted:
        by_votes[tuple(row)[: len(labelers)]] = by_votes.get(tuple(row)[: len(labelers)], 0) + row["count"]
    patterns = sorted(by_votes.items(), key=str)
    chance = dict(zip((p for p, _ in patterns), estimate_reliability(patterns)))
    yes, total = 1.0, 2.0
    seen: dict[str, dict[str, list[float]]] = {}
    for row in counted:
        p = chance[tuple(row)[: len(labelers)]]
        yes, total = yes + p * row["count"], total + row["count"]
        for name in features(F.col("span")):
            both = seen.setdefault(name, {}).setdefault(row[name], [0.5, 0.5])
            both[0] += p * row["count"]
            both[1] += (1 - p) * row["count"]
    weights = {
        name: {value: math.log(a / yes) - math.log(b / (total - yes)) for value, (a, b) in values.items() if value is not None}
        for name, values in seen.items()
    }
    return SpanClassifier(math.log(yes / (total - yes)), weights)


def find_personal_data(docs: DataFrame, text_col: str = "text", classifier: SpanClassifier | None = None) -> DataFrame:
    """Add ``spans`` (kind, start, end, value, context), trained on ``docs`` unless a classifier is given."""
    located = candidates(docs, text_col)
    if classifier is None:
        classifier = train(candidates(docs.select(text_col), text_col))
    kept = F.filter("candidates", lambda s: s["kind"].isin(*PROVEN) | classifier.is_personal(s))
    return located.withColumn("spans", kept).drop("candidates")


def redacted(text: str, spans: str = "spans") -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names the gap.

    Texts without spans stay as they are, nulls included.
    """
    whole = F.col(text)
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def written(ordered: Column, blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substring(near, start - first * BLOCK + 1, end - start)

        def pieces(before: Callable[[Column], Column]) -> Column:
            named = F.transform(ordered, lambda s, i: _let(before(i), lambda at: F.when(
                s["start"] >= at, F.concat(between(at, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            ).otherwise("")))
            return F.concat(F.array_join(named, ""), between(before(F.size(ordered)), F.length(whole)))

        return _before(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b), pieces)

    # the text in blocks, as finding a place in a text means counting its characters from the start
    blocks = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    replaced = _let(ordered, lambda ordered: _let(blocks, lambda blocks: written(ordered, blocks)))
    return F.when(F.size(spans) > 0, replaced).otherwise(whole)


def redact(docs: DataFrame, text_col: str = "text", classifier: SpanClassifier | None = None) -> DataFrame:
    """The documents with their own columns and personal data taken out of the text."""
    whole = docs.select(F.struct("*").alias("_document"), F.col(text_col).alias("_text"))
    found = find_personal_data(whole, "_text", classifier)
    return found.select(*[
        redacted("_text").alias(c) if c == text_col else F.col("_document")[c].alias(c) for c in docs.columns
    ])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of the spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of_kind(kind: str, spans: str = "spans") -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
