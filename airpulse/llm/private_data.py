"""Personal data and secrets in texts: fixed patterns, and weak supervision for what they miss."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.sinks.staged import stage

# The patterns find what the plain ones find: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+,
# ip [0-9]+(\.[0-9]+){3}, card [0-9]([ -]?[0-9])+, phone \+[0-9][ ().0-9-]+[0-9]. Possessive groups and
# a start only where a run begins (or the last match ended) keep them linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]
# Candidates for secrets: runs of ten or more key characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{10,}+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT_CHARS = 32
# Words that stand before credentials, and words that stand before harmless numbers.
CREDENTIAL_WORDS = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential|auth"
HARMLESS_WORDS = "version|isbn|issn|doi|section|page|figure|table|article|order|item|no|nr"


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"))
            .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its number, the length of the text since the match before and that text's end."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                         F.split(text, pattern, -1).alias("g"))
    return F.transform(pairs, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), x["m"].alias("value"), F.length(x["g"]).alias("gap"),
        F.lower(F.right(x["g"], F.lit(CONTEXT_CHARS))).alias("before")))


def _votes(value: Column, before: Column) -> dict[str, Column]:
    """Each labeler says 1 (secret), -1 (harmless) or 0 (no opinion)."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    never = F.lit(False)
    return {
        "key_format": vote(value.rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^(ghp|gho|xoxb|xoxp|sk|pk)[_-][A-Za-z0-9-]{16,}$"), never),
        "random_hex": vote(value.rlike("^(?=.*[a-f])[0-9a-f]{16,}$"), value.rlike("^[0-9_/+-]+$")),
        "credential_word": vote(before.rlike(rf"(?:{CREDENTIAL_WORDS})\W{{0,4}}$"), before.rlike(r"[a-z]{2}[,.]?\s$")),
        "harmless_word": vote(never, before.rlike(rf"\b(?:{HARMLESS_WORDS})\W{{0,3}}$")),
        "mixed": vote(value.rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]"), value.rlike("^[A-Za-z]+[_-]?[0-9]{1,4}$")),
    }


def label_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that each pattern of votes marks a secret, by expectation-maximisation.

    Labelers err independently given the truth. Their rates of each vote start from a majority
    and are estimated anew from the patterns' probabilities until they settle.
    """
    belief = {v: min(0.9, max(0.1, 0.5 + 0.3 * sum(v))) for v in counts}
    for _ in range(rounds):
        weight = {side: sum(n * (belief[v] if side else 1 - belief[v]) for v, n in counts.items()) for side in (0, 1)}
        total = sum(weight.values())
        odds = dict.fromkeys(counts, math.log((weight[1] + 1) / (weight[0] + 1)) if total else 0.0)
        for k, vote in product(range(len(next(iter(counts), ()))), (-1, 0, 1)):
            share = [(sum(n * (belief[v] if side else 1 - belief[v]) for v, n in counts.items() if v[k] == vote) + 0.5)
                     / (weight[side] + 1.5) for side in (0, 1)]
            for v in counts:
                if v[k] == vote:
                    odds[v] += math.log(share[1] / share[0])
        new = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for v, x in odds.items()}
        if max((abs(new[v] - belief[v]) for v in counts), default=0) < 1e-6:
            break
        belief = new
    return belief


def _secrets(candidates: DataFrame) -> DataFrame:
    """The candidates that the span classifier takes for secrets.

    The labelers' votes are counted by pattern (at most 3 ** 5) and weighed by their estimated
    reliability. The classifier then learns from all candidates, each with the probability its
    votes give it, which length, mix of characters and preceding word go with secrets, so it
    also decides where the labelers had no opinion.
    """
    votes = _votes(F.col("value"), F.col("before"))
    voted = candidates.withColumns({f"_{k}": v for k, v in votes.items()})
    names = [f"_{k}" for k in votes]
    counts = {tuple(r[k] for k in names): r["count"] for r in voted.groupBy(*names).count().collect()}
    belief = [(*v, p) for v, p in label_reliability(counts).items()]
    table = candidates.sparkSession.createDataFrame(belief, ", ".join(f"{k} int" for k in names) + ", _belief double")
    shape = F.concat(*[F.when(F.col("value").rlike(c), c).otherwise("") for c in ("[a-f]", "[g-z]", "[A-Z]", "[_/+-]")])
    traits = F.array(
        F.concat(F.lit("length "), F.least(F.length("value"), F.lit(48)).cast("string")), F.concat(F.lit("shape "), shape),
        F.concat(F.lit("before "), F.pmod(F.xxhash64(F.regexp_extract("before", r"([a-z]+)\W*$", 1)), F.lit(512)).cast("string")))
    known = stage(voted.join(table, names).withColumn("_traits", traits).drop(*names), "secret-candidates")
    sums = known.agg(F.sum("_belief"), F.sum(1 - F.col("_belief"))).first()
    yes, no = (sums[0] or 0.0) + 1, (sums[1] or 0.0) + 1
    weights = stage(known.select("_belief", F.explode("_traits").alias("trait")).groupBy("trait").agg(
        F.log((F.sum("_belief") + 0.5) / yes / ((F.sum(1 - F.col("_belief")) + 0.5) / no)).alias("weight")), "trait-weights")
    scored = known.select("*", F.explode("_traits").alias("trait")).join(weights, "trait").groupBy(*candidates.columns).agg(
        F.sum("weight").alias("_traits_say"), F.first("_belief").alias("_belief"))
    logit = F.log(F.greatest("_belief", F.lit(1e-9)) / F.greatest(1 - F.col("_belief"), F.lit(1e-9)))
    return scored.where(logit + F.col("_traits_say") > 0).select(*candidates.columns)


def private_spans(docs: DataFrame) -> DataFrame:
    """Find personal data and secrets in every text.

    Emails, IP addresses, card numbers (12 to 19 digits, Luhn) and phone numbers (9 to 15 digits)
    follow fixed patterns; a match that fails its check is dropped. Secrets, such as access keys
    and passwords, have no fixed form: several labelers vote on candidates, and a classifier
    trained on the weighed votes decides.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of (start, kind, end,
    value) by start, then kind as in KINDS, where kind is the position there. Positions count code
    points; the end is exclusive. A null text has no spans. Rows repeated under one doc_id with
    one text get the same spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    searched = {**PATTERNS, "secret": CANDIDATE}
    hits = F.flatten(F.array(*[_found(F.col("text"), kind, pattern) for kind, pattern in searched.items()]))
    rows = stage(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("digest"), F.filter(hits, lambda x: x["value"].isNotNull()).alias("hits")), "matches")
    key = ["doc_id", "digest"]
    each = rows.select(*key, F.explode("hits").alias("hit")).select(*key, "hit.*").dropDuplicates([*key, "kind", "i"])
    until = Window.partitionBy(*key, "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(until)
    placed = stage(each.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
                   .where(_valid(F.col("kind"), F.col("value"))).select(*key, "kind", "start", "end", "value", "before"), "spans")
    spans = placed.where("kind <> 'secret'").unionByName(_secrets(placed.where("kind = 'secret'")))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    by_text = stage(spans.groupBy(*key).agg(F.sort_array(F.collect_list(
        F.struct("start", number.alias("kind"), "end", "value"))).alias("spans")), "spans-by-text")
    same = rows["doc_id"].eqNullSafe(by_text["doc_id"]) & (rows["digest"] == by_text["digest"])
    return rows.join(by_text, same, "left").select(
        rows["doc_id"], F.coalesce(by_text["spans"], F.array().cast(by_text.schema["spans"].dataType)).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"].cast("int")), x["start"].cast("string"), x["end"].cast("string"))), ",")
