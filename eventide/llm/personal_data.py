"""Personal data in texts: mail addresses, IP addresses, card and phone numbers, secrets.

Strict patterns find the clear cases. Looser ones propose further spans, and several
labelers vote on every span: its form, lists of what such numbers and names begin or end
with, and the words before it. Nobody labels spans by hand. How far each labeler can be
trusted is estimated from their agreement by expectation-maximisation, which also gives
every combination of votes a probability. A classifier is fitted to these and decides on
the proposed spans.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import store

KINDS = ("email", "ip", "card", "phone")
# Tokens and keys have no strict pattern; they are only proposed.
ALL_KINDS = (*KINDS, "secret")


class Pattern(NamedTuple):
    kind: str
    strict: bool
    regex: str
    needs: str  # a cheaper pattern that every match contains


# \G is the end of the match before. Together with the look-behind it keeps a search
# from starting again within a run of characters that has failed from its beginning.
PATTERNS = (
    Pattern("email", True, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Pattern("ip", True, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    Pattern("card", True, r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
    Pattern("phone", True, r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    Pattern("email", False, r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[(\[]at[)\] ] ?[a-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[a-z0-9-]++)++",
            r"(?i)[(\[]at[)\]]"),
    Pattern("phone", False, r"(?<![\w+().-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}|[0-9]{3})[\x20./-][0-9]{3,4}[\x20.-][0-9]{3,5}(?!\w)",
            r"[0-9][\x20.-][0-9]"),
    Pattern("secret", False, r"(?<![\w/+-])(?=[A-Za-z_/+-]*[0-9])(?=[0-9_/+-]*[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
            r"[0-9][A-Za-z]|[A-Za-z][0-9_/+-]"),
)

# Endings of common mail domains, first digits of card issuers, forms of common tokens, calling codes.
MAIL_ENDINGS = "com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|us|eu|ch|at|be|ca|au|br|mx|jp|cn|in"
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|35|36|6011|65"
SECRETS = "(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$|AKIA|gh[opsu]_|sk-|xox[abp]-"
CALLING_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
# Words before a span that speak for personal data of its kind, in four languages,
# and words that speak for numbers of other meaning.
CONTEXT = {
    "email": "mail|contact|write|correo|courriel|schreib|kontakt",
    "ip": r"\bip\b|host|server|address|client|adres|dirección",
    "card": "card|visa|master|karte|carte|tarjeta|credit|kredit",
    "secret": "token|secret|key|passw|auth|bearer|schlüssel|clave|jeton",
    "phone": "phone|tel|call|fax|mobil|cell|handy|móvil|portable|whatsapp",
}
OTHER_NUMBERS = r"commit|checksum|version|release|isbn|order|build|serial|section|\bid\b|§|\$|€"

VOTES = ("form", "listed", "context")
CONTEXT_CHARS = 24


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    digits = F.reverse(F.split(number, "(?<=.)(?=.)"))
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _well_formed(kind: Column, found: Column) -> Column:
    """Whether a match of a strict pattern keeps the rules of its kind."""
    digits = _digits(found)
    return (F.when(kind == "email", True)
            .when(kind == "ip", found.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))
            .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "secret", F.length(digits) * 8 > F.length(found))
            .otherwise(F.length(digits).between(8, 15)))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def propose(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All matches of the patterns with the labelers' votes; texts without any have one row.

    Columns: ``doc_id``, ``text_hash``, ``row`` (one number for each row of ``docs``),
    ``kind``, ``start`` and ``stop`` in code points, ``base`` (well formed match of a strict
    pattern), ``proposed`` (match of a looser one) and a column for each vote: 1, -1 or 0 for none.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    cut = texts.select("doc_id", "text_hash", "row", *[
        c for i, p in enumerate(PATTERNS) for c in (
            F.when(text.rlike(p.needs), F.split(text, p.regex, -1)).alias(f"gaps{i}"),
            F.when(text.rlike(p.needs), F.regexp_extract_all(text, F.lit(p.regex), F.lit(0))).alias(f"found{i}"))])

    def matches(i: int) -> Column:
        every = F.zip_with(f"gaps{i}", f"found{i}", lambda gap, found: F.struct(
            F.lit(i).alias("pattern"), F.length(gap).alias("gap"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"), found.alias("found")))
        return F.coalesce(F.filter(every, lambda s: s["found"].isNotNull()), F.array())

    spans = F.concat(*map(matches, range(len(PATTERNS))))
    rows = (cut.select("doc_id", "text_hash", "row", F.posexplode_outer(spans).alias("place", "span"))
            .select("doc_id", "text_hash", "row", "place", "span.*"))
    so_far = Window.partitionBy("row", "pattern").orderBy("place")
    found, size = F.col("found"), F.length("found")
    kind = F.get(F.array(*[F.lit(p.kind) for p in PATTERNS]), F.col("pattern"))
    strict = F.get(F.array(*[F.lit(p.strict) for p in PATTERNS]), F.col("pattern"))
    stop = F.sum(F.col("gap") + size).over(so_far)
    before, digits = F.lower("before"), _digits(found)
    named = F.coalesce(*[F.when(kind == k, before.rlike(words)) for k, words in CONTEXT.items()])
    listed = (F.when(kind == "email", found.rlike(rf"(?i)\b({MAIL_ENDINGS})$"))
              .when(kind == "ip", ~found.rlike(r"^(0|127|22[4-9]|2[3-5][0-9])\."))
              .when(kind == "card", digits.rlike(f"^({ISSUERS})"))
              .when(kind == "secret", found.rlike(f"^({SECRETS})"))
              .otherwise(digits.rlike(f"^(0|{CALLING_CODES})")))
    form = _well_formed(kind, found)
    return (rows.repartition("row")
            .withColumn("stop", stop.cast("long")).withColumn("start", F.col("stop") - size)
            .select("doc_id", "text_hash", "row", kind.alias("kind"), "start", "stop",
                    (strict & form).alias("base"), (~strict).alias("proposed"), _vote(form, ~form).alias("form"),
                    _vote(listed, ~listed).alias("listed"),
                    _vote(named, before.rlike(OTHER_NUMBERS)).alias("context")))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """The probability that spans with each combination of votes are personal data.

    ``patterns`` gives how often each combination occurs. Each labeler has a rate of every
    vote among personal data and another among the rest; these rates, and the share of
    personal data, are what the combinations make most likely, starting from the majority.
    """
    chance = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        share = (sum(p * n for p, (_, n) in zip(chance, patterns)) + 1) / (total + 2)
        rates = []
        for side in (chance, [1 - p for p in chance]):
            weight = sum(p * n for p, (_, n) in zip(side, patterns))
            rates.append([{v: (sum(p * n for p, (votes, n) in zip(side, patterns) if votes[i] == v) + 1)
                           / (weight + 3) for v in (-1, 0, 1)} for i in range(len(patterns[0][0]))])
        chance = []
        for votes, _ in patterns:
            yes = share * math.prod(r[v] for r, v in zip(rates[0], votes))
            no = (1 - share) * math.prod(r[v] for r, v in zip(rates[1], votes))
            chance.append(yes / (yes + no))
    return chance


def fit_classifier(rows: list[tuple[list[float], float, int]], rounds: int = 500, step: float = 1.0) -> list[float]:
    """Weights of a logistic regression on (features, probability, count) rows."""
    weights, total = [0.0] * len(rows[0][0]), sum(n for *_, n in rows)
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for features, target, n in rows:
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, features)))) - target
            for i, x in enumerate(features):
                slope[i] += error * x * n / total
        weights = [w - step * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data; rows of ``docs`` without any have one row with a null kind.

    Columns as in :func:`propose`, without votes. All ``base`` spans are kept. Proposed ones
    count if the classifier takes them for personal data and they overlap no base span; those
    that do would only repeat it, so they have no say in the estimate either. A malformed match
    of a strict pattern shows what other numbers look like and is never kept.
    A null text is an empty one; repeated rows have their spans each.
    """
    before = Window.partitionBy("row").orderBy("start", "stop")
    last_stop = F.max(F.when(F.col("base"), F.col("stop"))).over(before.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(before.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(last_stop, F.lit(0)) <= F.col("start")) & (
        F.coalesce(next_start, F.col("stop")) >= F.col("stop"))
    spans = store(propose(docs, id_col, text_col).withColumn("free", free), "personal-data")
    kinds = [F.when(F.col("kind") == k, 1.0).otherwise(0.0) for k in ALL_KINDS]
    # at most 27 combinations of votes for each kind
    counts = (spans.where("kind is not null and (free or not proposed)")
              .groupBy("kind", *VOTES).count().orderBy("kind", *VOTES).collect())
    decision = F.lit(False)
    if counts:
        chance, rows = {}, []
        for kind in {r["kind"] for r in counts}:
            own = [(tuple(r[v] for v in VOTES), r["count"]) for r in counts if r["kind"] == kind]
            chance[kind] = dict(zip([votes for votes, _ in own], reliabilities(own)))
        for r in counts:
            votes = tuple(r[v] for v in VOTES)
            rows.append(([1.0 * (r["kind"] == k) for k in ALL_KINDS] + [float(v) for v in votes],
                         chance[r["kind"]][votes], r["count"]))
        weights = fit_classifier(rows)
        decision = sum((w * f for w, f in zip(weights, kinds + [F.col(v) for v in VOTES])), F.lit(0.0)) > 0
    kept = F.coalesce(F.col("base") | (decision & F.col("proposed") & F.col("free")), F.lit(False))
    blank = {c: F.when(F.col("kept"), F.col(c)) for c in ("kind", "start", "stop", "base")}
    return (spans.withColumn("kept", kept).withColumns(blank)
            .select("doc_id", "text_hash", "row", "kind", "start", "stop", "base"))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same documents with ``[EMAIL]``, ``[SECRET]`` or the like for each span.

    Of spans that overlap, the first names the kind and all of them are masked.
    """
    key = ["doc_id", "text_hash"]
    spans = (find_personal_data(docs, id_col, text_col).where("kind is not null")
             .select(*key, "start", "stop", "kind").distinct())
    ordered = Window.partitionBy(*key).orderBy("start", F.desc("stop"), "kind")
    done = F.max("stop").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    by_text = (spans.withColumn("from", F.greatest("start", F.coalesce(done, F.lit(0))))
               .withColumn("opens", F.coalesce(F.col("start") >= done, F.lit(True)))
               .withColumn("after", F.coalesce(done, F.lit(0))).where(F.col("stop") > F.col("from"))
               .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("from", "stop", "after", "opens", "kind")))
                                  .alias("spans")))
    text, found = F.col(f"documents.`{text_col}`"), F.col("found.spans")

    def piece(start: Column, stop: Column) -> Column:
        return F.substring(text, start.cast("int") + 1, (stop - start).cast("int"))

    masked = F.concat(
        F.array_join(F.transform(found, lambda s: F.concat(
            piece(s["after"], s["from"]),
            F.when(s["opens"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))), ""),
        piece(F.element_at(found, -1)["stop"], F.length(text)))
    same = (F.col(f"documents.`{id_col}`").eqNullSafe(F.col("found.doc_id"))
            & (F.xxhash64(text) == F.col("found.text_hash")))
    return docs.alias("documents").join(by_text.alias("found"), same, "left").select(*[
        F.when(found.isNotNull(), masked).otherwise(text).alias(c) if c == text_col
        else F.col(f"documents.`{c}`") for c in docs.columns])
