"""Finds license notices in texts, word for word or slightly changed.

Every run of a few words of a text is joined to the same runs of known notices.
Matches of one copy share the offset between text and notice, so they are counted
by that offset, the diagonal. Inserted or missing words shift the rest of a copy to a
neighbouring diagonal; these are merged, and a span counts if enough of the notice is
in it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 2
# Long notices have many common pairs of words more than once, so longer runs are compared.
LONG_NOTICE, LONG_GRAM = 40, 5
SHIFT = 2  # words that may be missing or inserted between two diagonals of a copy; more in long notices
COVERAGE = 0.8  # least share of a notice's word runs
SEPARATORS = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


class Notice(NamedTuple):
    label: str
    words: str  # lower case, single blanks

    @property
    def gram(self) -> int:
        """Words of a run that is compared."""
        return LONG_GRAM if self.words.count(" ") >= LONG_NOTICE else GRAM


PHRASES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

# Opening sentences and names of common public licenses.
NOTICES = (
    Notice("agpl", "gnu affero general public license"),
    Notice("apache", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are "
                  "permitted provided that the following conditions are met"),
    Notice("cc-by", "creative commons attribution"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms "
                  "of the gnu general public license as published by the free software foundation"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or "
                  "without fee is hereby granted"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files"),
    Notice("mpl", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _words(text: str) -> Column:
    """Words of a text; an empty one stands where a text begins or ends with separators.

    A-Z become lower case. So do other letters, which changes neither the words'
    borders nor any word of the notices, but for the Kelvin sign, kept from becoming k.
    """
    return F.split(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å"))),
                   SEPARATORS)


def _opens_empty(words: Column) -> Column:
    return (words[0] == "").cast("int")


def word_count(text: str) -> Column:
    """Number of words of a text; 0 for a null one."""
    words = _words(text)
    ends_empty = (F.size(words) > 1) & (F.element_at(words, -1) == "")
    return (F.size(words) - _opens_empty(words) - ends_empty.cast("int")).cast("long")


def _matches(docs: DataFrame, notices: list[tuple[int, Notice]], size: int, id_col: str, text_col: str) -> DataFrame:
    """Where runs of ``size`` words of the texts stand in the notices: ``at`` and ``place``."""
    grams = []
    for number, notice in notices:
        words = notice.words.split()
        total = len(words) - size + 1
        grams += [(number, notice.label, place, total, *words[place:place + size]) for place in range(total)]
    names = [f"w{i}" for i in range(size)]
    known = docs.sparkSession.createDataFrame(grams, "notice int, label string, place int, total int, "
                                              + ", ".join(f"{n} string" for n in names))
    known = known.withColumn("gram", F.xxhash64(*names))
    here = [F.get("words", F.col("at") + i) for i in range(size)]
    rolling = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                           _words(text_col).alias("words"))
               .select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word"))
               .select("doc_id", "text_hash", (F.col("at") - _opens_empty(F.col("words"))).alias("at"),
                       *[w.alias(f"t{i}") for i, w in enumerate(here)], F.xxhash64(*here).alias("gram")))
    matches = rolling.join(F.broadcast(known), "gram")  # a row per word of the notices
    for i, name in enumerate(names):
        matches = matches.where(F.col(f"t{i}") == F.col(name))
    return matches.select("doc_id", "text_hash", "notice", "label", "total", "at", "place")


def license_spans(docs: DataFrame, notices: tuple[Notice, ...], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Copies of the notices, one row each.

    Columns: ``doc_id``, ``text_hash`` (XXH64 of the text, so that rows that share an id
    stay apart), ``notice`` (its place in ``notices``), ``label``, ``start`` (words before
    it), ``coverage`` (share of the notice's word runs) and ``exact`` (the notice stands
    there word for word). Repeated rows give their spans once.
    """
    matches = None
    for size in sorted({notice.gram for notice in notices}):
        own = _matches(docs, [(i, n) for i, n in enumerate(notices) if n.gram == size], size, id_col, text_col)
        matches = own if matches is None else matches.union(own)
    copy = ["doc_id", "text_hash", "notice", "label", "total"]
    votes = (matches.groupBy(*copy, (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("found")))  # at most the notice's words
    along = Window.partitionBy("doc_id", "text_hash", "notice").orderBy("diagonal")
    whole = F.size("found") == F.col("total")
    # A complete diagonal is a copy of its own and joins no other.
    step = (whole | F.lag(whole, 1, True).over(along)
            | (F.col("diagonal") - F.lag("diagonal").over(along) > F.lit(SHIFT) + F.floor(F.col("total") / 32)))
    merged = (votes.withColumn("exact", whole).withColumn("opens", step.cast("int"))
              .withColumn("copy", F.sum("opens").over(along))
              .groupBy(*copy, "copy").agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
                                          F.bool_or("exact").alias("exact")))
    return (merged.withColumn("coverage", F.col("found") / F.col("total"))
            .where(F.col("coverage") >= COVERAGE)
            .select("doc_id", "text_hash", "notice", "label", F.greatest("start", F.lit(0)).alias("start"),
                    "coverage", "exact"))


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License findings of every document.

    ``phrases`` count only word for word; ``notices`` may be slightly changed. Columns:
    ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of these, else null), ``base_labels`` and
    ``labels`` (distinct, sorted, joined by commas) and ``score``, the best coverage or 0.
    A null text is an empty one. Rows with equal id and text get equal findings.
    """
    spans = license_spans(docs, phrases + notices, id_col, text_col)
    base = F.col("exact") & (F.col("notice") < len(phrases))
    counts = (spans.where(base | (F.col("notice") >= len(phrases))).groupBy("doc_id", "text_hash").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
        .withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"}))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        word_count(text_col).alias("n_words"))
    same_text = (F.col("doc_id").eqNullSafe(F.col("found_id"))) & (F.col("text_hash") == F.col("found_hash"))
    return texts.join(counts, same_text, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
