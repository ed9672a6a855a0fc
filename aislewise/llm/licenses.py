"""License texts and notices in documents, by an exact set-similarity join.

Documents are cut into overlapping blocks of words, long enough that any run as long as the
longest template lies whole in one block. A block matches a template if it holds at least the
template's share of the template's distinct words. The words of all templates are ordered by
the number of documents that hold them, rarest first. A matching block must then hold one of
the template's first few words (prefix filter), as many template words as are required
(length filter), and enough of them from the first common word on (positional filter). Blocks
that pass are counted exactly, so nothing over the threshold is missed. Phrases are templates
of which every word is required, and whose words must also stand next to each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of digits, ASCII letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Template:
    """``marks`` are words, in lower case, without which no block matches: those that set a license
    apart from others with nearly the same notice."""

    label: str
    text: str
    phrase: bool = False
    marks: tuple[str, ...] = ()


PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)

#: Opening words of the notices that common licenses ask to be placed in files.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", marks=("apache",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                    " provided that the following conditions are met", marks=("redistribution", "binary")),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the"
                           " GNU General Public License as published by the Free Software Foundation",
             marks=("general",)),  # the lesser and the Affero license have notices of their own
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                    " associated documentation files", marks=("permission", "documentation")),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             marks=("mozilla",)),
)


def words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lower, F.lit(WORD), 0)


def _template_rows(spark: SparkSession, templates: tuple[Template, ...], threshold: float) -> list[tuple]:
    rows = spark.createDataFrame([(t.label, t.text, t.phrase, list(t.marks)) for t in templates],
                                 "label string, text string, phrase boolean, marks array<string>")
    return [(r.label, r.phrase, r.words, r.marks, math.ceil((1.0 if r.phrase else threshold) * len(set(r.words)) - 1e-9))
            for r in rows.select("label", "phrase", "marks", words(F.col("text")).alias("words")).collect() if r.words]


def _by_frequency(docs: DataFrame, text_col: str, vocabulary: list[str]) -> list[str]:
    """``vocabulary``, the words in fewest documents first (ties by word)."""
    held = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), words(F.col(text_col))))
                       .alias("word"))
    counts = dict(held.groupBy("word").count().collect())  # no more rows than the templates have words
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text", stride: int = 128) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``matches`` (a struct of ``label``,
    ``phrase``, ``containment`` and ``places``, the word positions at which a phrase starts, per
    matching block and template) and ``score``, the highest containment, 0 without a match.

    NULL, empty and wordless texts have no words and no matches. Repeated rows and rows
    without an id each return a row. ``templates`` is a list in memory, so its words and its
    broadcast stay small whatever the size of ``docs``.
    """
    spark = docs.sparkSession
    rows = _template_rows(spark, templates, threshold)
    order = _by_frequency(docs, text_col, sorted({w for _, _, ws, *_ in rows for w in ws}))
    place, longest = {w: i for i, w in enumerate(order)}, max(len(ws) for _, _, ws, *_ in rows)
    index = []
    for label, phrase, ws, marks, need in rows:
        ranked = sorted(set(ws), key=place.get)
        prefix = ranked[:len(ranked) - need + 1]
        index += [(w, label, phrase, ws, ranked, marks, need, i) for i, w in enumerate(prefix)]
    prefixes = F.broadcast(spark.createDataFrame(
        index, "word string, label string, phrase boolean, words array<string>, ranked array<string>,"
               " marks array<string>, need int, at int"))
    known = F.array(*map(F.lit, order))
    rare = F.array(*map(F.lit, sorted({r[0] for r in index}, key=place.get)))

    # Blocks start at every multiple of the stride; a row is one map task's, whose hash map sums it
    blocks = (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                          words(F.col(text_col)).alias("all"))
              .select("id", "row", F.size("all").alias("n_words"), F.posexplode_outer(F.expr(
                  f"transform(sequence(0, greatest(size(all) - 1, 0), {stride}),"
                  f" i -> slice(all, i + 1, {stride + longest - 1}))")).alias("number", "block")))
    held = blocks.withColumn("held", F.array_intersect(known, "block"))  # in the order of frequency
    keyed = held.select("*", F.explode_outer(F.array_intersect(rare, "held")).alias("word"))
    first = F.element_at(F.array_intersect("held", "ranked"), 1) == F.col("word")
    left = F.size("held") - F.array_position("held", F.col("word")) + 1
    found = keyed.join(prefixes, "word", "left").withColumn(
        "passed", first & (F.size("held") >= F.col("need"))
        & (F.least(F.size("ranked") - F.col("at"), left) >= F.col("need")))
    common = F.when(F.col("passed") & (F.size(F.array_except("marks", "block")) == 0), F.size(F.array_intersect("held", "ranked")))
    places = F.expr(
        f"transform(filter(sequence(0, {stride - 1}), i -> slice(block, i + 1, size(words)) = words),"
        f" i -> CAST(number AS long) * {stride} + i)")
    found = found.withColumn("common", common).withColumn(
        "places", F.when((F.col("common") >= F.col("need")) & F.col("phrase"), places))
    match = F.when((F.col("common") >= F.col("need")) & (~F.col("phrase") | (F.size("places") > 0)), F.struct(
        "label", "phrase", (F.col("common") / F.size("ranked")).alias("containment"), "places"))
    return (found.select("id", "row", "n_words", match.alias("match"))
            .groupBy("row").agg(F.first("id").alias("id"), F.max("n_words").cast("long").alias("n_words"),
                                F.collect_list("match").alias("matches"))
            .select(F.col("id").alias(id_col), "n_words", "matches",
                    F.coalesce(F.array_max(F.col("matches.containment")), F.lit(0.0)).alias("score")))
