"""License notices in documents, found by voting on diagonals.

The rolling word k-grams of all documents are joined to the places where they
stand in the templates.  Hits of one template at the same offset lie on one
diagonal; a full diagonal is an exact copy.  Neighbouring diagonals are merged, so
that a notice with words added or left out is still counted as one span.  A span is
verified by how much of the template it covers and by the words that tell licenses
apart: it must name the template's version, and exactly its variant (Lesser,
ShareAlike, NonCommercial and the like).

Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import LOWER, ROW, UPPER, ascii_lower, whole_text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
# Offsets at most this far apart belong to the same copy of a template.
MAX_SHIFT = 4
MIN_COVERED = 0.6
MAX_TEMPLATE_CHARS = 8_000_000

# Short phrases that name a license by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
        "License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any "
        "later version")
_GNU_NAMES = (("gpl", "", ("2", "3")), ("lgpl", "Lesser ", ("2.1", "3")), ("agpl", "Affero ", ("3",)))
_CREATIVE_COMMONS = (
    ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
# Longer notices, found also with small changes.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                 "compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl-1", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
              "License v1.0"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
              "License v2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
            "this work"),
    *((f"{label}-{version}", _GNU.format(thing, name, version))
      for label, name, versions in _GNU_NAMES for version in versions for thing in ("program", "library")),
    *((f"{label}-{version}", f"This work is licensed under the GNU {name}General Public License, version {version}")
      for label, name, versions in _GNU_NAMES for version in versions),
    *((label, f"This work is licensed under the GNU {name}General Public License") for label, name, _ in _GNU_NAMES),
    *((f"cc-{label}", f"This work is licensed under a Creative Commons {name} License")
      for label, name in _CREATIVE_COMMONS),
    *((f"cc-{label}", f"This work is licensed under a Creative Commons {name} 4.0 International License")
      for label, name in _CREATIVE_COMMONS),
)
# Up to three words that tell licenses apart, and what they say.
TERMS = {
    "lesser": "lesser", "gnu library": "lesser", "affero": "affero",
    "sharealike": "sa", "share alike": "sa", "noncommercial": "nc", "non commercial": "nc",
    "noderivatives": "nd", "noderivs": "nd", "no derivatives": "nd", "no derivs": "nd", "no derivative": "nd",
    "version 2 1": "version 2.1", "v2 1": "version 2.1", "v 2 1": "version 2.1",
    **{f"{written}{n}": f"version {n}" for written in ("version ", "v", "v ") for n in (1, 2, 3)},
}
PHRASE, NOTICE, TERM = range(3)


def _terms(body: str) -> list[str]:
    """What the terms in a template say."""
    words = f" {' '.join(re.findall(WORD, body.translate(str.maketrans(UPPER, LOWER))))} "
    return sorted({says for term, says in TERMS.items() if f" {term} " in words})


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def _run(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _grams(words: Column) -> Column:
    """Places and hashes of all runs of three words, in order."""
    def hashes(w: Column) -> Column:
        rolling = F.transform(F.sequence(F.lit(0), F.size(w) - GRAM),
                              lambda i: F.struct(i.alias("at"), _run(w, i, GRAM).alias("gram")))
        return F.when(F.size(w) >= GRAM, rolling).otherwise(F.expr("cast(array() as array<struct<at:int,gram:bigint>>)"))

    return F.transform(F.array(words), hashes)[0]


def _short_runs(words: Column) -> Column:
    """Places and hashes of one and two words wherever a term may start."""
    first = sorted({term.split(" ")[0] for term in TERMS})

    def runs(w: Column) -> Column:
        starts = F.filter(F.transform(w, lambda x, i: F.when(x.isin(first), i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(starts, lambda i: F.array(*[
            F.struct(i.alias("at"), _run(w, i, n).alias("gram")) for n in range(1, GRAM)])))

    return F.transform(F.array(words), runs)[0]


def _names_license(notice: Column, terms: Column) -> Column:
    """Whether the terms in and around a copy of a notice are those of its template."""
    needed = F.transform(F.filter(terms, lambda t: t["at"].between(
        notice["start"] - MAX_SHIFT, notice["end"] + MAX_SHIFT)), lambda t: t["says"])
    # Variants count only beside matching words, so that the next notice's variant is not taken for this one's.
    beside = F.transform(F.filter(terms, lambda t: t["at"].between(notice["first"] - 1, notice["last"] + 1)),
                         lambda t: t["says"])
    other = F.filter(F.array_except(beside, notice["terms"]), lambda says: ~says.startswith("version"))
    return (F.size(F.array_except(notice["terms"], needed)) == 0) & (F.size(other) == 0)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document row with the licenses it names.

    Returns doc_id, n_words, n_base (exact places of phrases), first_word and
    last_word (their smallest and largest start; NULL without any), base_labels,
    labels (notices too) and score (largest covered share of any template).  Labels
    are distinct, sorted and comma-joined.  NULL texts are empty.  Phrases need at
    least three words.
    """
    templates = [(label, body, PHRASE, []) for label, body in phrases]
    templates += [(label, body, NOTICE, _terms(body)) for label, body in notices]
    if sum(len(t[1]) for t in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("templates are too long to send to every task; scan them in parts")
    spark = docs.sparkSession
    columns = "template int, label string, body string, role int, terms array<string>"
    bodies = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], columns)
    grams = _grams(_words(F.col("body")))
    places = bodies.select("template", "label", "role", "terms", F.size(grams).alias("n_grams"), F.inline(grams))
    says = spark.createDataFrame([(-1 - i, says, term, TERM, []) for i, (term, says) in enumerate(TERMS.items())], columns)
    places = places.unionByName(says.select(
        "template", "label", "role", "terms", F.lit(1).alias("n_grams"), F.lit(0).alias("at"),
        _run(F.split("body", " "), F.lit(0), GRAM).alias("gram"))).withColumnRenamed("at", "place")

    # One read of the documents numbers their rows; an entry without a gram keeps those that hold no license.
    words = docs.select(F.monotonically_increasing_id().alias(ROW), F.col(doc_id).alias("doc_id"),
                        _words(whole_text(text)).alias("words"))
    document = [ROW, "doc_id", "n_words"]
    nothing = F.array(F.struct(F.lit(-1).alias("at"), F.lit(None).cast("long").alias("gram")))
    grams = words.select(ROW, "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.inline(F.concat(nothing, _grams(F.col("words")), _short_runs(F.col("words")))))
    hits = grams.join(F.broadcast(places), "gram", "left").where(F.col("template").isNotNull() | (F.col("at") == -1))
    template = ["template", "label", "role", "terms", "n_grams"]
    diagonals = hits.groupBy(*document, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("place").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high"))
    order = Window.partitionBy(ROW, "template").orderBy("diagonal")
    apart = (F.col("role") != NOTICE) | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT)
    copies = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("copy", F.sum("new").over(order))
        .groupBy(*document, *template, "copy")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("start"),
             (F.max("diagonal") + F.col("n_grams") + GRAM - 2).alias("end"),
             F.min(F.col("diagonal") + F.col("low")).alias("first"),
             (F.max(F.col("diagonal") + F.col("high")) + GRAM - 1).alias("last"),
             (F.max("high") - F.min("low") + 1).alias("reach"))
        .withColumn("share", F.least("votes", "reach") / F.col("n_grams"))
        .withColumn("covered", F.when(F.col("share") > 1, 1.0).otherwise(F.col("share")))
    )
    base = (F.col("role") == PHRASE) & (F.col("votes") == F.col("n_grams"))
    likely = (F.col("role") == NOTICE) & (F.col("covered") >= MIN_COVERED)
    found = copies.groupBy(*document).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(base, F.col("label")))).alias("__base"),
        F.collect_list(F.when(likely, F.struct("label", "covered", "start", "end", "first", "last", "terms"))).alias("__likely"),
        F.collect_list(F.when(F.col("role") == TERM, F.struct(
            F.col("start").alias("at"), F.col("label").alias("says")))).alias("__terms"))
    found = found.withColumn("__notices", F.filter("__likely", lambda n: _names_license(n, F.col("__terms"))))
    named = F.array_union("__base", F.transform("__notices", lambda n: n["label"]))
    # A license without a version is dropped where the document also names its version.
    unversioned = F.transform(F.filter(named, lambda x: x.rlike("-[0-9.]+$")), lambda x: F.regexp_replace(x, "-[0-9.]+$", ""))
    best = F.array_max(F.transform("__notices", lambda n: n["covered"]))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("__base", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_except(named, unversioned)), ",").alias("labels"),
        F.when(F.size("__base") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))
