"""Finding license notices in documents.

Notices and texts are compared by their shingles of five words. Overlapping
windows of a text are matched with the notices by MinHash bands: each band
holds the smallest shingle hash under one seed. Every notice is sought in
windows of its own size, among the shingles of notices of that size only. So
even a window full of other notices shares a seventh of its shingles with one
that it holds, and meets it in one of 64 bands with a probability of 99.99 %.
What meets is then verified by exact containment.

Lines with an SPDX identifier are read as they stand.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import load_table

SHINGLE_WORDS = 5
BANDS = 64
MIN_CONTAINMENT = 0.8

# Short notices and file headers of common licenses; their full texts are in the folder ``licenses``.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *((f"{short}-{version}", f"""{kind} is free software: you can redistribute it and/or modify it under the terms of the
        GNU {name} as published by the Free Software Foundation, either version {number} of the License, or (at your
        option) any later version.""")
      for short, kind, name, version, number in (
          ("GPL", "This program", "General Public License", "2.0", "2"),
          ("GPL", "This program", "General Public License", "3.0", "3"),
          ("LGPL", "This library", "Lesser General Public License", "2.1", "2.1"),
          ("LGPL", "This library", "Lesser General Public License", "3.0", "3"),
          ("AGPL", "This program", "Affero General Public License", "3.0", "3"))),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License version 2 as published by the Free Software Foundation."""),
)

_SPDX_TAG = "(?i)spdx-license-identifier:"
_SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
_SPDX_TERMS = rf"^\s*({_SPDX_NAME}(?:\s+(?:AND|OR|WITH)\s+{_SPDX_NAME})*)"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Place and hash of every shingle of a text."""
    def of_words(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            i.alias("place"), F.xxhash64(*(F.get(words, i + n) for n in range(SHINGLE_WORDS))).alias("shingle")))

    # as a lambda's variable the words are split once, not again for each shingle
    return F.get(F.transform(F.array(_words(text)), of_words), F.lit(0))


def _bands() -> list[Column]:
    return [F.min(F.xxhash64("shingle", F.lit(seed))).alias(f"band{seed}") for seed in range(BANDS)]


def _unfolded(df: DataFrame, *columns: str) -> DataFrame:
    bands = F.array(*(F.struct(F.lit(i).alias("band"), F.col(f"band{i}").alias("least")) for i in range(BANDS)))
    return df.select(*columns, F.explode(bands).alias("b")).select(*columns, "b.band", "b.least")


def _by_document(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text), with a ``doc_id`` of the id and, for rows without one, of the text: equal ones are one document."""
    own = F.when(F.col(id_col).isNull(), F.xxhash64(text_col))
    return docs.select(F.struct(F.col(id_col).alias("id"), own.alias("text")).alias("doc_id"), F.col(text_col).alias("text"))


def find_notices(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment, first_word) for each license whose notice a document holds.

    ``notices(license, text)`` may be of any length from ``SHINGLE_WORDS``
    words on; shorter ones are never found. All together they must fit in
    memory. A notice is found where a window holds ``min_containment`` of its
    shingles. ``containment`` is the largest share, ``first_word`` the first
    shared word's place. Many notices are much alike, such as those of a
    license's versions: one counts only if the document has a shingle of it
    that no better matching notice has. Null texts hold nothing; repeated
    rows and rows that share an id count as one document. Rows without an id
    are told apart by their texts.
    """
    docs = _by_document(docs, id_col, text_col)
    templates = (notices.where("text is not null").distinct()
                 .select("license", F.xxhash64("license", "text").alias("notice"), F.explode(_shingles(F.col("text"))).alias("hit"))
                 .select("license", "notice", "hit.*"))
    # Windows are two steps long and begin one step apart: a notice fits whole into one, even with some words put in.
    step = F.pow(F.lit(2), F.ceil(F.log2((F.max("place") + 1) * 1.25))).cast("int")
    signatures = templates.groupBy("license", "notice").agg(
        step.alias("step"), F.collect_set("shingle").alias("expected"), *_bands())
    known = signatures.select("step", F.explode("expected").alias("shingle")).distinct()

    hits = (docs.where("text is not null")
            .select("doc_id", F.explode(_shingles(F.col("text"))).alias("hit"))
            .select("doc_id", "hit.*").join(F.broadcast(known), "shingle"))
    number = F.floor(F.col("place") / F.col("step"))
    windows = (hits.withColumn("window", F.explode(F.array(number - 1, number)))
               .groupBy("doc_id", "step", "window")
               .agg(F.collect_set(F.struct("place", "shingle")).alias("hits"), *_bands()))
    window = ["doc_id", "step", "window"]
    met = (_unfolded(windows, *window, "hits")
           .join(F.broadcast(_unfolded(signatures, "step", "notice")), ["step", "band", "least"])
           .dropDuplicates([*window, "notice"]).select(*window, "notice", F.explode("hits").alias("hit"))
           .select(*window, "notice", "hit.*"))
    shared = (met.join(F.broadcast(templates.select("notice", "shingle").distinct()), ["notice", "shingle"])
              .groupBy(*window, "notice").agg(F.collect_set("shingle").alias("found"), F.min("place").alias("first_word"))
              .join(F.broadcast(signatures.select("notice", "license", "expected")), "notice")
              .withColumn("containment", F.size("found") / F.size("expected"))
              .where(F.col("containment") >= min_containment))
    matches = shared.groupBy("doc_id", "notice").agg(
        F.first("license").alias("license"), F.first("expected").alias("expected"), F.max("containment").alias("containment"),
        F.min("first_word").alias("first_word"), F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    of_document = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("license", "containment", "first_word", "found", "expected")).alias("all"))
    covered = lambda m: F.exists("all", lambda other: (other.containment > m.containment)
                                 & (F.size(F.array_except(m.found, other.expected)) == 0))
    return (of_document.select("doc_id", F.explode(F.filter("all", lambda m: ~covered(m))).alias("m"))
            .groupBy("doc_id", F.col("m.license").alias("license"))
            .agg(F.max("m.containment").alias("containment"), F.min("m.first_word").cast("long").alias("first_word"))
            .withColumn("doc_id", F.col("doc_id.id")))


def find_identifiers(docs: DataFrame, names: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, license, containment, first_word) for each license that an SPDX line of a document names.

    Of ``MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0`` these are
    ``MIT`` and ``GPL-2.0``: endings for later versions and exceptions are
    left out. Licenses among ``names`` are spelled as there, others as in the
    text. ``containment`` is always 1, ``first_word`` the place of the line's
    first word.
    """
    docs = _by_document(docs, id_col, text_col)
    spelled = F.create_map(*(F.lit(x) for name in sorted(set(names)) for x in (name.lower(), name)))

    def named(terms: Column) -> Column:
        bare = F.regexp_replace(F.regexp_replace(terms, r"\s+WITH\s+[^\s()]+", ""), "[()]", "")
        plain = F.transform(F.split(bare, r"\s+(?:AND|OR)\s+"), lambda x: F.regexp_replace(x, r"(?i)(-only|-or-later|\+)$", ""))
        return F.filter(F.transform(plain, lambda x: F.coalesce(F.try_element_at(spelled, F.lower(x)), x)), lambda x: x != "")

    parts = F.split("text", _SPDX_TAG)
    lines = (docs.where(F.col("text").rlike(_SPDX_TAG))
             .select("doc_id", F.transform(parts, lambda part: F.struct(
                 F.size(_words(part)).alias("words"), F.regexp_extract(part, _SPDX_TERMS, 1).alias("terms"))).alias("parts"))
             .select("doc_id", "parts", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("i")))
    # the tag itself has three words
    before = F.aggregate(F.slice("parts", 1, F.col("i")), F.lit(0), lambda n, part: n + part.words) + 3 * (F.col("i") - 1)
    return (lines.select("doc_id", F.explode(named(F.get("parts", F.col("i")).terms)).alias("license"), before.alias("first_word"))
            .groupBy("doc_id", "license").agg(F.lit(1.0).alias("containment"), F.min("first_word").cast("long").alias("first_word"))
            .withColumn("doc_id", F.col("doc_id.id")))


def known_notices() -> list[tuple[str, str]]:
    """License and text of all short notices, file headers and full license texts."""
    files = (f for f in resources.files("cohortkit.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt"))
    return [*NOTICES, *sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)]


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, containment, first_word) for each license that a document names by a known notice or SPDX line."""
    known = known_notices()
    notices = docs.sparkSession.createDataFrame(known, "license string, text string")
    docs = _by_document(docs, "doc_id", "text")
    return (find_notices(docs, notices).unionByName(find_identifiers(docs, [name for name, _ in known]))
            .groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
            .withColumn("doc_id", F.col("doc_id.id")))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licenses whose notices stand in the documents."""
    return find_licenses(load_table(spark, root, "documents"))
