"""Find license notices in texts by the diagonals that matching word groups form.

Every group of two and of three neighbouring words of a document is joined to the
same group in the texts below. Where one of them is quoted, document position
minus its own position is the same for all groups: they lie on one diagonal.
Counting per diagonal finds quotations without comparing texts, and diagonals
next to each other belong to one quotation with words added or left out.

A quotation is verified by the places of the license text that it holds: a
group that a document repeats counts once, so common words that come again and
again make no notice.

All of it runs as Spark expressions. The license texts are the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import read_table

#: Phrases that name a license outright; each place where their words stand together counts.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short phrases that licenses are recognised by, with the label each stands for.
PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "all rights reserved": "proprietary",
}

#: Passages of license texts, one for each thing they grant, ask or disclaim.
PASSAGES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission"),
    ("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
               "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
                  "as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
]

#: What parts words: every ASCII character but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals at most so far apart belong to one quotation.
DRIFT = 2
#: Share of a text's word groups that a quotation must hold.
COVERED = 0.7


def words_of(text: Column) -> Column:
    """Words in lower case; a null text has none.

    Letters beyond ASCII change case as well, which does not matter: the
    license texts have none, and such letters never part words.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def group_hashes(words: Column) -> tuple[Column, Column]:
    """Hashes of all groups of two and of three neighbouring words, each in order."""

    def from_word(first: int, behind: int) -> Column:
        """The words from number ``first`` on, but for the last ``behind``."""
        return F.slice(words, F.lit(first), F.greatest(F.size(words) + 1 - first - behind, F.lit(0)))

    pairs = F.zip_with(from_word(1, 1), from_word(2, 0), lambda a, b: F.xxhash64(a, b))
    opening = F.zip_with(from_word(1, 2), from_word(2, 1), lambda a, b: F.xxhash64(a, b))
    return pairs, F.zip_with(opening, from_word(3, 0), lambda a, b: F.xxhash64(a, b))


def license_groups(spark: SparkSession) -> DataFrame:
    """``group, number, label, named, words, at, groups`` for each word group of the texts above; a few hundred rows.

    ``words`` is the length of the group: two in names and phrases, three in
    passages. ``at`` is its place among the ``groups`` of its text, at most 64.
    """
    texts = [(text, label, True, 2) for text, label in NAMES.items()] + [(text, label, False, 2) for text, label in PHRASES.items()]
    texts += [(text, label, False, 3) for label, text in PASSAGES]
    rows = [(number, *row) for number, row in enumerate(texts, 1)]
    known = spark.createDataFrame(rows, "number int, text string, label string, named boolean, words int")
    pairs, triples = group_hashes(words_of(F.col("text")))
    hashes = F.when(F.col("words") == 2, pairs).otherwise(triples)
    return known.select("number", "label", "named", "words", F.size(hashes).alias("groups"), F.posexplode(hashes).alias("at", "group"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words``, and the licenses found over the whole text.

    ``named`` counts the places of license names, ``first_word`` and
    ``last_word`` are the first and last word at which one starts, null if
    there is none. ``names`` are their labels, ``labels`` also those of quoted
    phrases and passages, both distinct and sorted. ``score`` is the covered
    share of the best match, 0 without any. A text without words has no labels.
    Repeated rows stay repeated, rows with a null id as well.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), words_of(F.col("text")).alias("_words"))
    # A first entry that every document has keeps those without a match in the result.
    marker = F.lit(0).cast("bigint")
    groups = rows.select(
        "doc_id", "_row", F.size("_words").alias("n_words"), F.posexplode(F.concat(F.array(marker), *group_hashes(F.col("_words")))).alias("_at", "group")
    )
    itself = docs.sparkSession.range(1).select(
        F.lit(0).alias("number"), F.lit("").alias("label"), F.lit(False).alias("named"), F.lit(0).alias("words"), F.lit(1).alias("groups"),
        F.lit(0).alias("at"), marker.alias("group"),
    )
    hits = groups.join(F.broadcast(license_groups(docs.sparkSession).unionByName(itself)), "group").where((F.col("_at") == 0) == (F.col("number") == 0))
    # Groups of three follow those of two, of which there is one less than words.
    start = F.col("_at") - F.when(F.col("words") == 3, F.col("n_words")).otherwise(1) - F.col("at")
    text = ["doc_id", "_row", "n_words", "number", "label", "named", "groups"]
    # Which places of the license text a diagonal holds, as the bits of a number.
    diagonals = hits.groupBy(*text, start.alias("start")).agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("held"))
    # The diagonals of one document and text, in order: at most one for each of its words.
    found = diagonals.groupBy(*text).agg(F.array_sort(F.collect_list(F.struct("start", "held"))).alias("_lines"))
    whole = F.transform(F.filter("_lines", lambda x: F.bit_count(x["held"]) == F.col("groups")), lambda x: x["start"])
    # Diagonals that follow within DRIFT are one quotation, which holds the places that any of them holds.
    nothing = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).cast("bigint").alias("held"), F.lit(0).alias("best"))

    def merge(state: Column, line: Column) -> Column:
        near = F.coalesce(line["start"] - state["last"] <= DRIFT, F.lit(False))
        held = F.when(near, state["held"]).otherwise(F.lit(0).cast("bigint")).bitwiseOR(line["held"])
        return F.struct(line["start"].alias("last"), held.alias("held"), F.greatest(state["best"], F.bit_count(held)).alias("best"))

    best = F.aggregate("_lines", nothing, merge)["best"]
    spans = found.select(
        "doc_id", "_row", "n_words", "label", "named", F.when(F.col("named"), whole).alias("places"),
        F.when(F.col("number") == 0, 0.0).when(F.col("named"), (F.size(whole) > 0).cast("double")).otherwise(best / F.col("groups")).alias("covered"),
    )
    counts = F.col("covered") >= COVERED

    def labels(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return spans.groupBy("doc_id", "_row", "n_words").agg(
        F.coalesce(F.sum(F.size("places")), F.lit(0)).alias("named"),
        F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"),
        labels(counts & F.col("named")).alias("names"),
        labels(counts).alias("labels"),
        F.max(F.when(counts, F.col("covered")).otherwise(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    found = license_scan(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("named").cast("bigint").alias("n_base"),
        F.col("first_word").cast("bigint").alias("first_word"),
        F.col("last_word").cast("bigint").alias("last_word"),
        F.col("names").alias("base_labels"),
        "labels",
        "score",
    )
