"""Find licence notices in documents by diagonal voting, with Spark's own functions throughout.

Every rolling pair of words that also stands in a notice votes for the place where that notice would begin. Votes for
nearby beginnings are merged, so a notice with a few words added or missing is still found, and a span counts once
enough of the notice's pairs are in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence; they must stand word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "cc by nc": "cc",
    "cc by nd": "cc",
    "cc by sa": "cc",
    "cc by 4 0": "cc",
    "creative commons": "cc",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
}
#: The phrases that count as plain mentions.
BASE = ("mit license", "apache license", "general public license")
#: Passages of notices, grants and disclaimers alike, as texts may quote only a part; a few words may differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to": "bsd",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages": "zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "boost",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc",
}
#: Words in a rolling group.
GROUP = 2
#: Votes that a beginning of a long notice needs before it is merged with others, and the share of pairs of a span.
VOTES, SHARE = 4, 0.7
#: Notices of so many words in all are sent to every task; more are joined through a shuffle.
BROADCAST_WORDS = 100_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def groups(words: str) -> Column:
    """Every ``GROUP`` consecutive words of an array column, joined by spaces."""
    return F.expr(f"transform(sequence(0, size({words}) - {GROUP}), i -> array_join(slice({words}, i + 1, {GROUP}), ' '))")


def some_groups(words: str) -> Column:
    return F.when(F.size(words) >= GROUP, groups(words)).otherwise(F.array().cast("array<string>"))


def find_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find phrases and notices (lower-case words and spaces, two words at least, each with its label) in whole texts.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case. Returns ``key``, ``n_words`` and
    ``spans``, an array of (``notice``, ``label``, ``start``, ``end`` in words from 0, ``share`` of the notice's pairs
    found), one row for each row of ``docs``. NULL and empty texts have no words and no spans; repeated rows and keys
    stay apart; other columns are ignored.
    """
    every = [(p, label, 1.0) for p, label in phrases.items()] + [(n, label, SHARE) for n, label in notices.items()]
    rows = F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(label).alias("label"), F.lit(s).alias("least")) for n, label, s in every))
    known = docs.sparkSession.range(1).select(F.explode(rows).alias("x")).select("x.*", F.split("x.notice", " ").alias("w"))
    known = known.select("notice", "label", "least", F.size("w").alias("size"), F.posexplode(groups("w")).alias("place", "pair"))
    # A pair that no text can hold stands for the document itself, so that documents without any notice stay.
    known = known.unionByName(known.sparkSession.range(1).selectExpr("'' AS notice", "'' AS label", "1D AS least", "0 AS size", "0 AS place", "'' AS pair"))
    known = known.withColumn("hash", F.xxhash64("pair"))
    if sum(len(n.split()) for n, _, _ in every) <= BROADCAST_WORDS:
        known = F.broadcast(known)

    words = docs.select(F.col(key).alias("key"), F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "").alias("w"))
    words = words.select(F.monotonically_increasing_id().alias("row"), "key", F.size("w").cast("long").alias("n_words"), F.concat(some_groups("w"), F.array(F.lit(""))).alias("pairs"))
    places = words.select("row", "key", "n_words", F.posexplode("pairs").alias("at", "found"))
    votes = places.withColumn("hash", F.xxhash64(F.lower("found"))).join(known, "hash").where(F.translate("found", UPPER, LOWER) == F.col("pair"))

    one = ["row", "key", "n_words", "notice", "label"]
    votes = votes.withColumn("begin", F.when(F.col("notice") == "", 0).otherwise(F.col("at") - F.col("place")))
    begins = votes.groupBy(*one, "least", "size", "begin").agg(F.collect_set("place").alias("places"))
    needed = F.least(F.lit(VOTES), F.col("size") - GROUP + 1)
    begins = begins.where(F.size("places") >= needed)
    apart = "coalesce(begin - lag(begin) OVER (PARTITION BY row, notice ORDER BY begin) > size div 10, true)"
    begins = begins.withColumn("apart", F.expr(apart).cast("int"))
    begins = begins.withColumn("span", F.expr("sum(apart) OVER (PARTITION BY row, notice ORDER BY begin)"))
    spans = begins.groupBy(*one, "least", "size", "span").agg(
        F.min(F.col("begin") + F.array_min("places")).alias("start"),
        (F.max(F.col("begin") + F.array_max("places")) + GROUP).alias("end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
    )
    share = F.col("n") / (F.col("size") - GROUP + 1)
    spans = spans.withColumn("share", share).where((F.col("notice") == "") | (F.col("share") >= F.col("least")) & (F.col("end") - F.col("start") <= F.col("size") * 1.5))
    found = F.when(F.col("notice") != "", F.struct("notice", "label", "start", "end", "share"))
    return spans.groupBy("row", "key", "n_words").agg(F.sort_array(F.collect_list(found)).alias("spans")).select(F.col("key").alias(key), "n_words", "spans")
