"""Licence notices in texts, found through a positional index of rare words.

Each licence notice is indexed by its uncommon words and their places in the
notice. All licence words of a file are looked up, and those that are rare over
all files weigh most; where the distances between them agree with a notice, and
the notice's key phrase stands in the file, the file carries that licence.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.frames import settled, texts

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, opening words of the notice, and the phrase without which it is not that notice.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free"),
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "binary forms"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
)
COMMON = frozenset("0 2 3 4 a and any are can following in is it met of or person that the this to under use with without work you".split())
LOOKED_UP = 8


def _indexed_words() -> set[str]:
    words = {w for _, notice, _ in NOTICES for w in notice.split()} - COMMON
    return words.union(*(p.split() for p in PHRASES), *(key.split() for _, _, key in NOTICES))


def _places(hits: Column, phrase: str) -> Column:
    """Starts of a phrase among a row's licence words, which are ordered by position."""
    words = phrase.split()
    last = F.size(hits) - len(words)

    def stands(i: Column) -> Column:
        test = F.lit(True)
        for k, word in enumerate(words):
            hit = F.get(hits, i + k)
            test = test & (hit["word"] == word) & (hit["pos"] == F.get(hits, i)["pos"] + k)
        return test

    starts = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), stands)
    return F.when(last >= 0, F.transform(starts, lambda i: F.get(hits, i)["pos"])).otherwise(F.array().cast("array<int>"))


def license_words(docs: DataFrame) -> DataFrame:
    """``row, doc_id, n_words, hits``: each text's licence words and their positions among its words.

    Words are runs of digits, letters and non-ASCII characters, in lower case.
    """
    words = F.split(F.lower("text"), NOT_WORD)
    rows = texts(docs).select("doc_id", words.alias("words"))
    lead, last = F.col("words")[0] == "", F.element_at("words", -1) == ""
    n_words = F.size("words") - lead.cast("int") - last.cast("int")
    placed = F.transform("words", lambda w, i: F.struct((i - lead.cast("int")).alias("pos"), w.alias("word")))
    hits = F.filter(placed, lambda hit: hit["word"].isin(sorted(_indexed_words())))
    return rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.greatest(n_words, F.lit(0)).cast("long").alias("n_words"),
        hits.alias("hits"),
    )


def find_licenses(docs: DataFrame, looked_up: int = LOOKED_UP) -> DataFrame:
    """One row per document: ``doc_id, n_words, places, phrase_labels, labels, score``.

    ``places`` has the word positions of the naming phrases, ``phrase_labels``
    their labels and ``labels`` also those of recognised notices, both sorted.
    ``score`` is the share of a notice's rare words found in place, by weight,
    for the best notice; a naming phrase alone scores one half. A null or empty
    text has no words and no labels; repeated rows are searched each.
    """
    rows = settled(license_words(docs))
    with_hits = rows.where(F.size("hits") > 0)
    found_in = with_hits.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count()
    total = rows.count()
    # At most one row for each word of the notices.
    idf = {word: math.log((1 + total) / n) for word, n in found_in.collect()}
    weight = lambda word: idf.get(word, math.log(1 + total))

    spark = docs.sparkSession
    postings, totals = [], {}
    for notice, (_, text, _) in enumerate(NOTICES):
        rare = {w: k for k, w in reversed(list(enumerate(text.split()))) if w not in COMMON}
        chosen = sorted(rare, key=lambda w: (-weight(w), w))[:looked_up]
        totals[notice] = sum(map(weight, chosen)) or 1.0
        postings += [(notice, w, rare[w], weight(w)) for w in chosen]
    postings = spark.createDataFrame(postings, "notice int, word string, at int, weight double")

    looked = with_hits.select("row", F.explode("hits").alias("hit"))
    votes = (
        looked.select("row", "hit.*")
        .join(F.broadcast(postings), "word")
        .groupBy("row", "notice", (F.col("pos") - F.col("at")).alias("shift"))
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("words"))
        .groupBy("row", "notice")
        .agg(F.max(F.struct("weight", "words")).alias("best"))
    )
    share = F.element_at(F.create_map(*(F.lit(x) for pair in totals.items() for x in pair)), F.col("notice"))
    votes = votes.select("row", "notice", F.least(F.lit(1.0), F.col("best.weight") / share).alias("share"))
    votes = votes.where("share >= 0.5").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("notice", "share"))).alias("shares"))

    places = {phrase: _places(F.col("hits"), phrase) for phrase in PHRASES}
    rows = rows.join(votes, "row", "left")
    rows = rows.select("*", *(p.alias(phrase) for phrase, p in places.items()))
    named = [F.when(F.size(phrase) > 0, F.lit(label)) for phrase, label in PHRASES.items()]
    matched = [
        F.when(F.col("shares")[k].isNotNull() & (F.size(_places(F.col("hits"), key)) > 0), F.struct(F.lit(label).alias("label"), F.col("shares")[k].alias("share")))
        for k, (label, _, key) in enumerate(NOTICES)
    ]
    rows = rows.select("*", F.array_compact(F.array(*named)).alias("named"), F.when(F.col("shares").isNotNull(), F.array_compact(F.array(*matched))).alias("matched"))
    labels = F.concat("named", F.coalesce(F.col("matched.label"), F.array().cast("array<string>")))
    return rows.select(
        "doc_id",
        "n_words",
        F.array_sort(F.concat(*(F.col(p) for p in PHRASES))).alias("places"),
        F.array_sort(F.array_distinct("named")).alias("phrase_labels"),
        F.array_sort(F.array_distinct(labels)).alias("labels"),
        F.greatest(F.coalesce(F.array_max("matched.share"), F.lit(0.0)), F.when(F.size("named") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
