"""Licence notices in documents, found by a positional index of rare words.

The licence texts to look for are indexed by their rarest words only: each entry
names a text and the word's position in it. A document looks up the indexed words it
holds; each says where the licence text would begin, and texts on which enough of
them agree are then checked for their mandatory phrases. How rare a word is follows
from the documents themselves: in how many of them it occurs.

The index and the licence texts travel inside the plan, whose size is that of the
list of notices. Each document is judged by itself, by built-in functions alone:
nothing is shuffled but the document counts of the licence words.

Defined results: a null or empty text has no words, no labels and score 0; repeated
rows and null ids are judged like any others; further columns are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import fold_ascii

#: What stands between two words: all ASCII characters but digits and letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a long notice that the index holds, and how many of them have to agree.
RARE_WORDS, AGREEING = 8, 3
#: Words that may be missing or added within a notice before a mandatory phrase.
SLACK = 6


@dataclass(frozen=True)
class Notice:
    """A licence text, in lower-case words. ``phrases`` are mandatory; without any, the
    whole text is, word by word."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()


#: Short phrases that are reported wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
#: The opening words of common licences, and the usual one-line notices.
LICENCES = (
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "associated documentation files"),
    ),
    Notice("mit", "under the mit license"),
    Notice(
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file except in"
        " compliance with the license you may obtain a copy of the license at",
        ("apache license version 2 0", "except in compliance with the license"),
    ),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        ("source and binary forms", "following conditions are met"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee"
        " is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Notice(
        "gpl-notice",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu"
        " general public license as published by the free software foundation",
        ("redistribute it and or modify it", "gnu general public license"),
    ),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license v 2 0",),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc0", "cc0 1 0"),
)


def words(text: Column) -> Column:
    """The lower-case words of a text; only A-Z are folded."""
    return F.filter(F.split(fold_ascii(F.coalesce(text, F.lit(""))), SEPARATOR), lambda w: w != "")


def document_counts(docs: DataFrame, vocabulary: set[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` occurs."""
    known = F.filter(words(F.col(text_col)), lambda w: w.isin(*sorted(vocabulary)))
    counted = docs.select(F.explode(F.array_distinct(known)).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in counted.collect()}  # no more than the vocabulary


def rare_places(notice: Notice, counts: dict[str, int]) -> list[int]:
    """Positions of the notice's rarest words: one that proves a phrase, several for a
    long notice, where some may be edited."""
    by_rarity = sorted(range(len(notice.words)), key=lambda at: (counts.get(notice.words[at], 0), at))
    return by_rarity[: RARE_WORDS if notice.phrases else 1]


def scan(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + LICENCES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, found) of every row; ``found`` lists the notices in text order:
    array<struct<start, notice, label, score>>. ``start`` counts words from 0, ``notice``
    is the position in ``notices`` and ``score`` the share of its indexed words in place."""
    counts = document_counts(docs, {word for n in notices for word in n.words}, text_col)
    index: dict[str, list[tuple[int, int]]] = {}
    indexed = [rare_places(n, counts) for n in notices]
    for number, places in enumerate(indexed):
        for at in places:
            index.setdefault(notices[number].words[at], []).append((number, at))

    postings = F.create_map(
        *(
            part
            for word, entries in index.items()
            for part in (F.lit(word), F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in entries)))
        )
    )
    known = F.array(
        *(
            F.struct(
                F.lit(n.label).alias("label"),
                F.lit(len(n.words)).alias("size"),
                F.array(*(F.lit(f" {phrase} ") for phrase in n.phrases or (n.text,))).alias("phrases"),
                F.lit(SLACK if n.phrases else 0).alias("slack"),
                F.lit(len(places)).alias("indexed"),
                F.lit(min(AGREEING, len(places))).alias("agreeing"),
            )
            for n, places in zip(notices, indexed, strict=True)
        )
    )

    split = docs.select(id_col, words(F.col(text_col)).alias("words"))
    held = F.array_compact(F.transform("words", lambda w, at: F.when(w.isin(*index), at)))
    placed = split.select(id_col, "words", held.alias("held"))
    # Every indexed word says where its notices would begin; equal beginnings are neighbours.
    begins = F.array_sort(
        F.flatten(
            F.transform(
                "held",
                lambda at: F.transform(
                    postings[F.get(F.col("words"), at)],
                    lambda p: F.struct((at - p["at"]).alias("start"), p["notice"].alias("notice")),
                ),
            )
        )
    )
    lined_up = placed.select(id_col, "words", begins.alias("begins"))

    def counted(begin: Column, at: Column) -> Column:
        """How many indexed words agree on the first of several equal beginnings."""
        following = F.slice("begins", at + 1, RARE_WORDS)
        first = (at == 0) | (F.get(F.col("begins"), at - 1) != begin)
        return F.when(first, F.size(F.filter(following, lambda other: other == begin))).otherwise(0)

    agreed = F.filter(
        F.transform(
            "begins",
            lambda b, at: F.struct(b["start"].alias("start"), b["notice"].alias("notice"), counted(b, at).alias("n")),
        ),
        lambda place: place["n"] >= known[place["notice"]]["agreeing"],
    )

    def has_phrases(place: Column) -> Column:
        """All mandatory phrases stand where the notice would be."""
        notice = known[place["notice"]]
        first = F.greatest(place["start"] - notice["slack"], F.lit(0))
        end = place["start"] + notice["size"] + notice["slack"]
        passage = F.concat(F.lit(" "), F.array_join(F.slice("words", first + 1, end - first), " "), F.lit(" "))
        return (end > first) & F.forall(notice["phrases"], lambda phrase: F.contains(passage, phrase))

    found = F.transform(
        F.filter("agreed", has_phrases),
        lambda place: F.struct(
            place["start"].alias("start"),
            place["notice"].alias("notice"),
            known[place["notice"]]["label"].alias("label"),
            (place["n"] / known[place["notice"]]["indexed"]).alias("score"),
        ),
    )
    return lined_up.select(id_col, "words", agreed.alias("agreed")).select(
        id_col, F.size("words").cast("long").alias("n_words"), found.alias("found")
    )
