"""Finding licences in texts through a positional index of rare words.

The words that set the licence notices apart (those in the fewest notices) are
indexed with their place in each notice. A text is searched for these words
only; each one found says where a notice would have to begin, and a notice is
present where all its rare words agree on the beginning and its key phrase
stands in the text. Everything is worked out within the row by Spark expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.quality_rules import let

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence outright, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Label, opening words of the usual notice, and the phrase it cannot do without.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("gpl", "licensed under the GNU General Public License", "general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "by sa"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "binary forms"),
    ("mpl", "subject to the terms of the Mozilla Public License", "mozilla public license"),
]


def rare_words(notices: list[tuple[str, str, str]], per_notice: int) -> list[list[tuple[str, int]]]:
    """For each notice, its ``per_notice`` words found in the fewest notices, with their places."""
    split = [re.findall("[a-z0-9]+", text.lower()) for _, text, _ in notices]
    held = Counter(w for words in split for w in set(words))
    return [sorted(((w, i) for i, w in enumerate(words) if words.count(w) == 1), key=lambda x: (held[x[0]], x[1]))[:per_notice]
            for words in split]


def places(hits: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after another; ``hits`` holds all places of each."""
    words = phrase.split()

    def starts(h: Column, k: Column) -> Column:
        follow = [(F.get(hits, k + i)["w"] == w) & (F.get(hits, k + i)["i"] == h["i"] + i) for i, w in enumerate(words)]
        return F.when(reduce(lambda a, b: a & b, follow), h["i"])

    return F.filter(F.transform(hits, starts), lambda i: i.isNotNull())


def beginnings(hits: Column, word: str, at: int) -> Column:
    """Where a notice would begin for each place of ``word``, its ``at``-th word."""
    return F.transform(F.filter(hits, lambda h: h["w"] == word), lambda h: h["i"] - at)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str, str]] | None = None, rare_per_notice: int = 3) -> DataFrame:
    """Find named licences and licence notices in every whole text.

    Per row: ``doc_id``, ``n_words``, ``n_base`` (places of all phrases), ``first_word``
    and ``last_word`` (their smallest and largest start, null without any),
    ``base_labels``, ``labels`` (with those of notices; both sorted and parted by
    commas) and ``score``: 1 when a notice was confirmed, 0.5 when only a phrase names a
    licence, else 0. A null text counts as empty.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    rare = rare_words(notices, rare_per_notice)
    looked_up = sorted({w for p in [*phrases, *(key for _, _, key in notices)] for w in p.split()} | {w for r in rare for w, _ in r})
    # only A-Z change case, so other letters stay as they are
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), lambda w: w != "")
    found = docs.select("doc_id", let(words, lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), F.filter(
        F.transform(ws, lambda w, i: F.when(w.isin(looked_up), F.struct(w.alias("w"), i.alias("i")))),
        lambda h: h.isNotNull()).alias("hits"))).alias("f")).select("doc_id", "f.*")

    def judged(hits: Column) -> Column:
        base = F.array(*[F.struct(F.lit(label).alias("label"), places(hits, p).alias("at")) for p, label in phrases.items()])
        notice = []
        for (label, _, key), index in zip(notices, rare, strict=True):
            agreed = reduce(F.array_intersect, [beginnings(hits, w, at) for w, at in index])
            notice.append(F.when((F.size(agreed) > 0) & (F.size(places(hits, key)) > 0), F.lit(label)))
        return F.struct(F.filter(base, lambda b: F.size(b["at"]) > 0).alias("base"),
                        F.filter(F.array(*notice), lambda x: x.isNotNull()).alias("notices"))

    none = F.struct(F.array().cast("array<struct<label:string,at:array<int>>>").alias("base"), F.array().cast("array<string>").alias("notices"))
    # a text without two of the words one after another holds no phrase
    near = F.exists(F.transform("hits", lambda h, k: F.get("hits", k + 1)["i"] == h["i"] + 1), lambda x: F.coalesce(x, F.lit(False)))
    scanned = found.select("doc_id", "n_words", F.when(near, let(F.col("hits"), judged)).otherwise(none).alias("j"))
    at = F.flatten("j.base.at")
    labels = F.array_distinct("j.base.label")
    return scanned.select(
        "doc_id", "n_words", F.size(at).cast("long").alias("n_base"), F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"), F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, "j.notices")), ",").alias("labels"),
        F.when(F.size("j.notices") > 0, 1.0).when(F.size(at) > 0, 0.5).otherwise(0.0).alias("score"))
