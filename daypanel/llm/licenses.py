"""Find licence notices with a positional index of rare words.

The index maps each word of the licence templates to its places there. How many documents
hold a word gives its inverse document frequency; each template is looked up by the rarest
words of its key phrases only. Where a document has such a word, the difference of the two positions is a
possible start of the template. The rare words have to agree on a start. There the remaining words are compared at their relative
positions, and the template's key phrases have to stand at their places.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import BETWEEN_WORDS, words


@dataclass(frozen=True)
class Template:
    """A licence text. It matches where all ``phrases`` stand in full and ``least`` of all words agree.

    Versions of a licence differ in a word or two of their notices, so the version has to be in a phrase.
    """

    label: str
    text: str
    phrases: tuple[str, ...]
    least: float = 0.8


def phrase(label: str, text: str) -> Template:
    return Template(label, text, (text,), 1.0)


#: The short names by which a file states its licence.
PHRASES = (
    phrase("mit", "mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

#: The GNU licences by label, with the names and versions that their notices give.
GNU_LICENSES = {
    "gpl-2": ("gnu general public license", "version 2"),
    "gpl-3": ("gnu general public license", "version 3"),
    "lgpl-2": ("gnu library general public license", "version 2"),
    "lgpl-2.1": ("gnu lesser general public license", "version 2 1"),
    "lgpl-3": ("gnu lesser general public license", "version 3"),
    "agpl-3": ("gnu affero general public license", "version 3"),
}

#: Identifiers that follow "SPDX-License-Identifier:" in source files, split into words, by label.
SPDX_IDENTIFIERS = {
    "agpl-3": ("agpl 3 0",),
    "apache-2": ("apache 2 0",),
    "bsd": ("bsd 2 clause", "bsd 3 clause", "0bsd"),
    "cc-by": ("cc by 4 0",),
    "cc-by-nc": ("cc by nc",),
    "gpl-2": ("gpl 2 0",),
    "gpl-3": ("gpl 3 0",),
    "isc": ("isc",),
    "lgpl-2": ("lgpl 2 0",),
    "lgpl-2.1": ("lgpl 2 1",),
    "lgpl-3": ("lgpl 3 0",),
    "mit": ("mit",),
    "mpl-2": ("mpl 2 0",),
    "unlicense": ("unlicense",),
}


def gnu_notice(label: str, name: str, version: str) -> Template:
    """The sentence by which a program's files refer to a GNU licence."""
    text = f"you can redistribute it and or modify it under the terms of the {name} as published by the free software foundation either {version} of the license"
    return Template(label, text, (name, f"{version} of"))


#: Opening sentences of the notices that common licences ask for, and more short names.
NOTICES = (
    *[phrase(label, f"{name} {version}") for label, (name, version) in GNU_LICENSES.items()],
    *[gnu_notice(label, name, version) for label, (name, version) in GNU_LICENSES.items()],
    *[phrase(label, f"spdx license identifier {i}") for label, identifiers in SPDX_IDENTIFIERS.items() for i in identifiers],
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files the software to deal in the software without restriction",
        ("hereby granted free of charge",),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
        ("source and binary forms",),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without"
        " fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license", "v 2 0"),
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
    Template(
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        ("creative commons attribution 4 0",),
    ),
)


def _split(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def document_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word occurs. The result has a row for each word asked for at most."""
    found = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode_outer(found).alias("word")).where("word is not null").groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def _key_places(template: Template) -> dict[int, str]:
    """The words of the template's key phrases by their place in it."""
    own = _split(template.text)
    keys = [_split(p) for p in template.phrases]
    at = [next(i for i in range(len(own)) if own[i : i + len(k)] == k) for k in keys]
    return {a + i: w for a, k in zip(at, keys) for i, w in enumerate(k)}


def _anchors(template: Template, frequency: dict[str, int], anchors: int) -> dict[str, int]:
    """The rarest words of the key phrases with a place of each. All of them stand wherever the template matches."""
    places = {w: i for i, w in _key_places(template).items()}
    return {w: places[w] for w in sorted(places, key=lambda w: (frequency[w], w))[:anchors]}


def _starts(template: Template, rarest: dict[str, int], places: Column, text_words: Column) -> Column:
    """Starts at which the template fits, with the share of its words that agree."""
    own, keys = _split(template.text), _key_places(template)

    def starts_by(word: str, offset: int) -> Column:
        return F.transform(F.filter(places, lambda p: F.get(text_words, p) == word), lambda p: p - offset)

    common = reduce(F.array_intersect, [starts_by(w, i) for w, i in rarest.items()])
    agree = F.array(*map(F.lit, own))

    def share(start: Column) -> Column:
        same = F.filter(agree, lambda w, i: F.coalesce(F.get(text_words, start + i) == w, F.lit(False)))
        return F.size(same) / F.lit(float(len(own)))

    def whole_phrases(start: Column) -> Column:
        same = (F.coalesce(F.get(text_words, start + i) == w, F.lit(False)) for i, w in keys.items())
        return reduce(lambda a, b: a & b, same)

    scored = F.transform(
        F.filter(common, whole_phrases),
        lambda s: F.struct(s.cast("long").alias("start"), share(s).alias("share")),
    )
    return F.filter(scored, lambda m: m["share"] >= template.least)


def scan_licenses(docs: DataFrame, base=PHRASES, more=NOTICES, anchors: int = 2) -> DataFrame:
    """Label every document with the licences that it names or quotes.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of the
    ``base`` phrases), ``first_word`` and ``last_word`` (their smallest and largest start, counted
    from 0; null without any), ``base_labels`` and ``labels`` (sorted, comma-joined; empty without
    any), and ``score`` (the largest share of a matching template's words that agree; 0 without).

    A null or empty text has no words and no labels. Repeated rows each give their own row, and an
    empty table gives none. Other columns of ``docs`` are ignored. Two passes read the texts; no
    text is shuffled, and a document's length is the only bound on the memory of a task.
    """
    templates = [*base, *more]
    vocabulary = sorted({w for t in templates for w in _key_places(t).values()})
    frequency = document_frequencies(docs, vocabulary)
    rarest = [_anchors(t, frequency, anchors) for t in templates]
    keys = sorted({w for words_of in rarest for w in words_of})

    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    posted = split.select(
        "doc_id",
        "words",
        F.filter(F.transform("words", lambda w, i: F.when(w.isin(keys), i)), lambda p: p.isNotNull()).alias("places"),
    )
    matched = posted.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *[
            F.when(F.size("places") > 0, _starts(t, rarest[i], F.col("places"), F.col("words"))).alias(f"m{i}")
            for i, t in enumerate(templates)
        ],
    )
    none = F.array().cast("array<struct<start:bigint,share:double>>")
    matched = matched.withColumns({f"m{i}": F.coalesce(f"m{i}", none) for i in range(len(templates))})

    def labels(which: range) -> Column:
        named = F.array(*[F.when(F.size(f"m{i}") > 0, templates[i].label) for i in which])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    places = F.concat(*[F.transform(f"m{i}", lambda m: m["start"]) for i in range(len(base))])
    shares = F.concat(*[F.transform(f"m{i}", lambda m: m["share"]) for i in range(len(templates))])
    return matched.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(range(len(base))).alias("base_labels"),
        labels(range(len(templates))).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"),
    )
