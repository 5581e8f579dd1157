"""Finding licence notices in texts by comparison with templates.

Text and templates are normalised to lower-case words. A line, a block of
lines or the whole text is compared with a template by the Dice coefficient
over their distinct word bigrams. The number of bigrams bounds what the
coefficient can reach, so templates of another size are never compared.
Notices that stand inside other words are found by windows of a template's own
length, laid where the text shares one of the template's rare bigrams.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8

TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",),
}


def bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template, in order."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def must_share(size: int, threshold: float = THRESHOLD) -> int:
    """The fewest bigrams that a passage at the threshold shares with a template of this size.

    Dice is 2c / (a + b) for c shared of a and b, and c is at most a, so c is at least t / (2 - t) of b.
    """
    return -int(-(threshold / (2 - threshold) * size - 1e-9) // 1)


def rare_bigrams(template: str, threshold: float = THRESHOLD) -> list[str]:
    """Bigrams of a template of which every passage at the threshold has at least one.

    Of any size - must_share + 1 bigrams of a template at least one is shared;
    the longest ones are the rarest in prose.
    """
    grams = bigrams(template)
    return sorted(grams, key=len, reverse=True)[:len(grams) - must_share(len(grams), threshold) + 1]


def signal(templates: dict[str, tuple[str, ...]], threshold: float = THRESHOLD) -> str:
    """A pattern that every text with a match contains."""
    needed = {g for texts in templates.values() for t in texts for g in rare_bigrams(t, threshold)}
    return r"(?i)(?<![a-z0-9])(?:%s)(?![a-z0-9])" % "|".join(
        g.replace(" ", "[^a-z0-9]+") for g in sorted(needed))


def normal(text: Column) -> Column:
    """The lower-case words of a text, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def word_pairs(text: Column) -> Column:
    """The word bigrams of a normalised text, in order and with repeats."""
    return F.transform(F.array(F.split(text, " ")), lambda words: F.zip_with(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)))[0]


def notices_within(text: Column, templates: dict[str, tuple[str, ...]], threshold: float) -> Column:
    """Windows of a text that match a template of their length, as an array of (license, dice, passage).

    Each rare bigram that the text shares with a template says where the
    template would begin. Of overlapping windows of one licence the closest
    stays. The passage is given as its normalised words.
    """
    rare = {g for texts in templates.values() for t in texts for g in rare_bigrams(t, threshold)}

    def windows(pairs: Column, hits: Column, name: str, template: str) -> Column:
        words = re.sub("[^a-z0-9]+", " ", template.lower()).split()
        own, size = bigrams(template), len(words) - 1
        places: dict[str, int] = {}
        for i, pair in enumerate(zip(words, words[1:])):
            places.setdefault(" ".join(pair), i)
        grams = rare_bigrams(template, threshold)
        listed, offsets = F.array(*map(F.lit, grams)), F.array(*[F.lit(places[g]) for g in grams])
        starts = F.array_distinct(F.transform(
            F.filter(hits, lambda h: h.pair.isin(*grams)),
            lambda h: F.greatest(h.at - F.get(offsets, F.array_position(listed, h.pair).cast("int") - 1), F.lit(0))))
        compared = F.transform(starts, lambda at: F.transform(
            F.array(F.array_distinct(F.slice(pairs, at + 1, F.lit(size)))), lambda found: F.struct(
                (2.0 * F.size(F.array_intersect(found, F.array(*map(F.lit, own)))) / (F.size(found) + len(own))).alias("dice"),
                F.lit(size).alias("size"), (-at).alias("before"), F.lit(name).alias("license")))[0])
        return F.filter(compared, lambda w: w.dice >= threshold)

    def closest(matches: Column) -> Column:
        return F.filter(matches, lambda w: ~F.exists(matches, lambda o: (
            (o.license == w.license) & (o > w) & (-o.before <= w.size - w.before) & (-w.before <= o.size - o.before))))

    def search(pairs: Column) -> Column:
        numbered = F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at")))
        every = F.transform(F.array(F.filter(numbered, lambda h: h.pair.isin(*rare))), lambda hits: F.concat(*[
            windows(pairs, hits, name, t) for name, texts in templates.items() for t in texts]))
        return F.transform(F.flatten(F.transform(every, closest)), lambda w: F.struct(
            w.license.alias("license"), w.dice.alias("dice"), F.concat_ws(
                " ", F.transform(F.slice(pairs, 1 - w.before, w.size), lambda p: F.substring_index(p, " ", 1)),
                F.substring_index(F.element_at(F.slice(pairs, 1 - w.before, w.size), -1), " ", -1)).alias("passage")))

    return F.flatten(F.transform(F.array(word_pairs(normal(text))), search))


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None,
                  threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """Add `licenses`, an array of (license, dice, passage), one entry per passage and licence.

    Passages are the lines of a text, its blocks between blank lines, and the
    whole of it; equal passages count once. A notice that is in none of these
    that match is given by its words alone. The entries are ordered by
    licence, then passage. Texts without a match, null and empty ones have an
    empty array. Rows pass one to one; a column named `licenses` is replaced.
    """
    templates = templates or TEMPLATES
    whole = F.coalesce(text, F.lit(""))
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, bigrams(t))).alias("grams"))
                      for name, texts in templates.items() for t in texts])
    passages = F.array_distinct(F.concat(F.split(whole, "\n", -1), F.split(whole, r"\n\s*\n", -1), F.array(whole)))

    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    sizes = [len(bigrams(t)) for texts in templates.values() for t in texts]

    def compare(passage: Column) -> Column:
        near = F.filter(known, lambda t: F.size(passage.grams).between(F.size(t.grams) * low, F.size(t.grams) * high))
        return F.transform(near, lambda t: F.struct(t.license.alias("license"), (
            2.0 * F.size(F.array_intersect(passage.grams, t.grams)) / (F.size(passage.grams) + F.size(t.grams))
        ).alias("dice"), passage.passage.alias("passage")))

    # a passage with too few characters for every template is dropped before its bigrams are made
    sized = F.filter(passages, lambda p: F.char_length(p) >= 3 * min(sizes) * low)
    cut = F.transform(sized, lambda p: F.struct(p.alias("passage"), F.array_distinct(word_pairs(normal(p))).alias("grams")))
    scored = F.filter(F.flatten(F.transform(cut, compare)), lambda m: m.dice >= threshold)
    best = F.filter("scored", lambda m: ~F.exists("scored", lambda o: (
        (o.passage == m.passage) & (o.license == m.license) & (o.dice > m.dice))))
    nothing = F.array().cast("array<struct<license:string,dice:double,passage:string>>")
    shown = F.regexp_like(whole, F.lit(signal(templates, threshold)))
    # a window is new unless a matching passage holds its words or lies within them
    new = F.filter("within", lambda w: ~F.exists("scored", lambda o: (o.license == w.license) & (
        F.contains(normal(o.passage), w.passage) | F.contains(w.passage, normal(o.passage)))))
    return (docs.drop("licenses")
            .withColumn("scored", F.when(shown, scored).otherwise(nothing))
            .withColumn("within", F.when(shown, notices_within(whole, templates, threshold)).otherwise(nothing))
            .withColumn("licenses", F.array_distinct(F.array_sort(F.concat(best, new)))).drop("scored", "within"))


def document_licenses(docs: DataFrame) -> DataFrame:
    """Per document: its closest licence and coefficient (null if none), and all licences found."""
    found = find_licenses(docs.select("doc_id", "text"))
    best = F.aggregate("licenses", F.lit(None).cast("struct<dice:double,license:string>"), lambda top, m: F.when(
        top.isNull() | (m.dice > top.dice), F.struct(m.dice.alias("dice"), m.license.alias("license"))).otherwise(top))
    return found.select("doc_id", best.license.alias("license"), best.dice.alias("dice"),
                        F.array_join(F.array_distinct("licenses.license"), ",").alias("all_licenses"),
                        F.size("licenses").cast("long").alias("n_passages"))
