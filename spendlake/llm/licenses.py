"""Licence scans with a positional index of rare words.

Each licence template is a short run of words with a mandatory key phrase in
it. The words of all templates are counted over the corpus, and each template
is indexed under the rarest ones of its key phrase, with their places in the
template. Where such a word stands in a file, the index says where the template
would have to start; its other rare words must then stand at their own places
too, and the key phrase must be there word for word. How many of the remaining
words agree is the match's score.

The index is as small as the templates, so each file is scanned where it is
read and nothing but word counts is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 3


@dataclass(frozen=True)
class Template:
    """``label`` applies where the part ``key`` of ``words`` stands exactly;
    the other words may differ. Without a ``key`` all words must stand."""

    label: str
    words: str
    key: str = ""


#: Licence names; each place where one stands word for word is counted.
NAMES = (
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
)
#: Names of licences with their versions, as licence texts and file headers write them.
VERSIONS = (
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("lgpl-2.1", "gnu lesser general public license version 2 1"),
    Template("lgpl-3.0", "gnu lesser general public license version 3"),
    Template("agpl-3.0", "gnu affero general public license version 3"),
    Template("gfdl", "gnu free documentation license"),
    Template("apache-1.1", "apache software license version 1 1"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("mpl-1.1", "mozilla public license version 1 1"),
    Template("mpl-2.0", "mozilla public license version 2 0"),
    Template("mpl-2.0", "mozilla public license v 2 0"),
    Template("epl-1.0", "eclipse public license v 1 0"),
    Template("epl-2.0", "eclipse public license v 2 0"),
    Template("cpl-1.0", "common public license version 1 0"),
    Template("cddl", "common development and distribution license"),
    Template("eupl-1.2", "european union public licence v 1 2"),
    Template("artistic-2.0", "artistic license 2 0"),
    Template("bsl-1.0", "boost software license version 1 0"),
    Template("ofl-1.1", "sil open font license version 1 1"),
    Template("afl-3.0", "academic free license version 3 0"),
    Template("osl-3.0", "open software license version 3 0"),
    Template("upl-1.0", "universal permissive license version 1 0"),
    Template("psf-2.0", "python software foundation license version 2"),
    Template("ms-pl", "microsoft public license"),
    Template("odbl", "open data commons open database license"),
    Template("cc0-1.0", "cc0 1 0 universal"),
    Template("cc-by", "creative commons attribution 4 0 international"),
    Template("cc-by-3.0", "creative commons attribution 3 0 unported"),
    Template("cc-by-4.0", "creative commons attribution 4 0 international"),
    Template("cc-by-sa-4.0", "creative commons attribution sharealike 4 0 international"),
    Template("cc-by-nc-4.0", "creative commons attribution noncommercial 4 0 international"),
    Template("cc-by-nd-4.0", "creative commons attribution noderivatives 4 0 international"),
)
#: Sentences that tell a licence without its name.
SENTENCES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        "except in compliance with the license",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "use in source and binary forms",
    ),
    Template(
        "bsd-3-clause",
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "endorse or promote products derived from this software",
    ),
    Template(
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software must display the following acknowledgement",
        "advertising materials mentioning features or use of this software",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee is hereby granted",
    ),
    Template(
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
        "without fee and without a written agreement is hereby granted",
    ),
    Template(
        "zlib",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
        "altered source versions must be plainly marked as such",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
NOTICES = (*VERSIONS, *SENTENCES)


def licence_words(text: Column) -> Column:
    """Words of ``text`` in order: lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_GAP), lambda w: w != "")


def document_frequencies(words: DataFrame, column: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of ``vocabulary`` occurs."""
    present = words.select(F.explode_outer(F.array_intersect(column, F.array(*map(F.lit, vocabulary)))).alias("word"))
    # At most one row for each word of the vocabulary.
    return {r.word: r.n for r in present.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def _offset(words: list[str], part: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(part)] == part)


def _text_array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _index(templates: tuple[Template, ...], frequencies: dict[str, int], rare_words: int) -> tuple[Column, Column, list[str]]:
    """The templates as an array; their rarest words, each with its postings (template, place); those words."""
    rows, postings = [], defaultdict(list)
    for number, template in enumerate(templates):
        words, key = template.words.split(), (template.key or template.words).split()
        # Only words of the key phrase are sure to stand in every match.
        first = {w: i for i, w in reversed(list(enumerate(key, _offset(words, key))))}
        rare = sorted(first, key=lambda w: (frequencies.get(w, 0), w))[:rare_words]
        for w in rare:
            postings[w].append(F.struct(F.lit(number).alias("template"), F.lit(first[w]).alias("place")))
        rows.append(
            F.struct(
                F.lit(template.label).alias("label"),
                _text_array(words).alias("words"),
                F.lit(_offset(words, key)).alias("key_place"),
                _text_array(key).alias("key"),
                F.array(*[F.struct(F.lit(w).alias("word"), F.lit(first[w]).alias("place")) for w in rare]).alias("rare"),
            )
        )
    return F.array(*rows), F.create_map(*[c for w, places in postings.items() for c in (F.lit(w), F.array(*places))]), sorted(postings)


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    names: tuple[Template, ...] = NAMES,
    notices: tuple[Template, ...] = NOTICES,
    rare_words: int = RARE_WORDS,
) -> DataFrame:
    """One row per row of ``docs``:

    - n_words: its words;
    - n_base, first_word, last_word: how often licence names stand in it, and
      the first and last word at which one starts (from 0, else NULL);
    - base_labels, labels: labels of the names found, and of names and
      notices, distinct, sorted and joined by commas;
    - score: the largest share of a found template's words that stand in their
      places, 0 if none was found;
    - found: every match as (label, start, share).

    A NULL text is read as an empty one; a NULL doc_id stays. Other columns
    are not read."""
    templates = (*names, *notices)
    words = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), licence_words(F.col(f"`{text}`")).alias("words"))
    vocabulary = sorted({w for t in templates for w in (t.key or t.words).split()})
    table, postings, rare = _index(templates, document_frequencies(words, "words", vocabulary), rare_words)

    def at(i: Column) -> Column:
        return F.get(F.col("words"), i)

    # Places of indexed words; nearly all files end here, with none.
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i)))
    # (template, start) as one number: arrays of numbers lose their repeats in linear time.
    starts = F.array_distinct(
        F.flatten(
            F.transform(
                "places",
                lambda i: F.transform(
                    F.filter(postings[at(i)], lambda p: p["place"] <= i),
                    lambda p: p["template"].cast("bigint") * F.lit(1 << 32) + (i - p["place"]).cast("bigint"),
                ),
            )
        )
    )

    def matched(code: Column) -> Column:
        template = F.get(table, F.floor(code / F.lit(1 << 32)).cast("int"))
        start = F.pmod(code, F.lit(1 << 32)).cast("int")
        in_place = F.size(F.filter(template["rare"], lambda r: at(start + r["place"]) == r["word"]))
        key = F.slice(F.col("words"), start + template["key_place"] + 1, F.size(template["key"]))
        alike = F.size(F.filter(F.transform(template["words"], lambda w, i: at(start + i) == w), lambda same: same))
        return F.when(
            (in_place == F.size(template["rare"])) & (key == template["key"]),
            F.struct(
                (code < F.lit(len(names) << 32)).alias("is_name"),
                template["label"].alias("label"),
                start.alias("start"),
                (alike / F.size(template["words"])).alias("share"),
            ),
        )

    scanned = (
        words.withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("places", places)
        .withColumn("found", F.when(F.size("places") > 0, F.array_compact(F.transform(starts, matched))))
        .withColumn("base", F.filter("found", lambda m: m["is_name"]))
    )

    def joined(matches: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.col(matches)["label"])), ","), F.lit(""))

    return scanned.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("bigint").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("bigint").alias("last_word"),
        joined("base").alias("base_labels"),
        joined("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"),
        F.transform(F.coalesce("found", F.array()), lambda m: F.struct(m["label"].alias("label"), m["start"].alias("start"), m["share"].alias("share"))).alias("found"),
    )
