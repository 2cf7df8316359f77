"""Finds license notices in texts by their rarest words.

Each template has a key phrase that must be there. How many documents hold each word of the key phrases
is counted first. A document is then asked for the two rarest words of each phrase only: every place of
such a word says where the phrase would start, and the starts that both words agree on are compared with
the whole phrase. Around a phrase found, the rest of the template tells how much of the notice is there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mastline.sources.tables import table_path

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANCHORS = 2  # words of a key phrase that are looked up
_NOTICES = "array<struct<label: string, phrase: string, at: bigint, score: double>>"


class Template(NamedTuple):
    """A notice in lower-case words; it holds ``key`` once."""

    label: str
    key: str
    text: str


# Common notices of public licenses, and the phrase without which each is another notice.
TEMPLATES = (
    Template("mit", "under the mit license", "released under the mit license"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("gpl", "gnu general public license", "licensed under the gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version 3"),
    Template("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-sa", "creative commons attribution sharealike", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Template("public-domain", "released into the public domain", "free and unencumbered software released into the public domain"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)
# Phrases that the report on documents counts.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")


def text_words(text: Column) -> Column:
    """Words of a text, A-Z in lower case; a null text has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(WORD), F.lit(0))


def literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def documents_with(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """How many documents hold each word of a vocabulary, which alone reaches the driver."""
    found = docs.select(F.explode(F.array_intersect(literal(vocabulary), text_words(F.col(text)))).alias("word"))
    return dict(found.groupBy("word").count().collect())


def phrase_starts(words: Column, key: list[str], known: dict[str, int]) -> Column:
    """All places, counted from 0, where a phrase's words stand consecutively."""
    rarest = sorted(range(len(key)), key=lambda i: (known.get(key[i], 0), i))[:ANCHORS]

    def starts(offset: int) -> Column:
        at = F.transform(words, lambda word, i: F.when(word == key[offset], i - offset))
        return F.filter(at, lambda i: i >= 0)

    found = starts(rarest[0])
    for offset in rarest[1:]:
        found = F.array_intersect(found, starts(offset))
    return F.filter(found, lambda i: F.slice(words, i + 1, len(key)) == literal(key))


def notice(template: Template, words: Column, at: Column) -> Column:
    """A notice whose key phrase starts at a word, and how much of the template stands around it."""
    key, whole = template.key.split(), template.text.split()
    before = next(i for i in range(len(whole)) if whole[i:i + len(key)] == key)
    same = F.filter(F.transform(literal(whole), lambda word, i: F.get(words, at - before + i) == word), lambda x: x)
    return F.struct(F.lit(template.label).alias("label"), F.lit(template.key).alias("phrase"), at.cast("long").alias("at"),
                    (F.size(same) / len(whole)).alias("score"))


def find_licenses(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Append n_words and licenses: label, phrase, at (its first word, from 0) and score of every notice.

    The score is the share of the template's words that stand in their places around the phrase.
    Notices come in the order of the templates, then of the text. Null and empty texts have no words.
    Documents never move, whole texts are read, and no notice is left out. Existing columns with these
    names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "licenses")]
    known = documents_with(docs, text, sorted({w for t in templates for w in t.key.split()}))
    out = docs.select(*kept, text_words(F.col(text)).alias("_words"))
    words, notices = F.col("_words"), []
    for t in templates:
        key = t.key.split()
        if any(w not in known for w in key):
            continue  # no document holds all its words
        rarest = min(key, key=lambda w: known[w])
        found = F.transform(phrase_starts(words, key, known), lambda at: notice(t, words, at))
        notices.append(F.when(F.array_contains(words, rarest), found).otherwise(F.array().cast(_NOTICES)))
    return out.select(*kept, F.size("_words").cast("long").alias("n_words"),
                      (F.flatten(F.array(*notices)) if notices else F.array().cast(_NOTICES)).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: how often and where the three counted phrases stand, their
    labels, those of all notices, and the score of the most complete one (0 without any)."""
    found = find_licenses(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    counted = F.filter("licenses", lambda x: x["phrase"].isin(*COUNTED))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    return found.select("doc_id", "n_words", "licenses", counted.alias("_counted")).select(
        "doc_id", "n_words", F.size("_counted").cast("long").alias("n_base"),
        F.array_min(F.transform("_counted", lambda x: x["at"])).alias("first_word"),
        F.array_max(F.transform("_counted", lambda x: x["at"])).alias("last_word"),
        labels(F.col("_counted")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"))
