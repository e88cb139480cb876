"""Detect license text in documents by n-gram matching and diagonal voting, using only DataFrame functions.

Each document's word n-grams are hashed and joined to an n-gram index of the templates. Each hit votes for a diagonal:
its position in the document minus its position in the template. Insertions and deletions shift votes to nearby
diagonals, so neighbouring diagonals are merged into bands. The span covered by each band is then verified by its
word-level edit distance from the template.

Full texts are read once and never shuffled. Each vote carries the words up to the next vote so spans can be rebuilt.
"""

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from pacetally.functions.numbers import truncating_divide
from pacetally.llm.corpus import row_key
from pacetally.operators.skew import replicate_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS_PER_EDIT = 5
PHRASE_GRAM, NOTICE_GRAM, NOTICE_WORDS = 2, 3, 10
MAX_TEMPLATE_CHARS = 100_000
MAX_CATALOG_CHARS = 5_000_000
_DOCUMENT_COLUMNS = ("key", "n_words", "copies")


class LicenseTemplate(NamedTuple):
    """Text of at least two words that identifies a license. Matching ignores case and punctuation."""

    label: str
    text: str


BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)
# Additional license names and the opening text of standard license notices.
NOTICES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
TEMPLATES = BASE_PHRASES + NOTICES


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return license matches as ``(doc_id, n_words, spans)`` for each row of ``docs``. Extra columns are ignored.

    Each span has ``first_word`` and ``end_word`` (zero-based, end-exclusive), the ``template`` index, its ``label``,
    and ``identity``: 1 minus the edits per template word. One edit is allowed per five words, so phrases of up to
    four words must match exactly. Spans are sorted, and spans from different templates may overlap.

    Null and empty texts have no words and no spans. Duplicate rows produce duplicate results, null ids are treated
    like any other id, and empty input returns no rows.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates)
    diagonals = _find_ngram_hits(docs, catalog).groupBy(
        "key", "n_words", "template", "diagonal"
    )
    votes = collect_set("vote")
    # Duplicate rows produce identical votes, so total votes / distinct votes gives the number of copies.
    n_copies = truncating_divide(count("*"), greatest(size(votes), lit(1)))
    diagonals = diagonals.agg(votes.alias("votes"), n_copies.alias("copies"))
    bands = _merge_diagonals(
        diagonals.join(
            broadcast(catalog.select("template", "edits")), "template", "left"
        )
    )
    spans = _with_verified_span(bands.join(broadcast(catalog), "template", "left"))
    doc_spans = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list("span")).alias("spans")
    )
    replicated = replicate_rows(doc_spans, col("copies"), "copy")
    return replicated.select("key.doc_id", col("n_words").cast("bigint"), "spans")


def _extract_words() -> Column:
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a broadcastable DataFrame of templates, each with its n-gram size and maximum edit distance."""
    lengths = [len(template.text) for template in templates]
    if max(lengths, default=0) > MAX_TEMPLATE_CHARS or sum(lengths) > MAX_CATALOG_CHARS:
        raise ValueError(
            "the templates are too long to broadcast; scan for a part of them at a time"
        )
    catalog_json = lit(
        json.dumps(
            [
                {"template": index, **entry._asdict()}
                for index, entry in enumerate(templates)
            ]
        )
    )
    rows = inline(
        from_json(
            catalog_json, "array<struct<template int, label string, text string>>"
        )
    )
    n_words = size("words")
    limits = {
        "k": when(n_words < NOTICE_WORDS, PHRASE_GRAM).otherwise(NOTICE_GRAM),
        "edits": floor(n_words / WORDS_PER_EDIT),
    }
    return (
        spark.range(1, numPartitions=1)
        .select(rows)
        .select("template", "label", _extract_words())
        .withColumns(limits)
    )


def _with_ngrams(texts: DataFrame) -> DataFrame:
    """Explode to one row per ``position`` and n-gram size, with the hash in ``gram``. Empty texts get position 0."""
    position = col("position")
    ngram_hashes = (
        xxhash64(lit(k), *(get("words", position + offset) for offset in range(k)))
        for k in range(PHRASE_GRAM, NOTICE_GRAM + 1)
    )
    texts = texts.withColumn(
        "position", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
    )
    ngrams = texts.select(
        "*", posexplode(array(*ngram_hashes)).alias("gram_words", "gram")
    )
    return ngrams.withColumn("gram_words", col("gram_words") + PHRASE_GRAM)


def _find_ngram_hits(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join document n-grams to the templates, always keeping each document's first n-gram to retain its word count."""
    position = col("position")
    is_hit = col("template").isNotNull()
    index = _with_ngrams(catalog).where(
        (col("gram_words") == col("k")) & (position + col("k") <= size("words"))
    )
    next_word = get("words", position + col("k"))
    index = index.select(
        "gram",
        "template",
        "k",
        "edits",
        position.alias("template_position"),
        next_word.alias("next"),
    )
    ngrams = _with_ngrams(docs.select(row_key().alias("key"), _extract_words()))
    # If the next word also matches, the next position votes too. Otherwise, allow for k lost n-grams per edit.
    lookahead = col("k") * when(next_word == col("next"), 1).otherwise(col("edits") + 1)
    vote = struct(
        position, F.slice("words", position + 1, lookahead.cast("int")).alias("words")
    )
    is_first = (position == 0) & (col("gram_words") == PHRASE_GRAM)
    hits = ngrams.join(broadcast(index), "gram", "left").where(is_hit | is_first)
    return hits.select(
        "key",
        size("words").alias("n_words"),
        "template",
        (position - col("template_position")).alias("diagonal"),
        when(is_hit, vote).alias("vote"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most the template's maximum edit distance apart into bands, and sort each band's votes."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(window) > col("edits")
    flagged = diagonals.repartition("key").withColumn("is_far", starts_new_band)
    bands = flagged.withColumn("band", count_if("is_far").over(window)).groupBy(
        *_DOCUMENT_COLUMNS, "template", "band"
    )
    return bands.agg(sort_array(flatten(collect_list("votes"))).alias("votes"))


def _with_verified_span(bands: DataFrame) -> DataFrame:
    """Add ``span``, which is null unless the band's words are within the maximum edit distance of the template."""
    votes = col("votes")
    k = col("k")
    template_size = size("words")

    def slice_to_next_vote(vote: Column, index: Column) -> Column:
        return F.slice(
            vote["words"],
            1,
            coalesce(get(votes, index + 1)["position"] - vote["position"], k),
        )

    def encode_words(words: Column) -> Column:
        """Encode each word as one character so that ``levenshtein`` computes a word-level distance."""
        codes = transform(
            words,
            lambda word: lpad(F.hex(array_position("words", word) + 0x100), 4, "0"),
        )
        return decode(unhex(array_join(codes, "")), "UTF-16BE")

    # Each edit invalidates at most k n-grams, so a band with fewer votes than this cannot match.
    has_min_votes = size(votes) >= template_size - k + 1 - k * col("edits")
    first_word = get(votes, 0)["position"]
    end_word = get(votes, size(votes) - 1)["position"] + k
    span_words = flatten(transform(votes, slice_to_next_vote))
    # Words are missing only when a gap between votes is too long for the maximum edit distance.
    is_complete = size(span_words) == end_word - first_word
    distance = levenshtein(encode_words(span_words), encode_words(col("words")))
    span = struct(
        first_word.cast("bigint").alias("first_word"),
        end_word.cast("bigint").alias("end_word"),
        "template",
        "label",
        (1 - col("distance") / template_size).alias("identity"),
    )
    scored = bands.withColumn("distance", when(has_min_votes & is_complete, distance))
    return scored.withColumn("span", when(col("distance") <= col("edits"), span))
