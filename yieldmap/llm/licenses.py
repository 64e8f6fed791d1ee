"""License notice detection with an exact set-similarity join, using only DataFrame operations.

Notice templates and text blocks are both represented as sets of tokens, where a token is a word bigram. A block
matches if a window within it, slightly longer than the template, contains enough of the template's tokens.
Tokens are ordered by corpus frequency, so that the prefix, length and positional filters
of Xiao et al. (PPJoin, 2008) leave few candidate pairs to verify.
"""

import json
import re
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from yieldmap.functions.evaluation import let, evaluate_once
from yieldmap.llm.corpus import ascii_lower, deduplicate_by_key, text_or_empty
from yieldmap.llm.notices import NOTICES
from yieldmap.workspace import stored

# Phrases that identify a license on an exact match.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Common short-form and full notices, mapped to their license labels.
TEMPLATES = {
    "released under the MIT license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "licensed under the Apache License, Version 2.0": "apache-2",
    "you may obtain a copy of the license at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
    "GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Creative Commons Attribution 4.0 International License": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC0 1.0 Universal": "cc0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
    **NOTICES,
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RANKS_SCHEMA = "array<struct<token: string, rank: int, strides: array<int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<template: int, label: string, span: int, stride: int, "
    "tokens: array<int>, needed: int, marks: array<array<int>>, rivals: array<string>>>"
)
# Templates with up to this many tokens share one block size. Longer ones get one block size per doubling in length.
_SHORT_TOKENS = 16


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold_percent: int = 80,
) -> DataFrame:
    """Detect each document's licenses by exact phrase match and by template similarity.

    Returns ``doc_id``, ``n_words``, ``places`` (the zero-based ``word`` index and ``label`` of every phrase match),
    ``labels`` (from phrases and templates, distinct and sorted) and ``score``: 1 if a phrase matches, otherwise the
    highest containment of a matching template, otherwise 0. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased, so punctuation and line breaks are ignored. Near-duplicate
    notices, such as the GPL and LGPL, are disambiguated by the words in which they differ;
    a text with none of these words gets the label of the most similar notice.

    Null text is treated as empty. Very long texts are scanned in full, using about 100 bytes per word. Ids are
    deduplicated with ``deduplicate_by_key``, other columns are ignored, and empty input returns no rows.
    """
    scanned = _scan(
        deduplicate_by_key(documents.select("doc_id", "text")), templates, phrases
    )
    matches = _join_templates(scanned, templates, threshold_percent).groupBy("doc_id")
    matches = matches.agg(
        collect_set(struct("is_marked", "containment", "label", "rivals")).alias(
            "matches"
        )
    )

    def should_keep(match: Column) -> Column:
        higher_ranked = F.filter("matches", lambda other: other > match)
        return match["is_marked"] | ~arrays_overlap(
            match["rivals"], higher_ranked["label"]
        )

    accepted = F.filter("matches", should_keep)
    summaries = scanned.filter(col("found").isNotNull()).select("doc_id", "found.*")
    labels = array_union(col("places.label"), coalesce(accepted["label"], array()))
    score = when(F.size("places") > 0, 1.0).otherwise(
        coalesce(array_max(accepted["containment"]), lit(0.0))
    )
    joined = summaries.join(matches.hint("merge"), "doc_id", "left")
    return joined.select(
        *summaries.columns, sort_array(labels).alias("labels"), score.alias("score")
    )


def find_matching_blocks(
    documents: DataFrame, templates: Mapping[str, str], threshold_percent: int = 80
) -> DataFrame:
    """Find every block that contains at least ``threshold_percent`` of a template's tokens within one span.

    Document ids must be unique. A span is 25% longer than its template, which tolerates inserted words but prevents
    matches on widely scattered ones. Templates of similar length share blocks, which are twice as long as their
    longest span and overlap by half, so that every span is fully contained in a block.

    Returns ``doc_id``, the block's ``first_word``, the ``template`` index, its ``label`` and the ``containment``.
    ``rivals`` lists the other labels whose own notices would also match the template, and ``is_marked`` is true if,
    for each of those notices, the block contains a template token that the notice lacks.
    """
    return _join_templates(
        _scan(documents, templates, {}), templates, threshold_percent
    )


def _join_templates(
    scanned: DataFrame, templates: Mapping[str, str], threshold_percent: int
) -> DataFrame:
    """Run the set-similarity join. The prefix index is broadcast, as its size depends only on ``templates``."""
    token_lists = _tokenize_templates(templates)
    if not 0 < threshold_percent <= 100:
        raise ValueError("The threshold lies from 1 to 100.")
    hits = scanned.filter(col("token").isNotNull())
    token_counts = dict(hits.groupBy("token").count().collect())
    vocabulary = sorted(
        set().union(*token_lists), key=lambda token: (token_counts.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(vocabulary)}
    ranked_templates = [
        [token_ranks[token] for token in tokens] for tokens in token_lists
    ]
    rows = _build_template_rows(
        ranked_templates, list(templates.values()), threshold_percent
    )

    spark = scanned.sparkSession
    strides = {
        rank: sorted({row["stride"] for row in rows if rank in row["tokens"]})
        for rank in token_ranks.values()
    }
    rank_rows = [
        {"token": token, "rank": rank, "strides": strides[rank]}
        for token, rank in token_ranks.items()
    ]
    ranks_df = _create_literal_df(spark, rank_rows, _RANKS_SCHEMA)
    stride = col("stride")
    block_start = col("word") - col("word") % stride
    blocks = hits.join(broadcast(ranks_df), "token").withColumn(
        "stride", explode("strides")
    )
    blocks = blocks.withColumn(
        "first_word", explode(array(block_start - stride, block_start))
    )
    blocks = blocks.filter(col("first_word") >= 0).groupBy(
        "doc_id", "stride", "first_word"
    )
    blocks = blocks.agg(collect_list(struct("word", "rank")).alias("hits"))
    blocks = blocks.withColumn("held", sort_array(array_distinct("hits.rank")))

    size = F.size("held")
    min_overlap = min(row["needed"] for row in rows)
    prefix = F.slice("held", 1, greatest(size - min_overlap + 1, lit(0)))
    probes = blocks.select("*", posexplode(prefix).alias("position", "token"))
    length_filter = size >= col("needed")
    positional_filter = least(size - col("position"), col("remaining")) >= col("needed")
    prefix_index = _build_prefix_index(
        _create_literal_df(spark, rows, _TEMPLATES_SCHEMA)
    )
    candidates = probes.join(broadcast(prefix_index), ["stride", "token"]).filter(
        length_filter & positional_filter
    )

    # Verify each candidate pair only once, at its first shared token.
    overlap = array_intersect("held", "tokens")
    verified = candidates.filter(
        (array_min(overlap) == col("token")) & (F.size(overlap) >= col("needed"))
    )
    template_hits = F.filter("hits", lambda hit: array_contains("tokens", hit["rank"]))
    scored = verified.withColumn(
        "in_span", evaluate_once(let(template_hits, _max_distinct_tokens_in_span))
    )
    return scored.filter(col("in_span") >= col("needed")).select(
        *(
            "doc_id",
            "first_word",
            "template",
            "label",
            (col("in_span") / F.size("tokens")).alias("containment"),
        ),
        *(
            "rivals",
            forall("marks", lambda marks: arrays_overlap("held", marks)).alias(
                "is_marked"
            ),
        ),
    )


def _max_distinct_tokens_in_span(hits: Column) -> Column:
    """Return the maximum number of distinct tokens in any window of ``span`` words."""

    def count_distinct_from(start: Column) -> Column:
        window = F.filter(
            hits,
            lambda hit: hit["word"].between(
                start["word"], start["word"] + col("span") - 1
            ),
        )
        return F.size(array_distinct(window["rank"]))

    return array_max(transform(hits, count_distinct_from))


def _tokenize_templates(templates: Mapping[str, str]) -> list[list[str]]:
    token_lists = [
        [" ".join(bigram) for bigram in pairwise(_split_words(template))]
        for template in templates
    ]
    if not token_lists or not all(token_lists):
        raise ValueError("Give templates of two words or more.")
    return token_lists


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _empty_positions() -> Column:
    return array().cast("array<struct<word: int, label: string>>")


def _find_phrase_positions(phrase: str, label: str) -> Column:
    phrase_words = _split_words(phrase)
    indices = sequence(lit(0), F.size("words") - len(phrase_words))
    starts = F.filter(
        indices,
        lambda index: F.slice("words", index + 1, len(phrase_words))
        == lit(phrase_words),
    )
    positions = transform(
        starts, lambda index: struct(index.alias("word"), lit(label).alias("label"))
    )
    return when(
        col("spaced").contains(f" {' '.join(phrase_words)} "), positions
    ).otherwise(_empty_positions())


def _scan(
    documents: DataFrame, templates: Mapping[str, str], phrases: Mapping[str, str]
) -> DataFrame:
    """Scan the texts once, emitting a row per template ``token`` occurrence and per document's first ``word``.

    The first-word row carries ``found``: the document's ``n_words`` and its phrase matches in ``places``. Tokens
    that appear in no template cannot contribute to containment, so they are filtered out during the scan.
    """
    vocabulary = sorted(set().union(*_tokenize_templates(templates)))
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    words_df = documents.select("doc_id", words.alias("words"))
    words_df = words_df.withColumn("spaced", concat_ws(" ", lit(""), "words", lit("")))
    positions = flatten(
        array(
            *(
                _find_phrase_positions(phrase, label)
                for phrase, label in phrases.items()
            ),
            _empty_positions(),
        )
    )
    summary = struct(
        F.size("words").cast("long").alias("n_words"),
        sort_array(positions).alias("places"),
    )
    bigrams = arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))
    summary_df = words_df.select("doc_id", "words", summary.alias("found"))
    tokens_df = summary_df.select(
        "doc_id", "found", posexplode_outer(bigrams).alias("word", "pair")
    )

    token = concat("pair.words", lit(" "), "pair.next")
    is_first = zeroifnull("word") == 0
    is_hit = col("pair.words").isin(
        sorted({token.split()[0] for token in vocabulary})
    ) & token.isin(vocabulary)
    columns = [
        when(is_hit, token).alias("token"),
        when(is_first, col("found")).alias("found"),
    ]
    return stored(
        tokens_df.filter(is_first | is_hit).select("doc_id", "word", *columns),
        "license-tokens",
    )


def _build_template_rows(
    templates: list[list[int]], labels: list[str], threshold_percent: int
) -> list[dict]:
    """Build one row per template with its ``span``, ``stride`` (the longest span in its size bucket), ``needed``
    (the minimum token overlap) and ``marks`` (its tokens missing from each similar template with another label).
    """
    spans = [len(tokens) + len(tokens) // 4 for tokens in templates]
    buckets = [
        ((len(tokens) - 1) // _SHORT_TOKENS).bit_length() for tokens in templates
    ]
    strides = dict(sorted(zip(buckets, spans, strict=True)))
    labelled = list(zip(map(set, templates), labels, strict=True))
    rows = []
    for index, (tokens, label) in enumerate(labelled):
        min_overlap = -(-threshold_percent * len(tokens) // 100)
        others = (
            (other, other_label)
            for other, other_label in labelled
            if other_label != label
        )
        similar = [
            (other, other_label)
            for other, other_label in others
            if min_overlap <= len(tokens & other) < len(tokens)
        ]
        row = {
            "template": index,
            "label": label,
            "span": spans[index],
            "stride": strides[buckets[index]],
        }
        conflicts = {
            "marks": [sorted(tokens - other) for other, _ in similar],
            "rivals": [other_label for _, other_label in similar],
        }
        rows.append(
            {**row, "tokens": sorted(tokens), "needed": min_overlap, **conflicts}
        )
    return rows


def _build_prefix_index(templates: DataFrame) -> DataFrame:
    """Index each template by its rarest tokens, using a prefix long enough that any match must contain one."""
    size = F.size("tokens")
    prefix_tokens = posexplode(F.slice("tokens", 1, size - col("needed") + 1)).alias(
        "place", "token"
    )
    return (
        templates.select("*", prefix_tokens)
        .withColumn("remaining", size - col("place"))
        .drop("place")
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed a small table in the query plan as a literal. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )
