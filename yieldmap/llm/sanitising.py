"""Redaction of personal data (PII) and the terms that reveal it, using only DataFrame operations.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers. Redacting
those is not enough when a name or handle co-occurs with one so reliably that it identifies it. Following Sánchez
and Batet (C-sanitized, 2016), a term's disclosure of an entity is their pointwise mutual information
divided by the entity's information content. It is 1 if the term only occurs with that entity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from yieldmap.functions.evaluation import let
from yieldmap.llm.arrays import prefix_scan
from yieldmap.llm.corpus import deduplicate_by_key, text_or_empty
from yieldmap.llm.scaling import look_up
from yieldmap.operators.joins import broadcast_if_small
from yieldmap.workspace import stored

RUN_ON_KIND = "run_on"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string, value: string, substitute: string>>"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# An IP address or an unspaced card number is already complete, so an adjacent space separates two numbers.
_CARD_OR_IP_PATTERN = r"[0-9]{14}|[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
_NUMBER_SEPARATOR_PATTERN = rf"\x20(?:(?={_CARD_OR_IP_PATTERN})(?<=[0-9]\x20)|(?=[0-9])(?<=(?:{_CARD_OR_IP_PATTERN})\x20))"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            digit * 2 - when(digit > 4, 9).otherwise(0)
        )

    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class _EntitySpec:
    """Detection rules for one entity kind.

    ``clue`` is a prefilter regex: ``pattern`` only runs on texts that match it. ``normal`` normalises a match,
    and matches with the same normalised value are the same entity.
    """

    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]
    normal: Callable[[Column], Column]


# The possessive quantifiers and look-behinds do not change the matches. They prevent Java's regex engine
# from recursing or rescanning on long runs of digits or letters.
_ENTITY_SPECS = {
    "email": _EntitySpec(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    "ip": _EntitySpec(
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        lambda value: value,
    ),
    "card": _EntitySpec(
        "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    "phone": _EntitySpec(
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
}
ENTITY_KINDS = tuple(_ENTITY_SPECS)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term and an entity co-occur if they appear anywhere in the same document. To avoid false positives from
    chance or near-duplicate texts, they must co-occur in at least ``min_contexts`` novel texts, and in enough
    that no such case is expected by chance in the whole corpus. A text is novel if at least ``min_novelty`` of
    its bigrams appear in no earlier text about the entity. At a disclosure of ``generalise_from`` or more, the
    term is replaced by a placeholder naming the entity kind; at ``remove_from`` or more, by a generic
    placeholder.
    """

    min_contexts: int = 3
    min_novelty: float = 1 / 3
    generalise_from: float = 0.95
    remove_from: float = 0.999


def revealing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the lower-cased terms that disclose an entity, as ``term``, ``disclosure`` and the entity's ``kind``.

    Probabilities are relative document frequencies, and document ids must be unique. An entity present in every
    document has zero information content, so no term discloses it. Entities in too few texts, and terms too
    common to reach the threshold even if they occurred in all of an entity's documents, are pruned without
    affecting the result.
    """
    n_documents = max(documents.count(), 1)
    information = log(n_documents / col("with_entity"))
    n_contexts = count_if("is_novel").alias("contexts")
    has_min_support = col("contexts") >= policy.min_contexts

    def disclosure(joint_count: Column) -> Column:
        return try_divide(
            log(joint_count / col("with_term")) + information, information
        )

    entity_docs = _find_entity_documents(documents, policy)
    doc_terms = stored(_build_term_sets(documents, entity_docs, policy), "wordings")
    doc_terms = doc_terms.select("doc_id", "is_novel", explode("terms").alias("term"))
    # Skip term counting if no entity occurs in enough documents.
    corpus = documents.limit(0) if entity_docs.isEmpty() else documents
    term_counts = (
        _explode_distinct_terms(corpus)
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    term_counts = term_counts.filter(col("with_term") >= policy.min_contexts)

    cooccurrences = look_up(doc_terms, term_counts, ["term"], "inner").join(
        entity_docs.hint("merge"), "doc_id"
    )
    cooccurrences = cooccurrences.filter(
        disclosure(least("with_entity", "with_term")) >= policy.generalise_from
    )
    pairs = cooccurrences.groupBy("kind", "entity", "with_entity", "term", "with_term")
    pairs = pairs.agg(disclosure(count("*")).alias("disclosure"), n_contexts)
    is_significant = col("contexts") * information >= math.log(n_documents)
    revealing = pairs.filter(
        has_min_support & is_significant & (col("disclosure") >= policy.generalise_from)
    )
    return (
        revealing.groupBy("term")
        .agg(F.max(struct("disclosure", "kind")).alias("worst"))
        .select("term", "worst.*")
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the detected PII ``spans`` and the redacted ``sanitised`` text to each document.

    A span has a ``kind`` and zero-based code point offsets ``start`` and ``end`` (exclusive). Its kind is
    one of ``ENTITY_KINDS``, ``run_on`` for a card or phone number that its pattern missed because it is
    adjacent to another number, or ``term`` for a revealing term in any document. Spans are sorted by start,
    then by kind in that order. In ``sanitised``, each entity is replaced by a placeholder for its kind, such as
    ``[EMAIL]``, and overlapping spans are merged into one placeholder.

    A null text has no spans and stays null. Ids are deduplicated with ``deduplicate_by_key``. Other columns
    are preserved, existing ``spans`` and ``sanitised`` columns are overwritten, and empty input produces empty
    output. Run time is linear in text length, and replacing spans uses about 80 bytes per character.
    """
    documents = deduplicate_by_key(documents.drop("spans", "sanitised"))
    texts = documents.select("doc_id", "text")
    kind_placeholder = concat(lit("["), upper("kind"), lit("_RELATED]"))
    substitute = when(
        col("disclosure") >= policy.remove_from, REDACTION_PLACEHOLDER
    ).otherwise(kind_placeholder)
    terms = stored(
        revealing_terms(texts, policy).select("term", substitute.alias("substitute")),
        "revealing-terms",
    )
    entries = collect_list(struct("term", "substitute"))
    doc_substitutes = _explode_distinct_terms(texts).join(
        broadcast_if_small(terms), "term"
    )
    doc_substitutes = doc_substitutes.groupBy("doc_id").agg(
        map_from_entries(entries).alias("substitutes")
    )

    rows = documents.select("doc_id", struct("*").alias("document"))
    rows = rows.join(
        broadcast_if_small(stored(doc_substitutes, "held-terms")), "doc_id", "left"
    )
    text = col("document.text")
    entity_spans = let(
        _find_entity_spans(text),
        lambda matches: concat(matches, _find_run_on_spans(text, matches)),
    )
    spans = sort_array(concat(entity_spans, _find_term_spans(text, col("substitutes"))))
    output_spans = transform(
        "found",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return rows.select("document", spans.alias("found")).select(
        "document.*",
        output_spans.alias("spans"),
        _replace_spans(text, col("found")).alias("sanitised"),
    )


def _find_entity_documents(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``entity`` and the document frequency ``with_entity`` for frequent entities."""
    mentions = documents.select(
        "doc_id", inline_outer(_extract_entities(text_or_empty()))
    )
    mentions = stored(mentions.filter(col("entity").isNotNull()), "mentions")
    entity_counts = mentions.groupBy("kind", "entity").agg(
        count("*").alias("with_entity")
    )
    frequent_entities = entity_counts.filter(col("with_entity") >= policy.min_contexts)
    return stored(
        look_up(mentions, frequent_entities, ["kind", "entity"], "inner"), "holders"
    )


def _build_term_sets(
    documents: DataFrame, entity_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the distinct ``terms`` and an ``is_novel`` flag for each document in ``entity_docs``.

    Novelty is measured among the documents that have the same most frequent entity.
    """
    top_entity = F.max(struct("with_entity", "kind", "entity"))
    top_entities = entity_docs.groupBy("doc_id").agg(
        xxhash64(top_entity).alias("about")
    )
    tokenised = documents.join(broadcast_if_small(top_entities), "doc_id").withColumn(
        "words", _tokenise(col("text"))
    )
    tokenised = stored(tokenised.drop("text"), "holder-words")
    bigrams = transform(
        "words", lambda word, index: xxhash64("about", word, get("words", index + 1))
    )
    hashed = tokenised.select(
        "doc_id",
        array_distinct("words").alias("terms"),
        array_distinct(bigrams).alias("pairs"),
    )
    first_seen = hashed.select("doc_id", explode_outer("pairs").alias("pair")).groupBy(
        "pair"
    )
    first_seen = (
        first_seen.agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("new_pairs"))
    )
    is_novel = zeroifnull("new_pairs") >= policy.min_novelty * size("pairs")
    return hashed.join(first_seen.hint("merge"), "doc_id", "left").select(
        "doc_id", "terms", is_novel.alias("is_novel")
    )


def _explode_distinct_terms(documents: DataFrame) -> DataFrame:
    """Return one row per distinct term in each document."""
    return documents.select(
        "doc_id",
        explode_outer(array_distinct(_tokenise(text_or_empty()))).alias("term"),
    )


def _tokenise(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _find_match_spans(
    text: Column, pattern: str, kind: str, substitute_for: Callable[[Column], Column]
) -> Column:
    """Return spans for the matches that have a substitute. Offsets are prefix sums of match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        rank = lit((*ENTITY_KINDS, RUN_ON_KIND, TERM_KIND).index(kind))
        return struct(
            end - length(value), rank, end, lit(kind), value, substitute_for(value)
        )

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(values, ends, build_span).cast(_SPANS_TYPE)

    matches = let(regexp_extract_all(text, lit(pattern), 0), to_spans)
    return F.filter(matches, lambda match: match["substitute"].isNotNull())


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_TYPE))


def _find_validated_spans(text: Column, kind: str, label: str) -> Column:
    """Match one entity kind left to right, then return the valid matches as spans labelled ``label``."""
    spec = _ENTITY_SPECS[kind]
    spans = _find_match_spans(
        text,
        spec.pattern,
        label,
        lambda value: when(spec.is_valid(value), f"[{kind.upper()}]"),
    )
    return _spans_or_empty(text.rlike(spec.clue), spans)


def _find_entity_spans(text: Column) -> Column:
    return _spans_or_empty(
        text.rlike("[0-9@]"),
        concat(*(_find_validated_spans(text, kind, kind) for kind in _ENTITY_SPECS)),
    )


def _find_run_on_spans(text: Column, entity_spans: Column) -> Column:
    """Find card and phone numbers not in ``entity_spans`` by replacing the spaces between numbers with newlines."""

    def find_new_spans(separated_text: Column) -> Column:
        matches = concat(
            *(
                _find_validated_spans(separated_text, kind, RUN_ON_KIND)
                for kind in ("card", "phone")
            )
        )
        relabelled = transform(
            entity_spans,
            lambda span: span.withField("kind", lit(RUN_ON_KIND)).withField(
                "rank", rank
            ),
        )
        return array_except(matches, relabelled)

    rank = lit(len(ENTITY_KINDS))
    spans = let(regexp_replace(text, _NUMBER_SEPARATOR_PATTERN, "\n"), find_new_spans)
    return _spans_or_empty(text.rlike(r"[0-9]\x20[0-9]"), spans)


def _find_term_spans(text: Column, substitutes: Column) -> Column:
    spans = _find_match_spans(
        text,
        _TERM_PATTERN,
        TERM_KIND,
        lambda value: try_element_at(substitutes, lower(value)),
    )
    return _spans_or_empty(substitutes.isNotNull(), spans)


def _slice_chars(characters: Column, start: Column, end: Column) -> Column:
    """Slice a substring from a character array, since ``substr`` would rescan from the start on every call."""
    return array_join(F.slice(characters, start + 1, greatest(end - start, lit(0))), "")


def _extract_entities(text: Column) -> Column:
    """Return the distinct normalised ``(kind, entity)`` pairs in a text."""

    def to_entity(span: Column) -> Column:
        normal_forms = (
            when(span["kind"] == kind, spec.normal(span["value"]))
            for kind, spec in _ENTITY_SPECS.items()
        )
        return struct(
            span["kind"].alias("kind"), coalesce(*normal_forms).alias("entity")
        )

    return array_distinct(transform(_find_entity_spans(text), to_entity))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with their substitutes. A span that starts inside an earlier one is merged into it."""

    def rewrite(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prefix = _slice_chars(characters, max_ends[index], span["start"])
            return when(
                span["start"] >= max_ends[index], concat(prefix, span["substitute"])
            )

        suffix = _slice_chars(characters, element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    ends = array_prepend(
        prefix_scan(spans["end"], lambda acc, end: greatest(acc, end)), 0
    )
    rewritten = let(
        split(text, ""),
        lambda characters: let(ends, lambda max_ends: rewrite(characters, max_ends)),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
