"""Source mixing to target weights with exact word counts, using only DataFrame operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    format_string,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from yieldmap.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_key,
    text_or_empty,
)
from yieldmap.llm.scaling import look_up, with_prefix_sum
from yieldmap.operators.joins import attach, broadcast_if_small
from yieldmap.workspace import stored

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        numbered = with_prefix_sum(flagged, lit(1), [], ["unnamed", "source"])
        weight = lit([float(value) for value in weights])[
            (col("total_before") % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def weights_from_table(weights_df: DataFrame) -> Weighting:
    """Look up weights in a table with one ``weight`` per ``source``. Unlisted sources are excluded from the mix."""
    return lambda sources: look_up(
        sources, weights_df.select("source", "weight"), ["source"]
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, ``target`` (for its source) and ``taken``. A budget of
    ``total_share`` of all words is split among the sources by weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed to the others. A source contributes full epochs first, then documents
    ordered by a hash of their id, with the last one truncated to meet the source's rounded target exactly.
    The result depends on the ids and ``seed``, never on the partitioning.

    Null text counts as zero words, and a null source is treated like any other. Ids are deduplicated with
    ``deduplicate_by_key``, other columns are ignored, and empty input returns no rows.
    """
    documents = deduplicate_by_key(documents.select("doc_id", "text", "source"))
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = stored(
        documents.select("doc_id", "source", word_count.alias("size")), "sizes"
    )
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = _with_targets(
        stored(weighting(sources), "weights"), total_share, max_epochs
    )

    hashed = sizes.withColumn("key", xxhash64("doc_id", lit(seed)))
    running_totals = with_prefix_sum(hashed, col("size"), ["source"], ["key", "doc_id"])
    budget = least(
        F.round("target").cast("long"), floor(col("source_size") * max_epochs)
    )
    remainder = coalesce(try_mod(budget, "source_size"), lit(0))
    full_epochs = coalesce(
        try_divide(budget - remainder, "source_size").cast("long"), lit(0)
    )
    sampled_words = full_epochs * col("size") + least(
        "size", greatest(remainder - col("total_before"), lit(0))
    )
    joined = attach(running_totals, broadcast_if_small(targets), ["source"])
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, with one row per document and zero-based ``epoch`` in which it is sampled.

    The one document per source at which the budget runs out is truncated to its sampled words. Documents that
    contribute no words are dropped. Other columns are preserved, but an existing ``epoch`` column is overwritten.
    """
    allocations = plan.filter(col("taken") > 0).select(
        "doc_id", struct("size", "taken").alias("share")
    )
    deduplicated = deduplicate_by_key(documents).select(
        "doc_id", struct("*").alias("document")
    )
    size = col("share.size")
    sampled_words = col("share.taken")
    epochs = explode(sequence(lit(0), (ceil(sampled_words / size) - 1).cast("int")))
    exploded = deduplicated.join(allocations.hint("merge"), "doc_id").withColumn(
        "epoch", epochs
    )
    remaining = sampled_words - col("epoch") * size
    text = col("document.text")
    document = col("document").withField(
        "text",
        when(remaining >= size, text).otherwise(_truncate_to_words(text, remaining)),
    )
    return exploded.select(
        document.withField("epoch", col("epoch")).alias("document")
    ).select("document.*")


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        total_words, capped_words, uncapped_weight = (value or 0 for value in sums)
        next_level = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = next_level


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    # Possessive quantifiers prevent the regex engine from recursing once per word.
    return regexp_substr(
        text,
        format_string(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", n_words),
    )
