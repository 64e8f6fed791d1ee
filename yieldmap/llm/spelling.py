"""Group spelling variants by mapping words to a much more frequent spelling at edit distance one.

Two distinct words whose lengths differ by at most one are one edit apart if and only if their common prefix and
suffix lengths sum to at least the longer word's length minus one. This is tested on dense tiles: every word of one
block is compared with every word of another, as padded matrices of code points.

Bucketing limits tiles to candidate pairs. If a pair's edit lies between positions ``low`` and ``high``, both words
match before and after that range, which gives the bucket key. An oversized bucket has its range bisected until one
position remains, and is then hash-partitioned into blocks. Each pair is counted only in the bucket whose range
contains its first mismatch.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from yieldmap.functions.evaluation import let
from yieldmap.llm.batches import get_utf8_buffers
from yieldmap.llm.corpus import ascii_lower, deduplicate_by_key
from yieldmap.llm.scaling import look_up
from yieldmap.operators.joins import attach, broadcast_if_small
from yieldmap.workspace import stored

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

_BUCKET_KEYS = ["length", "low", "high", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "first_block", "last_block"]
# Approximate number of vocabulary code points per lane (a group of tiles that a task processes together).
_CODE_POINTS_PER_LANE = 200_000
_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class VariantSettings:
    """Settings for grouping words with at least ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of a neighbour that is at least ``dominance`` times as frequent. ``block_words`` does not
    affect the results.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: float = 10
    block_words: int = 256

    def __post_init__(self) -> None:
        if self.dominance <= 1 or min(self.min_length, self.block_words) < 1:
            raise ValueError(
                "The dominance must exceed 1, and neither a word nor a block can be empty."
            )


def extract_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin letters.

    Only A to Z are lower-cased. Null text yields no words, duplicate rows are not removed, and other columns are
    ignored.
    """
    matches = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0)
    words = documents.select("doc_id", explode_outer(matches).alias("word")).filter(
        col("word").isNotNull()
    )
    return words.withColumn("word", ascii_lower(col("word")))


def group_spelling_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per distinct ``word``, with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n`` is the word's frequency and ``n_near`` the number of neighbours: words that differ by one inserted, deleted
    or substituted code point. ``form`` is the most frequent neighbour (ties go to the first in sort order) if it
    meets the dominance threshold, otherwise null. ``root`` is the last word in the chain of ``form`` links.

    Every row counts as an occurrence, including duplicates. Null and empty words are dropped. Very long words are
    compared in full, in time that grows with their length. Other columns are ignored, and empty input returns no rows.
    """
    eligible = occurrences.select("word").filter(
        F.length("word") >= settings.min_length
    )
    word_counts = eligible.groupBy("word").agg(count("*").alias("n"))
    words = stored(word_counts.filter(col("n") >= settings.min_count), "vocabulary")

    best_neighbour = struct((-col("near_n")).alias("rarity"), "near_word").alias("best")
    neighbours = _find_neighbours_by_tile(words, settings).select(
        "word", "n_near", best_neighbour
    )
    word_stats = words.unionByName(neighbours, allowMissingColumns=True).groupBy("word")
    word_stats = word_stats.agg(
        F.max("n").alias("n"),
        zeroifnull(F.sum("n_near")).alias("n_near"),
        F.min("best").alias("best"),
    )
    is_dominant = -col("best.rarity") >= settings.dominance * col("n")
    form_columns = {
        "form": when(is_dominant, col("best.near_word")),
        "form_n": when(is_dominant, -col("best.rarity")),
    }
    variants = stored(word_stats.withColumns(form_columns).drop("best"), "variants")

    with_roots = look_up(
        variants, _resolve_roots(variants.filter(col("form").isNotNull())), ["word"]
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def normalise_spelling(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each variant in ``text`` with its root, using the output of ``group_spelling_variants``.

    The replacement preserves the variant's initial capital or all-caps casing (A to Z only). Everything else is
    unchanged, including null text and other columns. Runtime is linear in text length. IDs are deduplicated with
    ``deduplicate_by_key``, and empty input returns no rows.
    """
    deduplicated = deduplicate_by_key(documents)
    variants = groups.filter(col("root") != col("word")).select("word", "root")
    variants = stored(variants, "respellings")
    min_length = variants.agg(F.min(F.length("word"))).first()[0]
    if min_length is None:
        return deduplicated
    tokens = deduplicated.select(
        "doc_id",
        posexplode(_split_words_and_separators(col("text"))).alias("place", "written"),
    )
    tokens = tokens.filter(F.length("written") >= min_length).withColumn(
        "word", ascii_lower(col("written"))
    )
    replacement = struct(
        "place", _match_case(col("written"), col("root")).alias("root")
    )
    matches_by_doc = attach(
        tokens, broadcast_if_small(variants), ["word"], "inner"
    ).groupBy("doc_id")
    replacements = stored(
        matches_by_doc.agg(sort_array(collect_list(replacement)).alias("changes")),
        "changes",
    )

    joined = deduplicated.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(replacements), "doc_id", "left"
    )
    normalised_text = let(
        _split_words_and_separators(col("row.text")),
        lambda parts: _join_with_replacements(parts, col("changes")),
    )
    text = when(col("changes").isNull(), col("row.text")).otherwise(normalised_text)
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _split_words_and_separators(text: Column) -> Column:
    return regexp_extract_all(
        text, lit(f"{LETTER_PATTERN}++|[^{LETTER_PATTERN[1:-1]}]++"), 0
    )


def _match_case(original: Column, word: Column) -> Column:
    uppercase = translate(word, string.ascii_lowercase, string.ascii_uppercase)
    capitalised = concat(left(uppercase, lit(1)), substr(word, lit(2)))
    is_uppercase = original.rlike("[A-Z]") & ~original.rlike("[a-z]")
    return (
        when(is_uppercase, uppercase)
        .when(original.rlike("^[A-Z]"), capitalised)
        .otherwise(word)
    )


def _join_with_replacements(parts: Column, replacements: Column) -> Column:
    """Concatenate the parts, substituting each replacement's ``root`` for the part at index ``place``."""

    def build_segment(replacement: Column, index: Column) -> Column:
        start = coalesce(get(replacements, index - 1)["place"] + 1, lit(0))
        return array_append(
            F.slice(parts, start + 1, replacement["place"] - start), replacement["root"]
        )

    tail = F.slice(parts, element_at(replacements, -1)["place"] + 2, size(parts))
    return array_join(concat(flatten(transform(replacements, build_segment)), tail), "")


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Find each variant's ``root`` by pointer doubling. Counts rise along a chain, so chains are short and acyclic."""
    roots = variants.select("word", col("form").alias("root"))
    while True:
        next_hop = look_up(roots, roots.toDF("root", "further"), ["root"])
        next_hop = stored(next_hop, "roots")
        if next_hop.filter(col("further").isNotNull()).isEmpty():
            return roots
        roots = next_hop.select("word", coalesce("further", "root").alias("root"))


def _find_neighbours_by_tile(words: DataFrame, settings: VariantSettings) -> DataFrame:
    """Return ``n_near``, the most frequent ``near_word`` and its ``near_n`` per word and tile with neighbours."""
    with_blocks = _assign_buckets(words, settings).withColumn(
        "block", pmod(xxhash64("word"), "blocks").cast("int")
    )
    block_pairs = with_blocks.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    with_tiles = block_pairs.withColumns(
        {
            "first_block": least("block", "partner"),
            "last_block": greatest("block", "partner"),
        }
    )
    num_lanes = math.ceil(
        (words.agg(F.sum(F.length("word"))).first()[0] or 1) / _CODE_POINTS_PER_LANE
    )
    with_lanes = with_tiles.select(
        "word",
        "n",
        "block",
        *_TILE_KEYS,
        pmod(xxhash64(*_TILE_KEYS), lit(num_lanes)).alias("lane"),
    )
    schema = "word string, n_near long, near_word string, near_n long"
    return with_lanes.groupBy("lane").applyInArrow(_compare_tiles, schema)


def _assign_buckets(words: DataFrame, settings: VariantSettings) -> DataFrame:
    """Return one row per word and bucket, with the bucket's number of ``blocks``.

    ``length`` is the length of the shorter word in a candidate pair.
    """
    with_lengths = words.withColumn(
        "length", explode(array(F.length("word"), F.length("word") - 1))
    )
    pending = with_lengths.filter(col("length") >= settings.min_length)
    pending = pending.withColumns({"low": lit(0), "high": col("length") + 1})
    completed = []
    can_split = (col("blocks") > 1) & (col("high") - col("low") > 1)
    while True:
        bisected = _bisect_buckets(pending)
        bucket_sizes = bisected.groupBy(*_BUCKET_KEYS).agg(
            ceil(count("*") / settings.block_words).cast("int").alias("blocks")
        )
        large_buckets = stored(bucket_sizes.filter(col("blocks") > 1), "large-buckets")
        with_sizes = bisected.join(
            broadcast_if_small(large_buckets), _BUCKET_KEYS, "left"
        ).fillna(1, "blocks")
        completed.append(with_sizes.filter(~can_split))
        if large_buckets.filter(can_split).isEmpty():
            return reduce(DataFrame.unionByName, completed)
        pending = stored(
            with_sizes.filter(can_split).drop("bucket", "blocks"), "crowded-words"
        )


def _bisect_buckets(entries: DataFrame) -> DataFrame:
    """Emit each entry once per half of its position range, hashing the text outside that half as ``bucket``."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)
    halves = array(
        *(
            struct(a.alias("low"), b.alias("high"))
            for a, b in [(low, middle), (middle, high)]
        )
    )
    bucket_hash = xxhash64(left("word", low), right("word", col("length") - high))
    return entries.select("word", "n", "length", inline(halves)).withColumn(
        "bucket", bucket_hash
    )


def _compare_tiles(entries: pa.Table) -> pa.Table:
    """Find neighbours within each tile, padding and batching tiles of equal word length and similar size."""
    sort_keys = [
        *((name, "ascending") for name in _TILE_KEYS),
        ("n", "descending"),
        ("word", "ascending"),
    ]
    entries = entries.sort_by(sort_keys).combine_chunks()
    words = entries["word"].chunk(0)
    columns = {name: entries[name].to_numpy() for name in ("block", *_TILE_KEYS)}
    columns["size"] = pc.utf8_length(words).to_numpy()
    columns["end"] = np.cumsum(columns["size"])
    code_points = np.frombuffer(
        get_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )

    starts = np.flatnonzero(
        np.append(
            True, np.any([np.diff(columns[name]) != 0 for name in _TILE_KEYS], axis=0)
        )
    )
    counts = np.diff(starts, append=len(entries))
    shapes = np.column_stack(
        [columns["length"][starts], 1 << np.ceil(np.log2(counts)).astype(int)]
    )
    n_near, best_indices = np.zeros((2, len(entries)), np.int64)
    for length, num_rows in np.unique(shapes[counts > 1], axis=0):
        tile_indices = np.flatnonzero(
            (shapes[:, 0] == length) & (shapes[:, 1] == num_rows)
        )
        batch_size = max(1, _PAIRS_PER_BATCH // (num_rows * max(num_rows, length)))
        for batch in np.split(
            tile_indices, range(batch_size, len(tile_indices), batch_size)
        ):
            is_word = np.arange(num_rows) < counts[batch, None]
            row_indices = starts[batch, None] + np.arange(num_rows) * is_word
            is_neighbour = _single_edit_mask(
                code_points,
                {name: column[row_indices] for name, column in columns.items()},
                is_word,
                length,
            )
            n_near[row_indices[is_word]] = is_neighbour.sum(axis=2)[is_word]
            best_indices[row_indices[is_word]] = (
                starts[batch, None] + is_neighbour.argmax(axis=2)
            )[is_word]
    result = {
        "word": words,
        "n_near": n_near,
        "near_word": words.take(best_indices),
        "near_n": entries["n"].take(best_indices),
    }
    return pa.table(result).filter(n_near > 0)


def _single_edit_mask(
    code_points: np.ndarray,
    tiles: dict[str, np.ndarray],
    is_word: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask, per tile, of the row pairs that are one edit apart and should be counted in that tile."""

    def pairwise(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc(values[:, :, None], values[:, None, :])

    def common_prefix_length(matrix: np.ndarray) -> np.ndarray:
        is_matching = is_candidate.copy()
        match_lengths = np.zeros(is_candidate.shape, np.min_scalar_type(2 * length + 1))
        for column in matrix:
            is_matching &= pairwise(np.equal, column)
            match_lengths += is_matching
        return match_lengths

    is_shorter = tiles["size"] == length
    on_diagonal = (tiles["first_block"] == tiles["last_block"])[:, :, None]
    is_candidate = pairwise(np.logical_and, is_word) & pairwise(
        np.logical_or, is_shorter
    )
    is_candidate &= pairwise(np.not_equal, tiles["block"]) | (
        on_diagonal & ~np.eye(is_word.shape[1], dtype=bool)
    )

    positions = np.arange(length)[:, None, None]
    prefix_length = common_prefix_length(
        code_points[tiles["end"] - tiles["size"] + positions]
    )
    suffix_length = common_prefix_length(code_points[tiles["end"] - 1 - positions])
    in_bucket_range = (tiles["low"][:, :, None] <= prefix_length) & (
        prefix_length < tiles["high"][:, :, None]
    )
    return (
        is_candidate
        & in_bucket_range
        & (prefix_length + suffix_length >= pairwise(np.maximum, tiles["size"] - 1))
    )
