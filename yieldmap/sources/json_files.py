"""Parallel reader for JSON files of any size: JSON Lines, a single array or pretty-printed objects.

Whether a comma separates two values depends on all preceding content in the file, so files are read in three steps:

1. Spark's text reader splits byte ranges on opening braces. Each task concatenates its fragments into chunks and
   summarises each chunk's effect on the parser state: whether it enters or leaves a string, and the change in
   nesting depth, computed both for a start outside a string and for a start inside one.
2. Cumulative sums over these summaries (one small row per chunk) give each chunk's initial parser state.
3. Each chunk is split independently. Only values that span chunk boundaries are shuffled for reassembly.

One missing quote or bracket invalidates every later state and would turn the rest of the file into a single value.
The sums detect such corruption. If each value starts a line, the file is then split by indentation, which is stateless.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    first,
    last,
    lead,
    lit,
    nth_value,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from yieldmap.operators.joins import broadcast_if_small
from yieldmap.workspace import materialise, stored

# Returns ``source_file`` and ``value``, a string expected to hold one JSON document.
ValueReader = Callable[[SparkSession, str | list[str]], DataFrame]

CHUNK_BYTES = 1 << 20
EMPTY_LIST = "[]"

_WHITESPACE = " \t\r\n"
# Both nesting depths are packed into one integer: braces in the low 32 bits, square brackets in the high 32 bits.
_ARRAY_DEPTH_UNIT = 1 << 32
_DEPTH_DELTAS = np.zeros(256, np.int64)
_DEPTH_DELTAS[list(b"{}[]")] = 1, -1, _ARRAY_DEPTH_UNIT, -_ARRAY_DEPTH_UNIT
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'{}[],"'))
# A newline with no punctuation on either side, which cannot occur within a single JSON document.
_BARE_NEWLINE_PATTERN = rb"\n(?<=[^\n\[{,:]\n)\n*"
_INDENTED_START_PATTERN = r'^(\[[ \t\r]*\n|\{[ \t\r]*\n[ \t]+")'
# Captures the indent of an array's first element, unless its members share that indent and would look like elements.
_FIRST_INDENT_PATTERN = r"^\[\s*\n([ \t]*)(?![{\[][ \t\r]*\n\1\S)\S"
_CHUNK_KEY = ["source_file", "range_start", "serial"]
_SUMMARY_SCHEMA = (
    "source_file string, range_start long, serial long, data binary, start string, closes_file boolean, "
    "quotes long, steps_outside long, steps_inside long, torn_outside boolean, torn_inside boolean, "
    "has_bare_break boolean, ends_with_bare_break boolean"
)
_PART_SCHEMA = "source_file string, chunk_no long, part_no long, value_no long, is_seam boolean, data binary"


def read_json_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read non-blank lines in a single scan. A carriage return is JSON whitespace, not a line separator."""
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("source_file"), "value"
    ).filter(col("value").rlike(r"\S"))


def read_json_documents(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read values like ``read_json_values``, exploding each page of documents into one row per element.

    A page is a complete array that starts with an object, such as an API response saved on one line. Elements keep
    their original text and share the page's ``value_no``. A malformed page stays one value so it can be quarantined.
    """
    value = col("value")
    elements = arrow_udf(_split_pages, "array<string>")(
        when(value.rlike(r"^\[\s*\{"), value)
    )
    return read_json_values(spark, paths).withColumn(
        "value", explode_outer(coalesce(elements, array(value)))
    )


def read_json_values(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each file's JSON values, in any layout, with a 1-based ``value_no``.

    If an array is truncated or has trailing text, its complete values still load, and the malformed text around them
    is returned as an extra row with a null ``value_no``. A malformed value does not affect others as long as every
    value starts a line. In a single-line array its end cannot be detected, so it absorbs all subsequent values.
    """
    values_df, frames_df = split_json_files(spark, paths)
    malformed_df = frames_df.filter(col("frame") != EMPTY_LIST).withColumnRenamed(
        "frame", "value"
    )
    return values_df.unionByName(malformed_df, allowMissingColumns=True)


def split_json_files(
    spark: SparkSession, paths: str | list[str], unwrap: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the values (``source_file``, ``value_no``, ``value``) and the ``frame`` of each file that wraps them.

    The layout is detected from the content. A single array is split into elements, pretty-printed objects into objects,
    and anything else into lines. With ``unwrap``, a single object is split into the elements of its top-level arrays.
    A frame is the file's text with those elements removed. Each value and each frame must fit in a single task.
    """
    fragments_df = spark.read.text(paths, lineSep="{", recursiveFileLookup=True).select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    chunks_df = materialise(fragments_df.mapInArrow(_summarise_chunks, _SUMMARY_SCHEMA))
    states_df = broadcast_if_small(
        stored(_compute_chunk_start_states(chunks_df, unwrap), "chunk-states")
    )
    parts_df = stored(
        chunks_df.select(*_CHUNK_KEY, "data")
        .join(states_df, _CHUNK_KEY)
        .mapInArrow(_split_chunks, _PART_SCHEMA),
        "json-parts",
    )

    numbered_df = _renumber_parts_per_file(parts_df)
    boundary_parts = numbered_df.filter("is_seam").groupBy("source_file", "part_no")
    boundary_parts = boundary_parts.agg(
        F.max("value_no").alias("value_no"),
        _concat_ordered_text("chunk_no").alias("text"),
    )
    assembled_df = (
        numbered_df.filter(~col("is_seam"))
        .select(boundary_parts.columns)
        .unionByName(boundary_parts)
    )
    assembled_df = assembled_df.withColumn(
        "text", btrim("text", lit(_WHITESPACE))
    ).filter(col("text") != "")
    is_value = col("value_no").isNotNull()
    values_df = assembled_df.filter(is_value).select(
        "source_file", "value_no", col("text").alias("value")
    )
    return values_df, assembled_df.filter(~is_value).groupBy("source_file").agg(
        _concat_ordered_text("part_no").alias("frame")
    )


def _compute_chunk_start_states(chunks_df: DataFrame, unwrap: bool) -> DataFrame:
    """Compute each chunk's ``chunk_no``, initial parser state (``in_string``, ``depth``) and file ``layout``.

    For a corrupt file, ``margin`` holds the indentation of its values, if one can be detected.
    """
    ordered_window = Window.partitionBy("source_file").orderBy("range_start", "serial")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_next_chunk = lead("serial").over(ordered_window).isNotNull()
    scanned_df = chunks_df.withColumns(
        {
            "chunk_no": row_number().over(ordered_window),
            "in_string": (F.sum("quotes").over(running_window) - col("quotes")) % 2
            == 1,
            "start": first(nullif("start", lit("")), ignorenulls=True).over(
                file_window
            ),
            "second_start": nth_value("start", 2).over(file_window),
            "is_one_text": ~F.max(
                col("has_bare_break") | col("ends_with_bare_break") & has_next_chunk
            ).over(file_window),
        }
    )
    start = col("start")
    depth_delta = when(col("in_string"), col("steps_inside")).otherwise(
        col("steps_outside")
    )
    spans_lines = col("is_one_text") | start.rlike(_INDENTED_START_PATTERN)
    layout = (
        when(start.startswith("[") & spans_lines, "array")
        .when(start.startswith("{") & col("is_one_text") & lit(unwrap), "wrapped")
        .when(start.rlike(_INDENTED_START_PATTERN), "objects")
        .when(
            start.startswith("{")
            & col("is_one_text")
            & (F.sum(depth_delta).over(file_window) == 0),
            "objects",
        )
        .otherwise("lines")
    )
    depth = F.sum(depth_delta).over(running_window) - depth_delta
    has_unterminated_string = when(col("in_string"), col("torn_inside")).otherwise(
        col("torn_outside")
    )
    is_unbalanced = (F.sum(depth_delta).over(file_window) != 0) & last(
        "closes_file"
    ).over(file_window)
    margin = when(
        F.max(has_unterminated_string).over(file_window) | is_unbalanced,
        _detect_indent(start, col("second_start")),
    )
    state_columns = {"depth": depth, "layout": layout, "margin": margin}
    return scanned_df.withColumns(state_columns).select(
        *_CHUNK_KEY, "chunk_no", "in_string", *state_columns
    )


def _detect_indent(start: Column, second_start: Column) -> Column:
    """Return the indentation of a file's values, or null if they do not start on their own lines."""
    file_prefix = when(start.contains("{"), start).otherwise(
        concat(start, second_start)
    )
    array_indent = when(
        file_prefix.rlike(_FIRST_INDENT_PATTERN),
        regexp_extract(file_prefix, _FIRST_INDENT_PATTERN, 1),
    )
    return when(start.startswith("["), array_indent).when(
        start.rlike(_INDENTED_START_PATTERN), ""
    )


def _renumber_parts_per_file(parts: DataFrame) -> DataFrame:
    """Convert chunk-local numbering to file-level numbering. Part 0 gets the number of the part it continues."""
    chunk_key = ["source_file", "chunk_no"]
    number_columns = ["part_no", "value_no"]
    preceding_window = (
        Window.partitionBy("source_file")
        .orderBy("chunk_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = parts.groupBy(*chunk_key).agg(
        *(F.max(name).alias(name) for name in number_columns)
    )
    running_totals = (
        zeroifnull(F.sum(name).over(preceding_window)).alias(f"last_{name}")
        for name in number_columns
    )
    offsets_df = counts_df.select(*chunk_key, *running_totals)
    joined_df = parts.join(
        broadcast_if_small(stored(offsets_df, "chunk-offsets")), chunk_key
    )
    renumbered_columns = {
        name: col(name) + col(f"last_{name}") for name in number_columns
    }
    return joined_df.withColumns(
        {**renumbered_columns, "text": col("data").cast("string")}
    )


def _concat_ordered_text(order: str) -> Column:
    return array_join(sort_array(collect_list(struct(order, "text")))["text"], "")


def _summarise_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group fragments into chunks and yield one summary row per chunk.

    Every chunk but a file's first starts with a brace, so multi-byte characters and escape sequences are never split.
    """
    serials, last_range = count(), None
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["value"]).to_numpy() + 1) // CHUNK_BYTES
        )
        rows = zip(
            *(column.to_pylist() for column in batch.columns),
            chunk_ids.tolist(),
            strict=True,
        )
        for (file, range_start, _), fragments in groupby(
            rows, lambda row: (row[0], row[1], row[3])
        ):
            is_first_chunk = range_start == 0 and (file, range_start) != last_range
            data = b"{" * (not is_first_chunk) + b"{".join(row[2] for row in fragments)
            last_range = (file, range_start)
            chunk = {
                "source_file": file,
                "range_start": range_start,
                "serial": next(serials),
                "data": data,
            }
            yield pa.RecordBatch.from_pylist([chunk | _summarise_chunk(data)])


def _summarise_chunk(data: bytes) -> dict:
    """Summarise a chunk's effect on the parser state. ``torn_*`` flags a newline in a string, which is invalid JSON."""
    positions, chars, odd_quote_parity = _find_structural_chars(data)
    quote_positions = positions[chars == ord('"')]
    compacted = data.translate(None, b" \t\r")
    odd_parity_at_newlines = (
        np.searchsorted(quote_positions, _find_newlines(data)) % 2 == 1
    )
    return {
        "start": data.lstrip()[:80].decode(errors="replace"),
        "closes_file": data.rstrip().endswith((b"\n]", b"\n}")),
        "quotes": len(quote_positions),
        "steps_outside": _DEPTH_DELTAS[chars[~odd_quote_parity]].sum(),
        "steps_inside": _DEPTH_DELTAS[chars[odd_quote_parity]].sum(),
        "torn_outside": bool(odd_parity_at_newlines.any()),
        "torn_inside": not odd_parity_at_newlines.all(),
        "has_bare_break": bool(
            re.search(_BARE_NEWLINE_PATTERN + rb"[^\n\]},:]", compacted)
        ),
        "ends_with_bare_break": bool(
            re.search(_BARE_NEWLINE_PATTERN + rb"\Z", compacted)
        ),
    }


def _find_structural_chars(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, byte value and running quote parity of each bracket, comma and unescaped quote."""
    masked_bytes = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[masked_bytes])
    return (
        positions,
        masked_bytes[positions],
        np.cumsum(masked_bytes[positions] == ord('"')) % 2 == 1,
    )


def _find_newlines(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each chunk into parts. The first continues the previous chunk's last; only values have a ``value_no``."""
    for chunk in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        data = b"\n" * (chunk["chunk_no"] == 1) + chunk["data"]
        if chunk["margin"] is None:
            ends, starts, is_value = _find_split_points(
                data, chunk["layout"], chunk["in_string"], chunk["depth"]
            )
        else:
            ends, starts, is_value = _find_split_points_by_indent(
                data, chunk["layout"], chunk["margin"], chunk["chunk_no"] == 1
            )
        parts = [
            data[start:end]
            for start, end in zip(
                [0, *starts.tolist()], [*ends.tolist(), None], strict=True
            )
        ]
        is_boundary = np.isin(np.arange(len(parts)), [0, len(parts) - 1])
        keep_mask = is_boundary | np.array(
            [bool(part) and not part.isspace() for part in parts]
        )
        is_value = np.append(False, is_value) & keep_mask
        columns = {
            "source_file": pa.repeat(chunk["source_file"], len(parts)),
            "chunk_no": pa.repeat(chunk["chunk_no"], len(parts)),
            "part_no": np.cumsum(keep_mask) - 1,
            "value_no": pa.array(np.cumsum(is_value), mask=~is_value),
            "is_seam": is_boundary,
            "data": pa.array(parts, pa.binary()),
        }
        yield pa.record_batch(columns).filter(keep_mask)


def _split_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [page and _split_page_elements(page) for page in pages.to_pylist()],
        pa.list_(pa.string()),
    )


def _split_page_elements(page: str) -> list[bytes] | None:
    try:
        json.loads(page, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None
    data = page.encode()
    ends, starts, _ = _find_split_points(data, "array", in_string=False, depth=0)
    return [
        data[start:end].strip()
        for start, end in zip(starts[:-1], ends[1:], strict=True)
    ]


def _find_split_points(
    data: bytes, layout: str, in_string: bool, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each split point, return the previous part's end, the next part's start and whether the next is a value."""
    if layout == "lines":
        newlines = _find_newlines(data)
        return newlines, newlines + 1, np.ones(len(newlines), bool)
    positions, chars, odd_quote_parity = _find_structural_chars(data)
    positions, chars = (
        positions[odd_quote_parity == in_string],
        chars[odd_quote_parity == in_string],
    )
    depth_after = depth + np.cumsum(_DEPTH_DELTAS[chars])
    if layout == "objects":
        is_open = (chars == ord("{")) & (depth_after == 1)
        is_close = (chars == ord("}")) & (depth_after == 0)
        split_points = (positions + is_close)[is_open | is_close]
        return split_points, split_points, np.ones(len(split_points), bool)
    element_depth = _ARRAY_DEPTH_UNIT + (layout == "wrapped")
    is_open, is_separator = (
        (chars == ord(char)) & (depth_after == element_depth) for char in "[,"
    )
    is_close = (chars == ord("]")) & (depth_after == element_depth - _ARRAY_DEPTH_UNIT)
    is_split_point = is_open | is_separator | is_close
    return (
        (positions + is_open)[is_split_point],
        (positions + ~is_close)[is_split_point],
        ~is_close[is_split_point],
    )


def _find_split_points_by_indent(
    data: bytes, layout: str, margin: str, is_first_chunk: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find split points like ``_find_split_points``, using only indentation.

    The end of a chunk is treated as the opening brace that starts the next chunk.
    """
    next_value_pattern = rb"\n%b(?:(?=[^\s\]}]|\Z)|\}(?=\{|\Z))" % margin.encode()
    pattern = re.compile(
        rb"\n(?=(?P<closing>\])\s*\Z)|" + next_value_pattern
        if layout == "array"
        else next_value_pattern
    )
    matches = list(
        pattern.finditer(
            data, data.index(b"[") if is_first_chunk and layout == "array" else 0
        )
    )
    starts = [0, *(match.end() for match in matches)]
    ends = [
        start + len(data[start:end].rstrip().removesuffix(b","))
        for start, end in pairwise(starts)
    ]
    return (
        np.array(ends, int),
        np.array(starts[1:], int),
        np.array([match.lastgroup is None for match in matches], bool),
    )
