"""Array functions that Spark lacks, composed from built-in expressions so that they run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from yieldmap.functions.evaluation import let

BinaryOperator = Callable[[Column, Column], Column]

_SCAN_BLOCK_SIZE = 256


def in_blocks(array: Column) -> Column:
    """Split the array into fixed-size blocks, so that work which is quadratic per block stays linear overall."""
    block_starts = sequence(
        lit(1), greatest(size(array), lit(1)), lit(_SCAN_BLOCK_SIZE)
    )
    return transform(
        block_starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
    )


def prefix_scan(values: Column, op: BinaryOperator = lambda acc, x: acc + x) -> Column:
    """Return the inclusive prefix scan of a non-negative integer array under the associative ``op`` (sum by default).

    Appending to an array copies it, so the scan has two levels: over the block totals, then within each block.
    """

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(blocks, lambda block: aggregate(block, lit(0), op))
        offsets = F.slice(_scan_left(block_totals, lit(0), op), 1, size(blocks))
        scanned = zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                _scan_left(block, offset, op), 2, _SCAN_BLOCK_SIZE
            ),
        )
        return flatten(scanned)

    return let(let(values, in_blocks), scan_blocks)


def _scan_left(values: Column, initial: Column, op: BinaryOperator) -> Column:
    """Return ``initial`` followed by the accumulated result after each value."""

    def append_result(acc: Column, value: Column) -> Column:
        return array_append(acc, op(element_at(acc, -1), value))

    return aggregate(values, F.array(initial), append_result)
