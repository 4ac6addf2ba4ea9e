"""Array expressions that scale near-linearly with document length, using only built-in SQL functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    sequence,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from quern.operators.bounded import array_literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination inside lambdas."""
    return aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, body)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes over the array."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return let(values, scan)


def count_at_most(points: Sequence[int], value: Column) -> Column:
    """Count the sorted ``points`` that are less than or equal to ``value``, using binary search."""
    points_array = array_literal(list(points), "array<bigint>")
    steps = array_literal(
        [2**level for level in reversed(range(len(points).bit_length()))], "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(
            get(points_array, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def merge_ranges(ranges: Column) -> Column:
    """Sort structs whose leading fields are (start, end) and merge overlapping or adjacent ranges.

    A merged range takes its remaining fields from the first range in the group.
    """

    def merge(sorted_ranges: Column, max_ends: Column) -> Column:
        start_markers = transform(
            sorted_ranges,
            lambda r, i: when((i == 0) | (r["start"] > get(max_ends, i - 1)), i),
        )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first_index: Column, n: Column) -> Column:
                last_index = coalesce(get(group_starts, n + 1), size(sorted_ranges)) - 1
                return get(sorted_ranges, first_index).withField(
                    "end", get(max_ends, last_index)
                )

            return transform(group_starts, merge_group)

        return let(F.filter(start_markers, lambda i: i.isNotNull()), merge_groups)

    def merge_sorted(sorted_ranges: Column) -> Column:
        return let(
            prefix_scan(sorted_ranges["end"], greatest),
            lambda max_ends: merge(sorted_ranges, max_ends),
        )

    return let(sort_array(ranges), merge_sorted)


def replace_ranges(
    text: Column, ranges: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted, disjoint code-point ``ranges`` in ``text`` with ``replacement(range)``."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            stop = coalesce(get(ranges, i + 1)["start"] * 4, length(utf32_bytes))
            gap_bytes = substr(utf32_bytes, span["end"] * 4 + 1, stop - span["end"] * 4)
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte-order mark.
            padded_gap = decode(concat(encode(lit(" "), "UTF-32"), gap_bytes), "UTF-32")
            return concat(replacement(span), substr(padded_gap, lit(2)))

        return concat(
            left(text, ranges[0]["start"]),
            array_join(transform(ranges, build_segment), ""),
        )

    # UTF-32 uses four bytes per code point, so a range can be located without scanning from the start.
    return when(size(ranges) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )
