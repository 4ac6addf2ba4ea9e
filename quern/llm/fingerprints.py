"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs) in SQL functions.

Each paragraph digest is inserted into three cells. A cell stores a count, the XOR of its digests and the XOR of
their checksums (Goodrich and Mitzenmacher, 2011). Subtracting two sketches cancels the shared paragraphs. The
difference is decoded by peeling: a pure cell holds exactly one digest, and removing that digest can make other
cells pure. If peeling stalls, the difference exceeded the sketch's capacity, and both texts are sketched again
with four times as many cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    length,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from quern.llm.expressions import let
from quern.llm.rows import with_struct_fields

NUM_TABLES = 3
STORED_WIDTH = 8
GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 13
_LOW_32_MASK = 2**32 - 1


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 hashes of the trimmed, non-blank lines. Null text yields an empty array."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: trim(line, lit(" \t\r"))
    )
    return array_distinct(
        transform(F.filter(lines, lambda line: line != ""), lambda line: xxhash64(line))
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 16)


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checksums")
    )


def _add_to_cell(
    cell: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return _cell(
        cell["count"] + count,
        cell["digests"].bitwiseXOR(digests),
        cell["checksums"].bitwiseXOR(checksums),
    )


def _subtract_sketches(left: Column, right: Column) -> Column:
    return zip_with(
        left,
        right,
        lambda a, b: _add_to_cell(a, -b["count"], b["digests"], b["checksums"]),
    )


def _build_sketch(
    digests: Column, width: Column, subtract_start: Column | None = None
) -> Column:
    """Build three tables of ``width`` cells each. Digests at or after index ``subtract_start`` are subtracted.

    Packed (cell, digest index) entries are grouped by cell by sorting them together with one sentinel per cell.
    """
    zero = lit(0).cast("bigint")

    def pack_entries(digest: Column, i: Column) -> Column:
        cell_indices = [
            table * width + pmod(xxhash64(digest, width + table), width)
            for table in range(NUM_TABLES)
        ]
        return array(
            *(shiftleft(cell_index, 32) + i + 1 for cell_index in cell_indices)
        )

    def add_entry(cell: Column, entry: Column) -> Column:
        index = entry.bitwiseAND(_LOW_32_MASK).cast("int") - 1
        sign = (
            lit(1)
            if subtract_start is None
            else when(index < subtract_start, 1).otherwise(-1)
        )
        return _add_to_cell(cell, sign, digests[index], _checksum(digests[index]))

    def build_cells(entries: Column) -> Column:
        def aggregate_groups(boundaries: Column) -> Column:
            def build_cell(boundary: Column, n: Column) -> Column:
                # Read entries by index, because ``slice`` would copy the whole array for every cell.
                first = boundary + 1
                last = boundaries[n + 1] - 1
                empty_cell = _cell(zero, zero, zero)
                cell = aggregate(
                    sequence(first, last),
                    empty_cell,
                    lambda acc, pos: add_entry(acc, entries[pos]),
                )
                return when(first <= last, cell).otherwise(empty_cell)

            return transform(F.slice(boundaries, 1, size(boundaries) - 1), build_cell)

        positions = sequence(lit(0), size(entries) - 1)
        return let(
            F.filter(positions, lambda pos: entries[pos].bitwiseAND(_LOW_32_MASK) == 0),
            aggregate_groups,
        )

    sentinels = sequence(
        zero, shiftleft(width.cast("bigint") * NUM_TABLES, 32), lit(2**32)
    )
    return let(
        sort_array(concat(sentinels, flatten(transform(digests, pack_entries)))),
        build_cells,
    )


def _peel_state(cells: Column, removed: Column, added: Column, stuck: Column) -> Column:
    return struct(
        cells.alias("cells"),
        removed.alias("removed"),
        added.alias("added"),
        stuck.alias("stuck"),
    )


def _peel_sketch(difference: Column) -> Column:
    """Decode a sketch by removing the digests of all pure cells in each iteration, until no pure cell remains."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksums"] == _checksum(cell["digests"])
        )

    def peel_cells(state: Column, pure_cells: Column) -> Column:
        removed = array_distinct(
            F.filter(pure_cells, lambda cell: cell["count"] > 0)["digests"]
        )
        added = array_distinct(
            F.filter(pure_cells, lambda cell: cell["count"] < 0)["digests"]
        )
        width = (size(state["cells"]) / NUM_TABLES).cast("bigint")

        def apply_step(step: Column) -> Column:
            cells = _subtract_sketches(
                state["cells"],
                _build_sketch(step["both"], step["width"], size(step["removed"])),
            )
            recovered = [
                concat(state[field], step[field]) for field in ("removed", "added")
            ]
            return _peel_state(cells, *recovered, lit(False))

        changed = concat(removed, added).alias("both")
        peel_step = struct(
            removed.alias("removed"),
            added.alias("added"),
            changed,
            width.alias("width"),
        )
        return when(size(pure_cells) > 0, let(peel_step, apply_step)).otherwise(
            state.withField("stuck", lit(True))
        )

    def update_state(state: Column, _: Column) -> Column:
        next_state = let(
            F.filter(state["cells"], is_pure),
            lambda pure_cells: peel_cells(state, pure_cells),
        )
        return when(state["stuck"], state).otherwise(next_state)

    def decode(cells: Column) -> Column:
        # A sketch with spare capacity empties in a few iterations. One that needs more is treated as too small.
        steps = sequence(lit(1), 2 * length(F.bin(size(cells))))
        no_digests = array().cast("array<bigint>")
        return aggregate(
            steps, _peel_state(cells, no_digests, no_digests, lit(False)), update_state
        )

    return let(difference, decode)


def _is_decoded(state: Column) -> Column:
    return forall(
        state["cells"],
        lambda c: (c["count"] == 0) & (c["digests"] == 0) & (c["checksums"] == 0),
    )


def fingerprint(text: Column) -> Column:
    """Return a text's sketch as 24 comma-separated hex count:digests:checksums cells. Paragraph order is ignored."""

    def format_cell(cell: Column) -> Column:
        return concat_ws(
            ":", *(F.hex(cell[field]) for field in ("count", "digests", "checksums"))
        )

    cells = let(
        paragraph_digests(text),
        lambda digests: _build_sketch(digests, lit(STORED_WIDTH).cast("bigint")),
    )
    return lower(array_join(transform(cells, format_cell), ","))


def _parse_fingerprint(printed: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _cell(*(conv(fields[n], 16, -10).cast("bigint") for n in range(3)))

    return transform(
        transform(split(printed, ","), lambda cell: split(cell, ":")), parse_cell
    )


def paragraph_changes(
    old_fingerprint: Column, new_fingerprint: Column, old_text: Column, new_text: Column
) -> Column:
    """Diff two fingerprints and return a (removed, added, likeness, cells) struct.

    ``removed`` and ``added`` are sorted paragraph digests, ``likeness`` is the Jaccard similarity of the paragraph
    sets (1 if both are empty), and ``cells`` is the size of the sketch that decoded successfully. The texts are
    read only if the fingerprints are too small to decode the difference.
    """

    def try_decode(acc: Column, width: Column) -> Column:
        def sketch_text(text: Column) -> Column:
            return let(
                paragraph_digests(text), lambda digests: _build_sketch(digests, width)
            )

        stored = transform(array(old_fingerprint, new_fingerprint), _parse_fingerprint)
        sketches = when(width == STORED_WIDTH, stored).otherwise(
            transform(array(old_text, new_text), sketch_text)
        )
        peeled = _peel_sketch(
            let(sketches, lambda pair: _subtract_sketches(pair[0], pair[1]))
        )
        return coalesce(
            acc,
            let(
                peeled,
                lambda result: when(_is_decoded(result), summarise_changes(result)),
            ),
        )

    def summarise_changes(result: Column) -> Column:
        counts = transform(
            split(old_fingerprint, ","),
            lambda cell: conv(substring_index(cell, ":", 1), 16, 10),
        )
        old_count = (
            aggregate(
                counts, lit(0.0), lambda total, count: total + count.cast("double")
            )
            / NUM_TABLES
        )
        jaccard = try_divide(
            old_count - size(result["removed"]), old_count + size(result["added"])
        )
        return struct(
            sort_array(result["removed"]).alias("removed"),
            sort_array(result["added"]).alias("added"),
            coalesce(jaccard, lit(1.0)).alias("likeness"),
            size(result["cells"]).alias("cells"),
        )

    widths = array(
        *(
            lit(STORED_WIDTH * GROWTH_FACTOR**n).cast("bigint")
            for n in range(_MAX_ATTEMPTS)
        )
    )
    null_result = lit(None).cast(
        "struct<removed:array<bigint>,added:array<bigint>,likeness:double,cells:int>"
    )
    return aggregate(widths, null_result, try_decode)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of the full text, without a shuffle. Null, empty and blank texts get the same value."""
    return with_struct_fields(
        docs, struct(fingerprint(col("text")).alias("fingerprint"))
    )


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Add ``fingerprint``, plus V_fingerprint and V_changes (the diff from ``text`` to V) for each text column V.

    See `paragraph_changes` for the diff schema. A null version is treated as empty, and duplicate paragraphs
    count once.
    """
    result_df = with_fingerprint(docs)
    for version_col in version_cols:
        fingerprint_col = f"{version_col}_fingerprint"
        result_df = with_struct_fields(
            result_df, struct(fingerprint(col(version_col)).alias(fingerprint_col))
        )
        changes = paragraph_changes(
            col("fingerprint"), col(fingerprint_col), col("text"), col(version_col)
        )
        result_df = with_struct_fields(
            result_df, struct(changes.alias(f"{version_col}_changes"))
        )
    return result_df
