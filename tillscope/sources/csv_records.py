"""Record boundary detection for multiline CSV files, with each file distributed evenly across tasks.

A line continues a record if it starts inside a quoted field. Its quote state at the end depends only on its text and
its start state, so each block of lines is evaluated for both possible start states. The actual start state is then
resolved from the preceding blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    get,
    last,
    left,
    length,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.delimited import QUOTED_PART_PATTERN
from tillscope.scaling.joins import lookup_table, get_shuffle_partitions
from tillscope.scaling.scratch import materialize_as_table

OUTSIDE, INSIDE = STATES = 0, 1
# A block is at most 2**13 consecutive lines of one split.
BLOCK, BLOCK_LOG2 = ["split", "block"], 13
# A quote opens a quoted field only as its first character. In an unquoted field, such as 5" tube, it is a literal.
COMPLETE_FIELD_PATTERN = rf'(?:{QUOTED_PART_PATTERN}|(?!")[^,]*+)'
COMPLETE_RECORD_PATTERN = (
    rf"\A{COMPLETE_FIELD_PATTERN}(?:,{COMPLETE_FIELD_PATTERN})*+\r?\z"
)
UNTERMINATED_RECORD_PATTERN = (
    rf'\A(?:{COMPLETE_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'
)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted field, assuming that it starts a record."""
    return line.contains('"') & line.rlike(UNTERMINATED_RECORD_PATTERN)


def _is_blank() -> Column:
    return col("line").isin("", "\r")


def _strip_line_ending(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _end_states(line: Column) -> Column:
    """Return the line's end state for each possible start state in `STATES`."""
    stays_inside = ~line.contains('"') | concat(lit('"'), line).rlike(
        UNTERMINATED_RECORD_PATTERN
    )
    return array(has_unclosed_quote(line), stays_inside).cast("array<int>")


def _with_start_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Derive each transition's `starts` from the preceding `ends`, one per possible initial state of the window.

    A transition preserves the state, flips it, or resets it to a fixed value, so only the flips since the most
    recent reset matter.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    ends = col("ends")
    with_flips = transitions.withColumn(
        "flips", count_if(ends[OUTSIDE] == INSIDE).over(preceding)
    )
    flips_at_reset = last(
        when(ends[OUTSIDE] == ends[INSIDE], col("flips")), ignorenulls=True
    ).over(preceding)
    starts = (
        ((col("flips") + coalesce(flips_at_reset, lit(state))) % 2).cast("int")
        for state in STATES
    )
    return with_flips.withColumn("starts", array(*starts)).drop("flips")


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Materialize the lines and tag each with its record's `row_seq` and `starts_inside`/`ends_inside` quote flags."""
    block_window = Window.partitionBy(*BLOCK).orderBy("place")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block = shiftright("place", BLOCK_LOG2).alias("block")
    transitions = lines.select(
        "split", block, "place", "line", _end_states(col("line")).alias("ends")
    )
    # Limit each task to roughly one split's worth of lines, regardless of file size.
    num_partitions = max(get_shuffle_partitions(lines), lines.rdd.getNumPartitions())
    transitions = _with_start_states(
        transitions.repartition(num_partitions, *BLOCK), block_window
    )
    starts = [col("starts")[state] for state in STATES]
    record_counts = array(
        *(
            count_if((start == OUTSIDE) & ~_is_blank()).over(running_window)
            for start in starts
        )
    )
    ends = array(*(get("ends", start) for start in starts))
    line_states = materialize_as_table(
        transitions.withColumns({"records": record_counts, "ends": ends})
    )

    file_window = Window.partitionBy("split.file_path").orderBy(*BLOCK)
    state = col("state")
    blocks = line_states.groupBy(*BLOCK).agg(
        *(max_by(name, "place").alias(name) for name in ("records", "ends"))
    )
    blocks = _with_start_states(blocks, file_window).withColumn(
        "state", starts[OUTSIDE]
    )
    record_count = get("records", state)
    blocks = blocks.withColumn(
        "before",
        F.sum(record_count).over(Window.partitionBy("split").orderBy("block"))
        - record_count,
    )
    row_seq = when(
        record_count > 0, struct("split", (col("before") + record_count).alias("place"))
    )
    previous_row_seq = last(row_seq, ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_starts = lookup_table(
        blocks.select(*BLOCK, "state", "before", previous_row_seq.alias("carried"))
    )
    return line_states.join(block_starts, BLOCK).select(
        "split",
        "place",
        "line",
        coalesce(row_seq, "carried").alias("row_seq"),
        (get("starts", state) == INSIDE).alias("starts_inside"),
        (get("ends", state) == INSIDE).alias("ends_inside"),
    )


def reassemble_records(lines: DataFrame) -> DataFrame | None:
    """Return each data `record` with a `row_seq` struct of its `split` and its position (`place`) in that split.

    `lines` must have the columns `line`, `split` (`file_path`, `file_block_start`) and an ascending `place`. Blank
    lines between records are skipped. Returns None if a quoted field is unterminated or has text after its closing
    quote, or if the files do not all start with the same header line.
    """
    lines = _assign_lines_to_records(lines)
    line = col("line")
    starts_inside = col("starts_inside")
    ends_inside = col("ends_inside")
    is_header = (
        (col("row_seq.split.file_block_start") == 0)
        & (col("row_seq.place") == 1)
        & ~_is_blank()
    )
    balanced_line = concat_ws(
        "", when(starts_inside, '"'), line, when(ends_inside, '"')
    )
    header_hash = when(is_header, xxhash64(_strip_line_ending(line)))
    is_well_formed = lines.agg(
        (
            count_if(
                (line.contains('"') & ~balanced_line.rlike(COMPLETE_RECORD_PATTERN))
                | (is_header & ends_inside)
            )
            == 0
        )
        & (count_if(starts_inside) == count_if(ends_inside))
        & (F.min(header_hash) == F.max(header_hash))
    ).first()[0]
    if not is_well_formed:
        return None

    body = lines.filter(~is_header)
    single_line_records = body.filter(
        ~starts_inside & ~ends_inside & ~_is_blank()
    ).select("row_seq", line.alias("record"))
    sorted_lines = sort_array(
        collect_list(struct("split.file_block_start", "place", "line"))
    )["line"]
    lines_by_record = body.filter(starts_inside | ends_inside).groupBy("row_seq")
    multiline_records = lines_by_record.agg(
        array_join(sorted_lines, "\n").alias("record")
    )
    return single_line_records.unionByName(multiline_records).withColumn(
        "record", _strip_line_ending(col("record"))
    )
