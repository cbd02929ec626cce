"""Parse CSV files of any size into records and fields in parallel, including quoted fields with embedded newlines.

Outside quotes, any CR or LF terminates a record. Inside quotes, all characters are preserved. A quote is treated as an
opening quote only at the start of a field.

A task that starts mid-file can't know whether it is inside quotes, so each line is scanned under both initial quote
states. Each line, and therefore each block of lines, is a state transition that preserves the state, toggles it or
resets it to a fixed value. Composing these transitions in file order gives each block's actual initial state. Lines
that belong to the same record under both states are merged map-side to reduce the shuffle. None of this is needed for
files in which no line has an unclosed quote.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    is_valid_utf8,
    lag,
    last,
    lead,
    length,
    lit,
    max_by,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillwatch.operators.joins import lookup
from tillwatch.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize
from tillwatch.sources.shipping import ship_package

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
_RECORD_PATTERN = f"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}"
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN}[,\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
# Maps each quote state column to whether it assumes the line or block starts inside quotes.
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}


def has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _raise_if(condition: Column, message: str, value: Column) -> Column:
    """Raise an error prefixed with the row's file path if ``condition`` is true; otherwise return ``value``."""
    return when(condition, raise_error(concat_ws(" ", "path", lit(message)))).otherwise(
        value
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the per-row ends-in-quotes flags ``if_outside`` and ``if_inside`` to cumulative states over ``window``."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggle_count = F.sum(expr("int(if_outside AND NOT if_inside)")).over(running_window)
    last_reset = last(
        expr("if(if_outside = if_inside, int(if_inside) + flips, NULL)"),
        ignorenulls=True,
    ).over(running_window)
    end_states = {
        state: expr(f"(coalesce(forced, {int(in_quotes)}) + flips) % 2 = 1")
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    return (
        transitions.withColumn("flips", toggle_count)
        .withColumn("forced", last_reset)
        .withColumns(end_states)
        .drop("flips", "forced")
    )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at file and block boundaries so that each contains lines from a single block."""
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("path", "block")
            )
        )
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def _scan_block_quote_states(
    batches: Iterator[pa.RecordBatch], line_end: bytes
) -> Iterator[pa.RecordBatch]:
    """Apply the ``_propagate_quote_state`` logic to each block's lines, keeping only scan state between batches."""
    current_block = None
    for lines in _split_batches_by_block(batches):
        if (
            block_key := (lines["path"][0].as_py(), lines["block"][0].as_py())
        ) != current_block:
            current_block = block_key
            in_quotes = dict(_INITIAL_QUOTE_STATES)
            last_start = dict.fromkeys(_INITIAL_QUOTE_STATES, -1)
        row_ids, if_outside, if_inside = (
            np.asarray(lines[name]) for name in ("row", *_INITIAL_QUOTE_STATES)
        )
        toggle_count = np.cumsum(if_outside & ~if_inside)
        last_reset_idx = np.maximum.accumulate(
            np.where(if_outside == if_inside, np.arange(len(row_ids)), -1)
        )
        end_states, record_starts = {}, {}
        for state in _INITIAL_QUOTE_STATES:
            end_states[state] = (
                np.where(
                    last_reset_idx < 0,
                    in_quotes[state],
                    (if_inside + toggle_count)[last_reset_idx],
                )
                + toggle_count
            ) % 2 == 1
            record_starts[state] = np.maximum.accumulate(
                np.where(
                    np.append(in_quotes[state], end_states[state][:-1]),
                    last_start[state],
                    row_ids,
                )
            )
            in_quotes[state], last_start[state] = (
                end_states[state][-1],
                record_starts[state][-1],
            )
        record_continues = end_states["if_outside"] & end_states["if_inside"]
        offsets = np.flatnonzero(
            np.concatenate([[True], ~record_continues[:-1], [True]])
        )
        first_idx, last_idx = offsets[:-1], offsets[1:] - 1
        line_groups = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), lines["value"]
        )
        yield pa.record_batch(
            {
                "value": pc.binary_join(
                    line_groups, pa.scalar(line_end, lines["value"].type)
                )
            }
            | {name: lines[name].take(first_idx) for name in ("path", "block", "row")}
            | {state: end_states[state][last_idx] for state in _INITIAL_QUOTE_STATES}
            | {
                f"began_{state}": pa.array(
                    record_starts[state][last_idx],
                    mask=record_starts[state][last_idx] < 0,
                )
                for state in _INITIAL_QUOTE_STATES
            }
        )


def _scan_both_quote_states(lines: DataFrame, line_end: str) -> DataFrame:
    """Compute each line's ending quote state and its record's start row within the block, for both initial states.

    A line that ends inside quotes under both states is merged with the next line if they are in the same batch.
    """
    ship_package(lines.sparkSession)
    end_states = {
        state: has_unclosed_quote(concat(lit('"' * in_quotes), "value"))
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    # Pass the text to Arrow as binary because it hasn't been validated as UTF-8 yet.
    transitions = lines.withColumns(end_states).withColumn(
        "value", col("value").cast("binary")
    )
    state_fields = [
        *(f"{state} boolean" for state in _INITIAL_QUOTE_STATES),
        *(f"began_{state} long" for state in _INITIAL_QUOTE_STATES),
    ]
    schema = ", ".join(
        ["value binary, path string, block long, row long", *state_fields]
    )
    scanned_lines = transitions.mapInArrow(
        lambda batches: _scan_block_quote_states(batches, line_end.encode()), schema
    )
    return scanned_lines.withColumn("value", col("value").cast("string"))


def _record_start() -> Column:
    start_row = expr("if(entered_inside, began_if_inside, began_if_outside)")
    return when(start_row.isNotNull(), struct("block", start_row.alias("row")))


def _entries(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``entered_inside``) and the last record start in preceding blocks."""
    file_window = Window.partitionBy("path").orderBy("block")
    last_line_aggs = [
        max_by(name, "row").alias(name)
        for state in _INITIAL_QUOTE_STATES
        for name in (state, f"began_{state}")
    ]
    unclosed_at_eof = col("if_outside") & lead("block").over(file_window).isNull()
    starts_in_quotes = _raise_if(
        unclosed_at_eof,
        "ends inside quotes",
        lag("if_outside", default=False).over(file_window),
    )
    previous_start = F.max(_record_start()).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = _propagate_quote_state(
        lines.groupBy("path", "block").agg(*last_line_aggs), file_window
    ).withColumn("entered_inside", starts_in_quotes)
    return blocks.select(
        "path", "block", "entered_inside", previous_start.alias("earlier_start")
    )


def merge_multiline_records(lines: DataFrame, line_end: str) -> DataFrame:
    """Reassemble records split at quoted newlines, given lines with ``value``, ``path``, ``block`` and ``row``.

    The input must keep its scan partitioning and order: each block in a single task, with its lines in sequence.
    """
    scanned_lines = materialize(
        _scan_both_quote_states(lines, line_end), "lines", **COMPACT_PARQUET_OPTIONS
    )
    resolved_lines = (
        lookup(scanned_lines, broadcast(_entries(scanned_lines)), ["path", "block"])
        .withColumn("start", coalesce(_record_start(), "earlier_start"))
        .withColumn(
            "is_part",
            expr(
                "start != struct(block, row) OR if(entered_inside, if_inside, if_outside)"
            ),
        )
    )
    merged_value = array_join(
        sort_array(collect_list(struct("block", "row", "value")))["value"], line_end
    )
    merged_records = (
        resolved_lines.where("is_part")
        .groupBy("path", "start")
        .agg(merged_value.alias("value"))
    )
    return (
        resolved_lines.where("NOT is_part")
        .select(lines.columns)
        .unionByName(merged_records.select("value", "path", "start.*"))
    )


def _parse_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. An unquoted empty field becomes null."""
    quoted_text = regexp_extract(field, f'^"({_QUOTED_CONTENT_PATTERN})', 1)
    unquoted = concat(
        replace(quoted_text, lit('""'), lit('"')),
        substr(field, length(quoted_text) + 3),
    )
    return when(field.startswith('"'), unquoted).when(field != "", field)


def records(lines: DataFrame, header: str, column_names: Sequence[str]) -> DataFrame:
    """Parse lines that start outside quotes into the named columns, plus a ``file_position`` sort key.

    Blank records and records equal to ``header`` are skipped. Malformed input fails the job rather than losing data.
    """
    line = btrim("value", lit("\r\n"))
    record = col("record")
    fields = col("fields")
    num_columns = len(column_names)
    split_records = regexp_extract_all(line, lit(_RECORD_PATTERN), 0)
    line_records = when(
        line.contains("\r") | line.contains("\n"), split_records
    ).otherwise(array(line))
    line_records = _raise_if(
        has_unclosed_quote(line), "has a line that ends inside quotes", line_records
    )
    line_records = _raise_if(~is_valid_utf8("value"), "isn't UTF-8", line_records)
    parsed_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _parse_field,
    )
    has_extra_fields = expr(
        f"size(fields) > {num_columns} AND concat_ws('', slice(fields, {num_columns + 1}, size(fields))) != ''"
    )
    value_exprs = (
        f"if(is_plain AND get(values, {i}) = '', NULL, get(values, {i}))"
        for i in range(num_columns)
    )
    return (
        lines.select(
            "path", "block", "row", posexplode(line_records).alias("part", "record")
        )
        .where((btrim(record, lit(" \t")) != "") & (record != header))
        .withColumn("is_plain", ~record.contains('"'))
        .withColumn(
            "fields", when(col("is_plain"), split(record, ",")).otherwise(parsed_fields)
        )
        # The single-element explode blocks predicate pushdown, which would reparse the record for each value filter.
        .withColumn(
            "values",
            explode(
                array(
                    _raise_if(
                        has_extra_fields, "has more fields than its header", fields
                    )
                )
            ),
        )
        .selectExpr(*value_exprs, "struct(path, block, row, part)")
        .toDF(*column_names, "file_position")
    )
