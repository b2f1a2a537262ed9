"""Preserve line breaks inside quoted fields when a file is read in splits.

A task cannot tell whether its split starts inside a quoted field, so it tracks the quote state for both cases and
summarizes the split by the end state of each. A prefix scan over these summaries, one row per split, then resolves each
split's actual start state (Ge et al., 2019, "Speculative distributed CSV data parsing for big data analytics").
Only lines that belong to multiline records are shuffled.

Columns suffixed ``0`` assume a start outside quotes, and those suffixed ``1`` assume a start inside quotes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from censario.functions.delimited import ends_in_quotes
from censario.functions.sql import exprs, listed

_LINE_POSITION = "struct(split_start, serial)"
_HAS_UNESCAPED_QUOTE = """contains(replace(line, '""', ''), '"')"""

# Per-split aggregates required by :func:`propagate_quote_state`.
SPLIT_SUMMARY_AGGS = (
    *(
        f"max_by(if(inside{case}, open1, open0), serial) AS exit{case}"
        for case in (0, 1)
    ),
    *(f"max(record{case}) AS n_records{case}" for case in (0, 1)),
    f"max(serial) FILTER (WHERE {_HAS_UNESCAPED_QUOTE}) AS last_lone_quote",
)


def track_quote_state(lines: DataFrame, separator: str) -> DataFrame:
    """Add quote state columns to lines (``uri``, ``split_start``, ``line``), which must still be in scan order.

    For each start state of the line, ``open`` is whether it ends inside quotes. For each start state of its split,
    ``inside`` is whether the line starts inside quotes and ``record`` is the running count of records started in the split.
    """
    end_state_exprs = (
        f"{ends_in_quotes('line', separator, bool(case))} AS open{case}"
        for case in (0, 1)
    )
    lines = lines.selectExpr("*", *end_state_exprs)
    state_columns_ddl = listed(
        f"inside{case} boolean, record{case} bigint" for case in (0, 1)
    )
    return lines.mapInArrow(_scan, f"{lines.schema.toDDL()}, {state_columns_ddl}")


def propagate_quote_state(splits: DataFrame) -> DataFrame:
    """Add each split's initial quote state (``starts_inside``) and record offset (``earlier_records``).

    ``splits`` must have the ``SPLIT_SUMMARY_AGGS`` columns. A split either preserves the quote state, flips it, or
    resets it to a fixed value regardless of how it starts. The state after a split is that of the most recent reset,
    inverted once for each flip since.
    """
    running_window = "OVER (PARTITION BY uri ORDER BY split_start)"
    record_count = "if(starts_inside, n_records1, n_records0)"
    last_quote = "if(last_lone_quote IS NULL, NULL, struct(split_start, last_lone_quote AS serial))"
    return (
        splits.selectExpr(
            "*", f"count_if(exit0 AND NOT exit1) {running_window} % 2 = 1 AS flipped"
        )
        .selectExpr(
            "*",
            f"last(if(exit0 = exit1, exit0 != flipped, NULL), true) {running_window} IS TRUE AS settled",
        )
        .selectExpr(
            "*", f"lag(settled != flipped, 1, false) {running_window} AS starts_inside"
        )
        .selectExpr(
            "*",
            f"sum({record_count}) {running_window} - {record_count} AS earlier_records",
        )
        .selectExpr("*", f"max({last_quote}) OVER (PARTITION BY uri) AS last_quote")
    )


def assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` and the ``continued`` and ``continuation`` flags to lines joined to their split metadata.

    A quote that is never closed merges no lines, so a stray quote cannot pull the rest of the file into a single task.
    """
    in_quotes = "if(starts_inside, inside1, inside0)"
    return lines.selectExpr(
        "*",
        "earlier_records + if(starts_inside, record1, record0) AS record_no",
        f"if({in_quotes}, open1, open0) AND {_LINE_POSITION} < last_quote AS continued",
        f"{in_quotes} AND {_LINE_POSITION} <= last_quote AS continuation",
    )


def merge_multiline_records(lines: DataFrame, file_keys: list[str]) -> DataFrame:
    """Merge each multiline record into one row with its first ``line_no``. ``file_keys`` must identify the file."""
    merged_line_expr = r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS line"
    lines_by_record = lines.filter("continued OR continuation").groupBy(
        *file_keys, "record_no"
    )
    return lines_by_record.agg(
        *exprs("min(line_no) AS line_no", merged_line_expr)
    ).drop("record_no")


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_split = None
    for split, batch in _group_batches_by_split(batches):
        if split != current_split:
            current_split = split
            running_states = [(False, 0), (True, 0)]
        possible_end_states = [
            np.asarray(batch[f"open{case}"], bool) for case in (0, 1)
        ]
        for case, (initial_state, record_offset) in enumerate(running_states):
            end_states = _compute_quote_states(*possible_end_states, initial_state)
            in_quotes = np.concatenate([[initial_state], end_states[:-1]])
            record_counts = record_offset + np.cumsum(~in_quotes)
            running_states[case] = end_states[-1], record_counts[-1]
            batch = batch.append_column(f"inside{case}", in_quotes).append_column(
                f"record{case}", record_counts
            )
        yield batch


def _group_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Slice batches at split boundaries, since a task may read several splits in sequence."""
    for batch in filter(len, batches):
        key_changes = (
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]), bool)
            for key in ("uri", "split_start")
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.logical_or(*key_changes)) + 1, len(batch)]
        ):
            yield (
                batch["uri"][start].as_py(),
                batch["split_start"][start].as_py(),
            ), batch[start:stop]


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes, using the same prefix scan as :func:`propagate_quote_state`."""
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(flip_parity)), -1)
    )
    return (
        np.where(
            last_reset >= 0, (from_outside ^ flip_parity)[last_reset], initial_state
        )
        ^ flip_parity
    )
