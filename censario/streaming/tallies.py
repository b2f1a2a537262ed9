"""Stateful aggregation of streaming age counts into running tallies.

Redistributing unknown ages is not additive: a late row changes its municipality's earlier contribution to the
region. Each municipality's tallies are therefore kept in the state store, and every update emits a retraction of
the old tally along with the new one. Downstream aggregations subtract the old value and add the new one, without
rereading earlier batches.
"""

import json
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from censario.ages.structure import TALLY_COLUMNS, TALLY_KEY, assign_band_numbers
from censario.population.territory import with_region

_NUM_TALLY_COLUMNS = len(TALLY_COLUMNS)
_PARTIAL_SUMS_SCHEMA = (
    "munic_co bigint, ano int, sex string, places array<int>, pops array<bigint>"
)
_STATE_KEY = ("meso_co", "munic_co")
_CHANGE_SCHEMA = "meso_co: bigint, munic_co: bigint, ano: int, sex: string, retracted: boolean, counts: array<bigint>"
_MAX_BUFFERED_ROWS = 500_000


def compute_tally_changes(age_counts: DataFrame, territory: DataFrame) -> DataFrame:
    """Return a changelog of tallies for the municipalities in ``territory``, with their ``meso_co``.

    Previous values are flagged as ``retracted``. Rows are pre-aggregated within each task to avoid skew, so a city
    with a third of all rows sends no more data to the stateful operator than a small municipality does.
    """
    index_expr = f"int(coalesce(band_no - 1, {TALLY_COLUMNS.index('other')})) AS place"
    partial_sums = (
        assign_band_numbers(age_counts)
        .selectExpr(*TALLY_KEY, index_expr, "bigint(pop) AS pop")
        .mapInArrow(_add_up, _PARTIAL_SUMS_SCHEMA)
    )
    # Spark converts every column and nested value per key, so input, state and output are each one JSON string.
    changes = (
        with_region(partial_sums, territory)
        .selectExpr(*_STATE_KEY, "to_json(struct(ano, sex, places, pops)) AS sums")
        .groupBy(*_STATE_KEY)
        .applyInPandasWithState(
            _update_tally_state,
            "changes string",
            "tallies string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            f"inline(from_json(changes, 'array<struct<{_CHANGE_SCHEMA}>>', map('mode', 'FAILFAST')))"
        )
    )
    return changes.selectExpr(
        "* EXCEPT (counts)",
        *(f"counts[{i}] AS {name}" for i, name in enumerate(TALLY_COLUMNS)),
    )


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _MAX_BUFFERED_ROWS:
            yield from _sums(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield from _sums(buffer)


def _sums(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    band_sums = table.group_by([*TALLY_KEY, "place"], use_threads=False).aggregate(
        [("pop", "sum")]
    )
    tallies = band_sums.group_by(list(TALLY_KEY), use_threads=False).aggregate(
        [("place", "list"), ("pop_sum", "list")]
    )
    return tallies.rename_columns(
        {"place_list": "places", "pop_sum_list": "pops"}
    ).to_batches()


def _update_tally_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = {
        (ano, sex): counts
        for ano, sex, counts in (json.loads(state.get[0]) if state.exists else ())
    }
    updated = {}
    for partial_sums in (
        json.loads(payload) for pdf in arrivals for payload in pdf["sums"]
    ):
        tally_key = (partial_sums.get("ano"), partial_sums.get("sex"))
        counts = updated.setdefault(
            tally_key, list(previous.get(tally_key, [None] * _NUM_TALLY_COLUMNS))
        )
        for index, pop in zip(
            partial_sums["places"], partial_sums["pops"], strict=True
        ):
            counts[index] = (counts[index] or 0) + pop
    state.update(
        (
            json.dumps(
                [
                    (*tally_key, counts)
                    for tally_key, counts in (previous | updated).items()
                ]
            ),
        )
    )
    municipality = dict(zip(_STATE_KEY, map(int, key), strict=True))
    changes = [
        municipality
        | {
            "ano": ano,
            "sex": sex,
            "retracted": tallies is previous,
            "counts": tallies[ano, sex],
        }
        for tallies in (previous, updated)
        for ano, sex in updated
        if (ano, sex) in tallies
    ]
    yield pd.DataFrame({"changes": [json.dumps(changes)]})
