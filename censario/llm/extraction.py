"""Extract the main text of web pages, selecting the content container by per-host consensus.

Each page votes for the generalised path of its best container. Pages that pick the wrong container, such as a short
article above a long comment thread, are then extracted using their host's winning path. Voting only selects the
container; it does not remove any content from it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from censario.functions.sql import exprs
from censario.llm.batches import slice_batches
from censario.llm.frames import broadcast_or_salted_join, stored
from censario.llm.markup import Page
from censario.llm.urls import HOST_EXPR
from censario.operators.joins import with_group_aggregates

_VOTE_SCHEMA = pa.schema(dict.fromkeys(("host", "path"), pa.int64()))
_ARTICLE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(("url", "text", "path", "chosen_by"), pa.string()),
    }
)


@dataclass(frozen=True)
class ConsensusConfig:
    """Thresholds for a winning path: at least ``min_votes`` votes and ``min_share`` of its host's total."""

    min_votes: int = 2
    min_share: float = 0.2


def host_paths(
    pages: DataFrame, consensus: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return the winning paths (``winners``) for each hashed ``host``, in descending order of votes.

    Every page votes, and votes are aggregated map-side before any shuffle. ``min_share`` bounds the list length.
    """
    vote_counts = (
        _with_host(pages)
        .where("host IS NOT NULL")
        .select("host", "html")
        .mapInArrow(_emit_path_votes, from_arrow_schema(_VOTE_SCHEMA))
        .groupBy("host", "path")
        .agg(*exprs("count(*) AS votes"))
    )
    return (
        with_group_aggregates(
            stored(vote_counts, "votes"),
            ["host"],
            ["sum(votes) AS voters"],
            spread_by="path",
        )
        .where(
            f"votes >= greatest({consensus.min_votes}, {consensus.min_share} * voters)"
        )
        .groupBy("host")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(votes, path)), false).path AS winners"
            )
        )
    )


def extract_articles(
    pages: DataFrame, consensus: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, its container ``path`` and ``chosen_by`` (``host`` or ``page``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` also ends a block. Each page uses the first winning path that contains text on that page, with vote ties
    broken by path hash. All other pages, including those with a null or hostless URL, fall back to their own best
    container.

    Each input row yields one output row regardless of its ID, and duplicate rows each vote. Null or empty HTML yields
    empty text, page length and depth are unlimited, and empty input yields no rows. Other columns are ignored.
    """
    pages_with_paths = broadcast_or_salted_join(
        _with_host(pages),
        stored(host_paths(pages, consensus), "host-paths"),
        ["host"],
        "left",
        spread_by="page_id, url",
        variable_bytes="16 + 8 * size(winners)",
    )
    return pages_with_paths.mapInArrow(
        _extract_article_batches, from_arrow_schema(_ARTICLE_SCHEMA)
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host_hash = f"if({HOST_EXPR} = '', NULL, xxhash64({HOST_EXPR}))"
    return pages.selectExpr(
        f"{host_hash} AS host",
        "bigint(page_id) AS page_id",
        "url",
        "coalesce(html, '') AS html",
    )


def _emit_path_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        candidates = (
            (row["host"], Page(row["html"]).best_container())
            for row in batch.to_pylist()
        )
        rows = [
            {"host": host, "path": best.path}
            for host, best in candidates
            if best.parent and best.held.chars
        ]
        yield pa.RecordBatch.from_pylist(rows, _VOTE_SCHEMA)


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        rows = []
        for row in batch.to_pylist():
            winning_paths = row["winners"] or ()
            page = Page(row["html"], trusted=winning_paths)
            candidates = {
                elem.path: elem
                for elem in page.elements
                if elem.held.chars and not elem.furniture
            }
            host_container = next(
                (candidates[path] for path in winning_paths if path in candidates), None
            )
            container = host_container or page.best_container()
            extracted = {
                "text": page.text_under(container.path),
                "path": container.label(),
            }
            rows.append(
                row | extracted | {"chosen_by": "host" if host_container else "page"}
            )
        yield pa.RecordBatch.from_pylist(rows, _ARTICLE_SCHEMA)
