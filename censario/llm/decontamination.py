"""Detect benchmark contamination with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of short shingles. A document containing the window must contain all of
them, so with shingles ordered by ascending corpus frequency, the prefix filter needs only the first. That shingle
is the join key; candidates are filtered by length and position, then verified by exact word comparison
(Xiao, Wang, Lin and Yu, 2008, "Efficient similarity joins for near duplicate detection").

The corpus is scanned twice: once to count shingles and once to verify candidates. A window is verified once no
matter how many items share it, and item IDs are joined only after hits have been aggregated per document.
"""

from pyspark.sql import DataFrame

from censario.functions.sql import exprs, listed, literal, literals
from censario.llm.frames import (
    TEXT_HASH,
    ascii_lower,
    anti_join_documents,
    broadcast_or_salted_join,
    stored,
    select_texts,
)
from censario.operators.joins import join_aggregated_lookup

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS = f"array_remove(split({ascii_lower('text')}, {literal(_SEPARATORS)}), '')"
_DOCUMENT = ("doc_id", "text_hash", "n_words")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, matched ``spans`` and sorted ``item_ids`` per document.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is shorter. ``spans``
    are the maximal word ranges covered by matched windows, from ``start`` (0-based) to ``stop`` (exclusive).

    Each input row yields one output row based on its own text, even if its ID is null or duplicated. Null and empty
    texts in either input have no words, and long texts are never truncated. Items with a null ID still match but
    are omitted from ``item_ids``; a window shared by several items lists each item once. An empty benchmark matches
    nothing, and an empty corpus yields no rows. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = stored(_build_benchmark_windows(benchmark, window_words), "windows")
    shingles = _explode_shingles(windows)
    positions = _places(select_texts(docs), shingles, window_words)
    counts = stored(_count_shingles_and_documents(positions, shingles), "sightings")
    hit_aggs = [
        "sort_array(collect_set(struct(start, stop))) AS spans",
        "collect_set(holders) AS holders",
    ]
    hits = (
        _occurrences(positions, _select_rarest_shingles(shingles, counts))
        .groupBy(*_DOCUMENT)
        .agg(*exprs(*hit_aggs))
    )
    hits = stored(hits, "hits")
    matched_items = broadcast_or_salted_join(
        hits.selectExpr(*_DOCUMENT, "explode(holders) AS holders"),
        windows.select("holders", "item_ids").distinct(),
        ["holders"],
        "inner",
        spread_by="doc_id, text_hash",
        variable_bytes="32 * size(item_ids) + octet_length(string(item_ids))",
    )
    item_ids_agg = (
        "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
    )
    return (
        counts.filter("document IS NOT NULL")
        .selectExpr("document.*", "count AS copies")
        .unionByName(hits.drop("holders"), allowMissingColumns=True)
        .unionByName(matched_items.drop("holders"), allowMissingColumns=True)
        .groupBy(*_DOCUMENT)
        .agg(
            *exprs(
                "flatten(collect_list(spans)) AS spans",
                item_ids_agg,
                "sum(copies) AS copies",
            )
        )
        .selectExpr(
            "*",
            "array_distinct(flatten(transform(spans, s -> sequence(s.start, s.stop - 1)))) AS hits",
        )
        .selectExpr("*", "explode(sequence(1, copies))")
        .selectExpr(
            "doc_id",
            "text_hash",
            "bigint(n_words) AS n_words",
            "bigint(size(hits)) AS n_hit",
            f"{_consecutive_runs('hits')} AS spans",
            "item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    return anti_join_documents(
        docs, stored(contaminated.select("doc_id", "text_hash"), "contaminated")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``item_ids`` and their hash, ``holders``, used as a surrogate key."""
    return (
        benchmark.selectExpr("item_id", f"{_WORDS} AS words")
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            "words",
            f"explode(sequence(1, greatest(size(words) - {window_words - 1}, 1))) AS at",
        )
        .selectExpr("item_id", f"slice(words, at, {window_words}) AS window")
        .groupBy("window")
        .agg(*exprs("sort_array(collect_set(item_id)) AS item_ids"))
        .selectExpr("*", "unhex(sha2(to_json(item_ids), 256)) AS holders")
    )


def _explode_shingles(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per ``shingle``, with its ``offset`` in the window."""
    return (
        windows.selectExpr(
            "window", "holders", f"least(size(window), {SHINGLE_WORDS}) AS width"
        )
        .selectExpr("*", "explode(sequence(0, size(window) - width)) AS offset")
        .selectExpr("*", "array_join(slice(window, offset + 1, width), ' ') AS shingle")
    )


def _places(texts: DataFrame, shingles: DataFrame, window_words: int) -> DataFrame:
    """Return the ``shingle`` starting at each word position in the corpus, for every benchmark shingle width.

    ``first`` flags one row per document. ``context`` is evaluated only for rows that pass downstream filters.
    """
    widths = sorted(shingles.selectExpr("collect_set(width)").first()[0]) or [1]
    word_exprs = listed(
        f"if({offset} < width, get(words, at + {offset}), NULL)"
        for offset in range(widths[-1])
    )
    return (
        texts.selectExpr("doc_id", f"{TEXT_HASH} AS hashed", f"{_WORDS} AS words")
        # Repeating the hash forces Spark to compute it once before the explode instead of once per position.
        .selectExpr(
            "doc_id",
            "words",
            "posexplode(array_repeat(hashed, greatest(size(words), 1))) AS (at, text_hash)",
        )
        .selectExpr("*", f"explode(array({literals(widths)})) AS width")
        .selectExpr(
            "doc_id",
            "text_hash",
            "at",
            "size(words) AS n_words",
            f"at = 0 AND width = {widths[0]} AS first",
            f"if(at + width <= size(words), concat_ws(' ', {word_exprs}), '') AS shingle",
            f"least(at, {window_words - 1}) AS lead",
            f"slice(words, greatest(at - {window_words - 2}, 1), {2 * window_words - 1}) AS context",
        )
    )


def _count_shingles_and_documents(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """Count corpus occurrences of each benchmark shingle (``known``) and each ``document`` in a single pass."""
    lookup = shingles.selectExpr("shingle", "shingle AS known").distinct()
    joined = broadcast_or_salted_join(
        places,
        lookup,
        ["shingle"],
        "left",
        spread_by="doc_id, at",
        variable_bytes="2 * octet_length(shingle)",
    )
    doc_key = f"if(first, struct({listed(_DOCUMENT)}), NULL) AS document"
    return (
        joined.filter("first OR known IS NOT NULL")
        .selectExpr("known", doc_key)
        .groupBy("known", "document")
        .count()
    )


def _select_rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingle. Windows with a shingle not in the corpus cannot match and are pruned."""
    frequencies = counts.filter("known IS NOT NULL").selectExpr(
        "known AS shingle", "count"
    )
    rarest_agg = (
        "min(struct(coalesce(frequency, 0) AS frequency, shingle, offset)) AS prefix"
    )
    return stored(
        join_aggregated_lookup(
            shingles,
            frequencies,
            ["shingle"],
            ["sum(count) AS frequency"],
            spread_by="window",
        )
        .groupBy("window", "holders")
        .agg(*exprs(rarest_agg))
        .filter("prefix.frequency > 0")
        .selectExpr("window", "holders", "prefix.shingle", "prefix.offset"),
        "prefixes",
    )


def _occurrences(places: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return every verified window match as a word range from ``start`` to ``stop`` (exclusive)."""
    size_expr = "32 + 16 * size(window) + 2 * octet_length(concat_ws('', window))"
    return (
        broadcast_or_salted_join(
            places,
            prefixes,
            ["shingle"],
            "inner",
            spread_by="doc_id, at",
            variable_bytes=size_expr,
        )
        .selectExpr("*", "at - offset AS start", "at - offset + size(window) AS stop")
        .filter(
            "if(start >= 0 AND stop <= n_words, slice(context, lead - offset + 1, size(window)) = window, false)"
        )
        .select(*_DOCUMENT, "holders", "start", "stop")
    )


def _consecutive_runs(places: str) -> str:
    """Build a SQL expression that collapses the ascending integers in ``places`` into ranges in linear time."""
    starts = f"filter({places}, (place, n) -> NOT get({places}, n - 1) <=> place - 1)"
    ends = f"filter({places}, (place, n) -> NOT get({places}, n + 1) <=> place + 1)"
    return f"zip_with({starts}, {ends}, (low, high) -> named_struct('start', low, 'stop', high + 1))"
