"""Near-duplicate detection using the exact Jaccard similarity of word shingle sets.

Documents with identical shingle sets form an equivalence class. A class with too many exclusive shingles cannot reach
the threshold, so one small shuffle prunes most of a corpus. The rest go through :mod:`censario.llm.set_join`.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from censario.functions.sql import exprs
from censario.llm.frames import (
    TEXT_HASH,
    semi_join_documents,
    anti_join_documents,
    stored,
    select_texts,
)
from censario.llm.set_join import TILE_TOKENS, min_overlap, find_similar_sets
from censario.llm.shingles import fingerprints, count_exclusive_shingles, with_shingles
from censario.operators.components import connected_components
from censario.operators.joins import (
    join_null_safe,
    join_aggregated_lookup,
    with_group_aggregates,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width`` words is
    one shingle. Null texts and texts without words never match. Shingles are compared by 64-bit hash.
    ``boundary`` and ``tile_tokens`` tune :func:`censario.llm.set_join.find_similar_sets` without affecting results.
    """

    width: int = 5
    threshold: float = 0.8
    boundary: int | None = None
    tile_tokens: int = TILE_TOKENS

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding errors cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``class_id``, ``component_id`` and ``is_first``. ``class_id`` is
    the smallest id among documents with the same shingle set, and ``component_id`` is the smallest in the connected
    component of the similarity graph. ``is_first`` flags the row that supplies the component id. Rows that share an id
    are separate documents, distinguished by text hash. Null ids sort last.

    The output has one row per input row and is empty for empty input. Texts are never truncated, and other columns
    are ignored.
    """
    members, classes = _group_by_fingerprint(docs, config)
    edges = stored(
        _find_similarity_edges(docs, classes, config, spanning=True).select(
            "source", "target"
        ),
        "links",
    )
    components = classes.join(
        connected_components(edges).withColumnRenamed("node", "set_id"), "set_id"
    )
    components = with_group_aggregates(
        components, ["component"], ["min(first) AS head"], spread_by="set_id"
    )
    lookup = classes.select("tag", "check", "first").unionByName(
        components.select("tag", "check", "head"), allowMissingColumns=True
    )
    agg_exprs = ["min(first) AS first", "coalesce(min(head), min(first)) AS head"]
    return join_aggregated_lookup(
        members, lookup, ["tag", "check"], agg_exprs, spread_by="doc_id, text_hash"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "if(size = 0, doc_id, first.doc_id) AS class_id",
        "if(size = 0, doc_id, head.doc_id) AS component_id",
        "size = 0 OR head.doc_id <=> doc_id AND head.text_hash = text_hash AS is_first",
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``class_id``, ``other_id`` and ``jaccard`` once for each pair of matching classes.

    Classes are defined as in :func:`find_duplicate_groups`, and the smaller id comes first. A large cluster of near
    duplicates produces very many pairs, so prefer groups when they are sufficient.

    Duplicate rows belong to one class, null and empty texts never match, and empty input returns no rows. A class with
    only null document ids has a null id, which comes second. Texts are never truncated; other columns are ignored.
    """
    _, classes = _group_by_fingerprint(docs, config)
    pairs = (
        _find_similarity_edges(docs, classes, config, spanning=False)
        .selectExpr(
            "least(source, target) AS source",
            "greatest(source, target) AS target",
            "jaccard",
        )
        .distinct()
    )
    pairs = stored(pairs, "pairs")
    for join_key, other_key in (("source", "target"), ("target", "source")):
        id_lookup = classes.selectExpr(f"set_id AS {join_key}", "first")
        pairs = join_aggregated_lookup(
            pairs,
            id_lookup,
            [join_key],
            [f"min(first) AS {join_key}_doc"],
            spread_by=other_key,
        )
    return pairs.selectExpr(
        "least(source_doc, target_doc).doc_id AS class_id",
        "greatest(source_doc, target_doc).doc_id AS other_id",
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each component from :func:`find_duplicate_groups`, preserving all columns.

    Ties on both id and text are broken arbitrarily. Rows without words never match and are all kept.
    """
    groups = find_duplicate_groups(docs, config).filter("n_shingles > 0")
    row_counts = groups.groupBy("doc_id", "text_hash", "is_first").count()
    duplicates = stored(row_counts.filter("NOT is_first OR count > 1"), "surplus")
    unique_docs = anti_join_documents(docs, duplicates)
    tied_first_keys = duplicates.filter("is_first")
    if tied_first_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        semi_join_documents(docs, tied_first_keys).dropDuplicates(["doc_id", "text"])
    )


def _group_by_fingerprint(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and one row per distinct shingle set with its ``set_id`` and ``first`` document."""
    members = stored(fingerprints(_with_text_hash(docs), config.width), "fingerprints")
    classes = (
        members.filter("size > 0")
        .groupBy("tag", "check", "size")
        .agg(
            *exprs("min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first")
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    return members, stored(classes, "classes")


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs).selectExpr("doc_id", f"{TEXT_HASH} AS text_hash", "text")


def _find_similarity_edges(
    docs: DataFrame, classes: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    candidates = stored(_filter_candidate_classes(docs, classes, config), "candidates")
    shingled = with_shingles(
        _with_text_hash(semi_join_documents(select_texts(docs), candidates)),
        config.width,
    )
    shingle_sets = join_null_safe(
        shingled.dropDuplicates(["doc_id", "text_hash"]),
        candidates,
        ["doc_id", "text_hash"],
    )
    return find_similar_sets(
        stored(shingle_sets.select("set_id", "tokens"), "sets"),
        config.ratio,
        spanning=spanning,
        boundary=config.boundary,
        tile_tokens=config.tile_tokens,
    )


def _filter_candidate_classes(
    docs: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``set_id`` and first document of each class that may share enough shingles to reach the threshold.

    If two classes collide on a tag, their shared shingle counts are summed, so neither is incorrectly pruned.
    """
    total_shingles = classes.selectExpr("coalesce(sum(size), 0)").first()[0]
    return (
        count_exclusive_shingles(select_texts(docs), config.width, total_shingles)
        .unionByName(classes.select("tag", "size"), allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            *exprs(
                "sum(size) - coalesce(sum(private), 0) AS shared",
                "min(size) AS smallest",
            )
        )
        .filter(f"shared >= {min_overlap('smallest', config.ratio)}")
        .join(classes, "tag")
        .select("set_id", "first.doc_id", "first.text_hash")
    )
