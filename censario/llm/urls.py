"""Classify pages by URL, using explicit allow/block rules first and a weighted vocabulary as the fallback."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from censario.functions.sql import exprs, literal
from censario.llm.batches import columns_except
from censario.llm.frames import ascii_lower, broadcast_or_salted_join, stored

# Terms that are enough on their own to flag adult, gambling, drug-selling and piracy sites.
STRICT_TERMS = tuple(
    "camgirl camgirls casino casinos cialis hentai keygen porn porno sportsbook viagra warez xxx".split()
)
# Terms that flag a site only in combination. Strong indicators have weight 1 and common words 0.5.
SOFT_TERMS = {
    **dict.fromkeys(
        "ads adult backlinks bet bets betting clickbait crack erotic escort escorts gambling".split(),
        1.0,
    ),
    **dict.fromkeys(
        "jackpot nude payday pills poker replica roulette sex sexy slots spam torrent".split(),
        1.0,
    ),
    **dict.fromkeys(
        "bonus buy cams cash cheap click dating farm free girls hot loans online pharmacy".split(),
        0.5,
    ),
    **dict.fromkeys("prize track tracker videos win x".split(), 0.5),
}

HOST_EXPR = ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")
PATH_EXPR = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1)"

_TERMS_TYPE = pa.list_(pa.string())
_RULE_SCHEMA = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase blocklist terms.

    A URL is blocked by any ``strict`` term, or by at least ``min_soft`` distinct ``soft`` terms with a total weight
    of at least ``min_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft: int = 2
    min_weight: float = 1.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, applied ``rule`` (if any), ``verdict`` and matched terms.

    Large sets of ``rules`` can be passed as a DataFrame with the fields of :class:`UrlRule`; rules with nulls are
    dropped. The longest matching rule applies, with ties going to the longer host and then to ``block``. If no rule
    matches, the vocabulary is matched against the full percent-decoded URL. A term matches only as a whole word or
    within a word made up entirely of terms: ``freebets`` has two matches and ``sussex`` has none.

    There is one output row per input row regardless of id, so empty input gives empty output. A URL that is null or
    lacks ``://`` has an empty host and path and matches no rule; a null or empty URL matches no terms and is allowed.
    URLs are never truncated. Other columns are ignored.
    """
    pages_with_terms = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"{HOST_EXPR} AS host",
        f"{PATH_EXPR} AS path",
        "coalesce(url, '') AS url",
    ).mapInArrow(
        partial(_search, vocabulary=vocabulary),
        "page_id bigint, host string, path string, strict_terms array<string>, soft_terms array<string>, weight double",
    )
    block_condition = (
        f"size(strict_terms) > 0 OR size(soft_terms) >= {vocabulary.min_soft} "
        f"AND weight >= {literal(vocabulary.min_weight)}"
    )
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, rules)), _RULE_SCHEMA)
        )
    rules_by_host = stored(_match_rules_by_host(pages, rules), "host-rules")
    size_expr = "64 * size(rules) + octet_length(string(rules))"
    pages_with_rules = broadcast_or_salted_join(
        pages_with_terms,
        rules_by_host,
        ["host"],
        "left",
        spread_by="page_id, path",
        variable_bytes=size_expr,
    )
    return pages_with_rules.selectExpr(
        "*", "array_max(filter(rules, one -> startswith(path, one.path))) AS fitting"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        f"coalesce(fitting.verdict, if({block_condition}, 'block', 'allow')) AS verdict",
        "strict_terms",
        "soft_terms",
        "weight AS soft_weight",
    )


def _match_rules_by_host(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` matching each distinct host by domain suffix. Higher-sorting structs take precedence."""
    rule_expr = "struct(length(host || path) AS size, length(host) AS depth, verdict, host || path AS rule, path) AS rule"
    rules = (
        rules.select(*_RULE_SCHEMA.names)
        .dropna()
        .selectExpr("host AS domain", rule_expr)
    )
    max_labels = rules.selectExpr(
        "coalesce(max(regexp_count(domain, '[.]')), 0) + 1"
    ).first()[0]
    suffixes_expr = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    hosts = pages.selectExpr(f"{HOST_EXPR} AS host").filter("host != ''").distinct()
    host_suffixes = hosts.selectExpr("host", f"explode({suffixes_expr}) AS domain")
    size_expr = "64 + 3 * octet_length(rule.rule)"
    matched_rules = broadcast_or_salted_join(
        host_suffixes,
        rules,
        ["domain"],
        "inner",
        spread_by="host",
        variable_bytes=size_expr,
    )
    return matched_rules.groupBy("host").agg(*exprs("collect_set(rule) AS rules"))


def _search(
    batches: Iterable[pa.RecordBatch], vocabulary: UrlVocabulary
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    strict_terms = set(vocabulary.strict)
    for term in (*strict_terms, *vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()
    for batch in batches:
        matches = [
            _find_terms(unquote(url).lower(), automaton)
            for url in batch["url"].to_pylist()
        ]
        soft_matches = [sorted(terms - strict_terms) for terms in matches]
        match_columns = {
            "strict_terms": pa.array(
                [sorted(terms & strict_terms) for terms in matches], _TERMS_TYPE
            ),
            "soft_terms": pa.array(soft_matches, _TERMS_TYPE),
            "weight": pa.array(
                [sum(map(vocabulary.soft.get, terms)) for terms in soft_matches],
                pa.float64(),
            ),
        }
        yield pa.record_batch(columns_except(batch, "url") | match_columns)


def _find_terms(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Find terms that reach a word boundary on both sides, either directly or through adjacent terms."""
    candidates, ends = [], set()
    for last_index, term in automaton.iter(url) if len(automaton) else ():
        start = last_index + 1 - len(term)
        if start == 0 or start in ends or not url[start - 1].isalpha():
            candidates.append((start, last_index + 1, term))
            ends.add(last_index + 1)
    terms, starts = set(), set()
    for start, end, term in reversed(candidates):
        if end in starts or not url[end : end + 1].isalpha():
            terms.add(term)
            starts.add(start)
    return terms
