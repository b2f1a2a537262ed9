"""Sample the documents most similar to a target corpus, using importance resampling on hashed n-grams.

Both corpora are modelled as bags of hashed n-grams. A document's weight is its mean log likelihood ratio, and taking
the top weights after adding Gumbel noise samples without replacement (Xie et al., 2023, "Data selection for
language models via importance resampling"). The texts are scanned twice and never shuffled.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from censario.functions.sql import exprs
from censario.llm.batches import columns_except
from censario.llm.frames import (
    TEXT_HASH,
    semi_join_documents,
    shared,
    stored,
    select_texts,
)
from censario.operators.ordering import number_rows

# Log ratios, weights and noise are fixed-point integers (thousandths of a nat), so sums are order-independent.
SCALE = 1000
# Capped because the driver holds a count and a log ratio for every bucket.
MAX_BUCKETS = 2**20

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. Multi-byte UTF-8 characters are unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps space-joined n-grams of 1 to ``longest`` words into ``buckets`` using CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, words: list[bytes]) -> Iterator[int]:
        """Return each n-gram's bucket. Each checksum seeds that of the next longer n-gram, avoiding concatenation."""
        ngram_hashes = [list(map(crc32, words))]
        for length in range(1, self.longest):
            prefix_hashes = map(crc32, repeat(b" "), ngram_hashes[-1])
            ngram_hashes.append(list(map(crc32, words[length:], prefix_hashes)))
        return map(mod, chain.from_iterable(ngram_hashes), repeat(self.buckets))


@dataclass(frozen=True)
class ImportanceModel:
    """Floored log ratios of add-one smoothed target to source probabilities, one per bucket of ``ngrams``."""

    ngrams: HashedNgrams
    gains: tuple[int, ...]


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` of the documents with at least ``min_words`` words, rounding the count down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def __post_init__(self) -> None:
        if self.percent not in range(101):
            raise ValueError(f"cannot draw {self.percent} percent")


def fit_importance(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit per-bucket log ratios from the feature counts of the ``text`` column in both corpora.

    Duplicate rows each count, and null or empty texts contribute nothing. An empty corpus has a uniform distribution.
    """
    src_counts = _count_features_by_bucket(docs, ngrams)
    tgt_counts = _count_features_by_bucket(target, ngrams)
    src_total, tgt_total = (
        float(counts.total() + ngrams.buckets) for counts in (src_counts, tgt_counts)
    )
    ratios = (
        (tgt_counts[i] + 1) * src_total / ((src_counts[i] + 1) * tgt_total)
        for i in range(ngrams.buckets)
    )
    return ImportanceModel(
        ngrams, tuple(math.floor(SCALE * math.log(ratio)) for ratio in ratios)
    )


def rank_by_importance(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row.

    ``weight`` is the floored mean log ratio, and ``score`` adds noise that depends only on the seed and ID. ``rank``
    numbers the sampled rows from 1 by descending score and is null for the rest. Ties are broken by ascending ID
    (nulls last), then by ascending text hash.

    Null or empty texts have no features and a weight of 0, and long texts are never truncated. A null ID is treated
    as an empty string when generating noise. Duplicate rows count as separate documents and get consecutive ranks.
    Empty input yields no rows, and other columns are ignored.
    """
    weight_fn = partial(_compute_weights, model=shared(docs.sparkSession, model))
    weighted = (
        select_texts(docs)
        .selectExpr("*", f"{TEXT_HASH} AS text_hash")
        .mapInArrow(
            weight_fn,
            "doc_id bigint, text_hash bigint, n_words bigint, n_features bigint, weight bigint",
        )
    )
    score_expr = f"weight + {_gumbel_noise(config.seed)} AS score"
    # The unique serial column avoids skew by letting the sort spread identical rows across partitions.
    scored = stored(
        weighted.selectExpr("*", score_expr, "monotonically_increasing_id() AS serial"),
        "importance",
    )
    is_eligible = f"n_words >= {config.min_words}"
    sample_size = scored.filter(is_eligible).count() * config.percent // 100
    sort_keys = [f"NOT {is_eligible}", "-score", "doc_id", "text_hash", "serial"]
    return number_rows(scored, [], sort_keys, "place").selectExpr(
        *weighted.columns, "score", f"if(place <= {sample_size}, place, NULL) AS rank"
    )


def resample(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the sampled ``docs`` with all columns. Rows with the same ID and text are all kept if any is sampled."""
    sampled = rank_by_importance(docs, model, config).filter("rank IS NOT NULL")
    return semi_join_documents(
        docs, stored(sampled.select("doc_id", "text_hash").distinct(), "drawn")
    )


def _gumbel_noise(seed: int) -> str:
    hash_expr = f"bigint(conv(left(sha2(concat('{seed:d}:', coalesce(string(doc_id), '')), 256), 8), 16, 10))"
    return f"floor(-{SCALE} * ln(-ln(({hash_expr} + 0.5D) / {2**32})))"


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        text.as_py().translate(_NORMALIZATION_TABLE).split()
        for text in texts.cast(pa.large_binary())
    )


def _count_features_by_bucket(corpus: DataFrame, ngrams: HashedNgrams) -> Counter[int]:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for words in _words(batch["text"]):
                counts.update(ngrams.of(words))
        yield pa.record_batch(
            {
                "bucket": pa.array(counts, pa.int64()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )

    task_counts = corpus.selectExpr("coalesce(text, '') AS text").mapInArrow(
        count_features, "bucket bigint, n bigint"
    )
    return Counter(dict(task_counts.groupBy("bucket").agg(*exprs("sum(n)")).collect()))


def _compute_weights(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    ngrams = model.value.ngrams
    get_log_ratio = list(model.value.gains).__getitem__
    for batch in batches:
        metrics = {"n_words": [], "n_features": [], "weight": []}
        for words in _words(batch["text"]):
            log_ratios = list(map(get_log_ratio, ngrams.of(words)))
            metrics["n_words"].append(len(words))
            metrics["n_features"].append(len(log_ratios))
            metrics["weight"].append(sum(log_ratios) // max(len(log_ratios), 1))
        columns = {
            name: pa.array(values, pa.int64()) for name, values in metrics.items()
        }
        yield pa.record_batch(columns_except(batch, "text") | columns)
