import random
import re
from hashlib import sha256

import pytest

from censario.llm import decontamination, frames
from censario.llm.decontamination import drop_contaminated, find_contamination
from censario.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def split_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_hits_match_brute_force(spark, many_tasks, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def make_random_text(length):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "_", ", "]) for _ in range(length)
        )

    items = [
        (n, make_random_text(length))
        for n, length in enumerate([5, 7, 9, 10, 11, 14, 25])
    ]
    items += [
        (20, "ONE"),
        (21, "it s"),
        (22, "éa"),
        (23, None),
        (24, "?!"),
        (None, prose(906, 12)),
        (25, "x y z"),
    ]
    items += [
        (26, prose(905, 20)),
        (26, prose(905, 20)),
        (27, prose(905, 11)),
        (28, prose(908, 60_000)[-200:]),
    ]
    rows = (
        make_edge_case_rows()
        + [(n, make_random_text(rng.randint(0, 60))) for n in range(150)]
        + [(200, "x y"), (201, "X-y-Z")]
    )
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        list(brute_force_overlap(rows, items)),
    )


def test_merges_spans_and_ignores_nine_word_overlap(spark):
    item = "a b c d e f g h i j k"
    docs = documents(spark, [(1, f"x {item} y {item[:-2]} {item[2:]}"), (2, item[:-4])])
    result = (
        find_contamination(docs, benchmark(spark, [(1, item)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in result] == [[(1, 12), (13, 33)], []]


def test_drops_only_contaminated_rows_for_duplicate_ids(spark):
    docs = documents(spark, make_edge_case_rows())
    clean_docs = drop_contaminated(
        docs, benchmark(spark, [(1, prose(907, 10)), (2, prose(904, 10))])
    )
    assert_rows(
        clean_docs,
        [
            row
            for row in docs.collect()
            if row.text not in (prose(907, 35), prose(904, 30))
        ],
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()[2:] == (2, 0, [], [])


def test_reports_all_disjoint_spans_in_long_text(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, "red fox red fox and " * 60_000)]
    )
    (result,) = find_contamination(
        docs, make_df(spark, "item_id string, text string", [("a", "Red fox")])
    ).collect()
    assert result.n_hit == 240_000
    assert list(map(tuple, result.spans)) == [
        (start, start + 4) for start in range(0, 300_000, 5)
    ]


def test_prompt_shared_by_all_items_is_verified_once(spark, monkeypatch):
    captured = []
    original = decontamination._occurrences
    monkeypatch.setattr(
        decontamination,
        "_occurrences",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    prompt = " ".join(f"p{n}" for n in range(24))
    docs = documents(spark, [(n, f"d{n} {prompt} end") for n in range(50)])
    result = find_contamination(
        docs, benchmark(spark, [(n, f"{prompt} q{n}") for n in range(1_000)])
    )
    assert_rows(result.select("n_hit", "item_ids"), [(24, list(range(1_000)))] * 50)
    assert captured[0].count() == 50 * 15


def test_digest_sorts_item_ids_lexicographically(spark, tmp_path):
    benchmark(spark, [(2, "red fox"), (10, "fox"), (3, "owl")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    documents(spark, [(1, "A red fox"), (2, "no bird")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (1, 3, 2, 2, sha256(b"10,2").hexdigest(), True),
        (2, 2, 0, 0, sha256(b"").hexdigest(), False),
    ]
    assert_rows(benchmark_overlap(spark, str(tmp_path)), expected)
