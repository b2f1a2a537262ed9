"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash size tag key words row first slot shard host rule kept ids spans changed count _salt a.b".split()


def prose(seed, n_words):
    """Generate sentences of synthetic words. Texts from different seeds have no long passage in common."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(
            rng.choices(
                ["ta", "ne", "ri", "so", "lu", "ké", "an", "the", "ing"],
                k=rng.randint(1, 4),
            )
        )
        words.append(word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]))
    return "".join(words).strip()


def make_edge_case_rows():
    """Return rows with null ids and texts, blank and very long texts, a duplicate row, and one id with two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (None, prose(904, 30)),
        (None, None),
        (905, prose(905, 40)),
        (905, prose(905, 40)),
        (906, prose(906, 25)),
        (906, prose(907, 35)),
        (908, prose(908, 60_000)),
        (909, "x" * 50_000),
        (910, "Éa \x00 😀 ǅ İ \u00a0 ΟΔΟΣ \x1c 漢字 it's"),
        (-911, "one"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus columns that could cause name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def with_conflicting_columns(df):
    extra_columns = (
        f"if(hash(*) % 2 = 0, '{name}', NULL) AS `{name}`"
        for name in CONFLICTING_COLUMNS
    )
    return df.selectExpr("*", *extra_columns).repartition(3)


def sample(data_dir, name, *columns):
    """Read the given columns of a sample table as tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
