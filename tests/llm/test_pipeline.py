import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from censario.llm import queries, queries_sql
from censario.llm.frames import BATCH_BYTES, limit_arrow_batch_size
from censario.llm.piece_model import PieceModel
from censario.llm.pieces import decode_pieces
from censario.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_edge_case_rows, documents, prose
from tests.llm.test_secrets import RSA_KEY, encode_pem
from tests.support import assert_rows, make_df


def write_data_folder(spark, folder, rows, labels, benchmark_rows):
    documents(spark, rows).selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, prose(n, 20 + 5 * n)) for n in range(30)]
    noisy_rows = [
        (100 + n, prose(100 + n, 20 + 5 * n).replace(" ", "### ")) for n in range(30)
    ]
    injected_rows = [(200, prose(20, 121)), (201, f"{prose(201, 50)} {prose(777, 12)}")]
    injected_rows.append(
        (202, prose(202, 50) + " secret=madeup")
    )  # Dummy secret for testing.
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in (clean_rows + noisy_rows)[::2]
    ]
    folder = write_data_folder(
        spark,
        tmp_path,
        clean_rows + noisy_rows + injected_rows + make_edge_case_rows(),
        labels,
        [(1, prose(777, 30))],
    )

    docs, ids_by_stage = queries.read_corpus(spark, folder), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = [
            row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()
        ]

    assert ids_by_stage["quality"] == [
        None,
        *range(30),
        200,
        201,
        202,
        905,
        905,
        906,
        906,
        908,
        910,
    ]
    assert ids_by_stage["near_duplicates"] == [
        None,
        *range(30),
        201,
        202,
        905,
        906,
        906,
        908,
        910,
    ]
    assert ids_by_stage["decontamination"] == [
        None,
        *range(30),
        202,
        905,
        906,
        906,
        908,
        910,
    ]
    assert (
        ids_by_stage["sentencepiece"]
        == ids_by_stage["secrets"]
        == ids_by_stage["decontamination"]
    )
    texts = dict(
        decode_pieces(
            docs, PieceModel.load(resolve_tokenizer_path(queries.PIECE_MODEL))
        ).collect()
    )
    assert texts[202] == prose(202, 50) + " secret=[REDACTED]"
    assert texts.items() >= dict(clean_rows).items()


def test_commented_private_key_is_fully_redacted_before_tokenization(spark):
    comment = "".join(f"# {line}\n" for line in encode_pem(RSA_KEY).split("\n"))
    redacted = corpus_pipeline.hide_secrets(
        spark, documents(spark, [(1, f"x = 1\n{comment}y = 2")]), ""
    )
    tokens = corpus_pipeline.tokenize(spark, redacted, "")
    model = PieceModel.load(resolve_tokenizer_path(queries.PIECE_MODEL))
    assert_rows(decode_pieces(tokens, model), [(1, "x = 1\n# [REDACTED]\ny = 2")])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ["benchmark_overlap", "jaccard_components"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


def test_limits_arrow_batch_size_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    default_session = spark.newSession()
    tuned_session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    tuned_session.conf.set(conf_key, "8m")
    limit_arrow_batch_size(default_session)
    limit_arrow_batch_size(tuned_session)
    texts = default_session.range(5000, numPartitions=1).selectExpr(
        "repeat('a', 2000) AS text"
    )
    assert (
        max(
            row.size
            for row in texts.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 1.1 * BATCH_BYTES
    )
    assert tuned_session.conf.get(conf_key) == "8m"
