"""Tests for the corpus queries and pipeline on sample data, edge-case rows and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, read, with_conflicting_columns
from tests.llm.test_packing import checked_sequence_lengths
from tests.llm.test_pii import by_rule
from tests.llm.test_simhash import brute_force_dedup
from tests.made_up import create_df
from tillwatch.llm import queries, queries_sql
from tillwatch.sources.tables import table_path, write_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PIECE_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint"
RESULT_SCHEMAS = {
    corpus_pipeline.run: f"{PIECE_SCHEMA},ids:binary,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.find_personal_data: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.score_toxicity: PREDICTION_SCHEMA,
    queries.score_quality: PREDICTION_SCHEMA,
    queries.identify_languages: (
        "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,ambiguous:boolean,runner_up:string"
    ),
    queries.group_similar_documents: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.group_similar_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.remove_repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.pack_documents: f"{PIECE_SCHEMA},ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    queries.mix_sources: (
        "doc_id:bigint,domain:string,lang:string,source:string,n_tokens:bigint,"
        "epoch:int,tokens_taken:bigint,epoch_order:double"
    ),
    queries.search_nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
}
EDGE_CASE_ROWS = {
    "documents": [
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            (doc_id, "the same words again", "en", "src1", 20)
            for doc_id in (10, 10, 11, 12, 13, None)
        ),
    ],
    "labels": [
        (0, 0, 1),
        (1, None, None),
        (10, 1, 0),
        (10, 1, 0),
        (None, 1, 1),
        (99, 2, -1),
    ],
    "embeddings": [
        (0, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (50, None),
        (None, [1.0]),
        (3, [None, 1.0]),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently on edge-case and empty tables, and yield their futures."""
    data_dirs = {
        "odd": str(tmp_path_factory.mktemp("odd")),
        "empty": str(tmp_path_factory.mktemp("empty")),
    }
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, schema, EDGE_CASE_ROWS[name]))
        write_table(df, data_dirs["odd"], name)
        write_table(df.limit(0), data_dirs["empty"], name)

    def run_query(query, data_dir):
        result_df = query(spark, data_dir)
        return result_df.schema.simpleString(), result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (query, kind): pool.submit(run_query, query, data_dir)
            for query in RESULT_SCHEMAS
            for kind, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("query", RESULT_SCHEMAS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_query_returns_expected_schema_on_edge_case_and_empty_tables(
    results, query, kind
):
    schema, table = results[query, kind].result()
    assert schema == f"struct<{RESULT_SCHEMAS[query]}>"
    assert bool(table.num_rows) == (kind == "odd")


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.score_toxicity, 0, 5),
        (queries.score_quality, 1, 3),
        (queries.identify_languages, 1, 3),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_classifiers_score_all_edge_case_rows_and_hold_out_by_id(
    results, query, fold, folds
):
    rows = results[query, "odd"].result()[1].to_pylist()
    assert len(rows) == len(EDGE_CASE_ROWS["documents"])
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert row["held_out"] == (
            row["doc_id"] is None
            or zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.remove_repeated_passages, queries_sql.REMOVE_REPEATED_PASSAGES),
        (queries.search_nearest_vectors, queries_sql.SEARCH_NEAREST_VECTORS),
    ],
    ids=["repeated passages", "nearest vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(sample_dir, name)}'"
            )
        assert_tables_equal(query(spark, sample_dir).toArrow(), pa.table(conn.sql(sql)))


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path
):
    corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    docs = read(sample_dir, "documents")
    identified, deduplicated, redacted, mixed, packed = (
        read(str(tmp_path), name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        stage.dtypes.equals(docs.dtypes)
        for stage in (identified, deduplicated, redacted, mixed)
    )
    assert len(identified) > 0.99 * len(docs)

    groups = brute_force_dedup(zip(identified.doc_id, identified.text))
    assert sorted(deduplicated.doc_id) == sorted(
        {component_id for *_, component_id in groups}
    )

    joined = deduplicated.merge(redacted, on="doc_id", validate="1:1")
    assert (
        len(joined) == len(deduplicated)
        and (redacted.n_chars == redacted.text.str.len()).all()
    )
    assert (joined.text_x != joined.text_y).equals(joined.text_x.map(by_rule).map(bool))
    assert not any(map(by_rule, redacted.text))

    assert len(mixed.merge(redacted)) == len(mixed)
    assert (
        mixed.doc_id.nunique() < len(redacted)
        and mixed.doc_id.value_counts().max() == 2
    )

    assert (
        packed[packed.piece == 0].doc_id.value_counts().to_dict()
        == mixed.doc_id.value_counts().to_dict()
    )
    assert (
        packed.length.sum()
        == queries.load_tokenizer().encode(pa.array(mixed.text.tolist()))[1].sum()
    )
    sequence_lengths = checked_sequence_lengths(
        zip(packed.sequence_id, packed.offset, packed.length)
    )
    assert sequence_lengths[-1] == 1024 and sum(sequence_lengths) > 0.97 * 1024 * len(
        sequence_lengths
    )
