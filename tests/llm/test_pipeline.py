"""Test pipeline stages on injected defects, and every query on empty and all-null tables."""

import pytest

from claimlake.llm import queries
from claimlake.llm.frames import read_table, stored
from corpus_pipeline import STAGES, run
from tests.ahead import run_ahead
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_df,
    junk,
    prose,
    save,
    with_conflicting_columns,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
PER_DOCUMENT_QUERIES = (
    queries.document_languages,
    queries.document_shards,
    queries.document_pieces,
    queries.document_quality_scores,
    queries.near_duplicate_documents,
    queries.packed_documents,
    queries.archived_pages,
    queries.document_quality_votes,
    queries.repeated_document_passages,
)


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    languages = {doc_id: ("en", "de", "es")[doc_id % 3] for doc_id in range(90)}
    clean = {
        doc_id: prose(doc_id, 100 + 9 * doc_id, lang)
        for doc_id, lang in languages.items()
    }
    boilerplate = prose(500, 60)
    unknown_language = {100: None, 101: "", 102: "12 34", 103: "語" * 300}
    low_quality = {200 + seed: junk(seed) for seed in range(40)}
    duplicates = {300: clean[3], 301: clean[6].replace(" ", "  ", 5)}
    with_boilerplate = {
        400: f"{prose(400)}1{boilerplate}",
        401: f"{prose(401)}2{boilerplate}",
        402: boilerplate,
    }
    texts = clean | unknown_language | low_quality | duplicates | with_boilerplate
    rows = [
        (doc_id, text, languages.get(doc_id), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality))
        for doc_id in clean | low_quality | with_boilerplate
    ]
    data_dir = save(
        tmp_path,
        documents=with_conflicting_columns(
            make_df(spark, [*rows, rows[9]], DOCUMENTS_SCHEMA), "score", "fingerprint"
        ),
        labels=make_df(spark, labels, TABLE_SCHEMAS["labels"]),
    )

    docs_df = raw_df = read_table(spark, data_dir, "documents")
    remaining_ids = sorted([*texts, 9])
    for (_, stage), dropped_ids in zip(
        STAGES, [unknown_language, low_quality, [*duplicates, 9], [402]]
    ):
        docs_df = stored(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == raw_df.dtypes
        assert to_sorted_tuples(docs_df, "doc_id", "score") == [
            (doc_id, "mine") for doc_id in remaining_ids
        ]
    expected = clean | {400: f"{prose(400)}1", 401: f"{prose(401)}2"}
    assert to_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (k, t, len(t)) for k, t in expected.items()
    ]

    packed_df = run(spark, data_dir)
    assert to_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in expected
    ]
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        STAGES[-1][1](spark, docs_df, data_dir)
    )


@pytest.fixture(scope="module")
def results_on_nulls(request, spark, tmp_path_factory):
    """Yield futures for each query's result on empty and all-null input tables."""

    def write_null_tables(count: int) -> str:
        tables = {
            name: make_df(spark, [()] * count, ddl)
            for name, ddl in TABLE_SCHEMAS.items()
        }
        return save(tmp_path_factory.mktemp("nulls"), **tables)

    data_dirs = {count: write_null_tables(count) for count in (0, 2)}
    with run_ahead(
        request, lambda count, query: query(spark, data_dirs[count]).collect()
    ) as results:
        yield results


@pytest.mark.parametrize(
    "query", [run, *PER_DOCUMENT_QUERIES, queries.embedding_neighbours]
)
@pytest.mark.parametrize("count", [0, 2], ids=["empty", "all_null"])
def test_queries_handle_empty_and_all_null_tables(results_on_nulls, count, query):
    assert len(results_on_nulls[count, query].result()) == (
        count if query in PER_DOCUMENT_QUERIES else 0
    )
