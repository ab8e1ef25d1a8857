"""Test that each pipeline stage filters its target documents from a synthetic corpus with edge-case rows."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_docs_df,
    random_words,
)
from tests.support import write_input

JUNK, COPY, NEAR_COPY, LEAK = 100, 101, 102, 103


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(10)
    input_dir = tmp_path_factory.mktemp("planted")
    bodies = [random_words(rng, 60, 12) for _ in range(61)]
    question = " ".join(random_words(rng, 12, 12))
    rows = [
        (doc_id, " ".join(body) + "\nka1 Lo2", "de", 0, *["clash"] * 7)
        for doc_id, body in enumerate(bodies[:60])
    ]
    rows += [
        (JUNK, "QQ!! ZZ!! XX!! " * 20, "de"),
        (COPY, rows[1][1], "de"),
        (NEAR_COPY, " ".join(bodies[2][:30]) + "\n" + " ".join(bodies[2][30:]), "de"),
        (LEAK, " ".join([*bodies[60], question]), "de"),
    ]
    write_input(input_dir / "documents.parquet", DOCS_SCHEMA, rows + EDGE_CASE_ROWS)
    write_input(
        input_dir / "labels.parquet",
        "doc_id bigint, quality int, toxic int",
        [(n, 1, 0) for n in range(50)],
    )
    write_input(
        input_dir / "benchmark.parquet", "item_id bigint, text string", [(1, question)]
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(spark, planted, out):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(f"{out}/{name}")
        docs_df = spark.read.parquet(f"{out}/{name}")
        assert docs_df.dtypes == expected_dtypes
        rows = collect_by_id(docs_df, "text", "n_chars", "row")
        removed_by_stage[name], remaining_ids = remaining_ids - set(rows), set(rows)
    assert removed_by_stage == {
        "quality_classifier": {JUNK, None, -5, *range(9001, 9008), 2**62},
        "line_dedup": {COPY},
        "jaccard_join": {NEAR_COPY},
        "decontamination": {LEAK},
    }
    assert (
        "\n" in rows[0][0]
        and "\n" not in rows[1][0]
        and rows[1][1:] == (len(rows[1][0]), "clash")
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_one_row_per_edge_case_document(spark, planted, name):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 2**62]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_docs_df(spark, rows), planted
    )
    assert sorted(row.doc_id for row in result_df.collect()) == [-5, *range(9001, 9008)]


def test_empty_corpus_produces_no_tokens(spark, planted, tmp_path):
    write_input(tmp_path / "documents.parquet", DOCS_SCHEMA, [])
    for table in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / table).symlink_to(f"{planted}/{table}")
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "ids", "decoded", "n_tokens"],
        [],
    )
