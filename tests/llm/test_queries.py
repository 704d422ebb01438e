"""Test the predefined queries against their reference SQL, and the pipeline end to end."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelrank.llm.__main__ import main
from reelrank.llm.frames import materialize_step
from reelrank.llm.tables import SCHEMAS, read_corpus_table
from reelrank.queries import get_reference_sql, find_queries
from tests.llm.support import assert_passed_through, random_text, with_clashing_columns
from tests.support import arrow_table, assert_matches_sql, sample_dir, collect_tuples

QUERIES = find_queries(["reelrank.llm"])


def write_tables(output_dir, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(QUERIES[name])]
)
def test_exact_queries_match_reference_sql(spark, tmp_path, name):
    edge_case_dir = write_tables(
        tmp_path,
        documents=[
            (*row, None, None, None) for row in [(1, None), (2, "É a-B"), (2, "a b")]
        ],
        benchmark=[(9, "a b"), (10, "É"), (11, None), (100, "B")],
        embeddings=[
            (100 * i, vector, None)
            for i, vector in enumerate(
                [[0.3, -0.7], [-1e-9, 2.0], None, [1.0, float("nan")]] * 2
            )
        ],
    )
    for data_dir in (sample_dir("sf0.01"), edge_case_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(QUERIES[name])
        )


def test_cli_writes_query_result(spark, tmp_path):
    main(
        [
            "nearest_vectors",
            "--data",
            sample_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["rank"].to_pylist()) == set(range(1, 11))


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(0)
    question = random_text(rng, 12)
    footer = random_text(rng, 8)
    corpus = [f"{random_text(rng, 150)}\n{footer}" for _ in range(60)]
    # Low-quality documents, deliberately corrupted for the test.
    corpus += [random_text(rng, 80).upper().replace(" ", "!! ") for _ in range(40)]
    near_duplicate = corpus[1].splitlines()[0].replace(" ", "\n", 3)
    corpus += [corpus[0], near_duplicate, f"{random_text(rng, 150)} {question}"]
    data_dir = write_tables(
        tmp_path,
        documents=[
            (i, text, "xx", "aab"[i % 3], len(text)) for i, text in enumerate(corpus)
        ],
        labels=[(i, int(i < 60), None) for i in range(0, 100, 2)],
        benchmark=[(1, question)],
    )
    docs = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    input_dtypes = docs.dtypes
    remaining_ids = set(range(103))
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_step(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        removed_by_stage.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [set(range(60, 100)), {100}, {101}, {102}]
    assert_passed_through(docs)
    for doc_id, text, n_chars in collect_tuples(docs, "doc_id", "text", "n_chars"):
        assert (footer in text) == (doc_id == 0) and n_chars == len(text)

    mixture = corpus_pipeline.run(spark, data_dir).toPandas()
    assert mixture.source.value_counts().to_dict() == {"a": 32, "b": 20}
    assert set(mixture.doc_id) <= remaining_ids and sorted(mixture.position) == list(
        range(52)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
