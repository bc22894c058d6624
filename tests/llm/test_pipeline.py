"""Tests that each pipeline stage removes only the synthetic documents it targets."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, prose
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_toxic_corpus
from tests.support import make_arrow_table, collect_sorted_tuples
from treeferry.storage import save


@pytest.fixture(scope="module")
def item() -> str:
    return " ".join(prose(random.Random(11), 25))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, item) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(LABEL_SCHEMA, [(n, int(n % 10 == 0)) for n in range(400)]),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", [(1, item)]),
        corpus_dir / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id BIGINT, text STRING", []),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, data_dir, item):
    rows = generate_toxic_corpus(600)
    long_text = " ".join(prose(random.Random(12), 12_000))
    rows += [
        (701, rows[1][1]),
        (2, rows[2][1]),
        (702, None),
        (703, " "),
        (None, "kept without an id", None),
    ]
    rows += [
        (704, long_text),
        (705, long_text + " and more"),
        (706, f"Question: {item}?"),
    ]
    docs_df = documents(spark, rows)
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        output_df = save(stage(spark, docs_df, data_dir))
        removed_by_stage.append(
            collect_sorted_tuples(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        )
        assert output_df.columns == (
            docs_df.columns
            if len(removed_by_stage) < 5
            else ["doc_id", "n_tokens", "ids", "decoded"]
        )
        docs_df = output_df
    toxic_ids = sorted(((n,) for n in range(0, 600, 10)), key=repr)
    assert removed_by_stage == [
        toxic_ids,
        [(2,), (701,), (702,)],
        [(705,)],
        [(706,)],
        [],
    ]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0
