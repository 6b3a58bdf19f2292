"""End-to-end tests of the corpus pipeline, using synthetic documents with one case per stage."""

import pytest
from pyspark.sql.functions import concat, length, lit, raise_error

import corpus_pipeline
from corpus_pipeline import STAGES, run, run_pipeline
from payledger.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_prose,
    with_clashing_columns,
)

TEST_ITEM = make_prose("test item", 30)
FOOTER = make_prose("footer", 60).replace("\n", " ")

ROWS = [
    *((n, f"{make_prose(n, 90)}\n{FOOTER}") for n in range(10)),
    (20, "$$$ " * 50),
    (21, make_prose(3, 90) + " again"),
    (22, f"{make_prose(22, 90)}\n{TEST_ITEM}"),
    (23, f"{make_prose(23, 900)}\n{TEST_ITEM}"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_corpus(spark, [(1, TEST_ITEM)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def make_documents(spark, rows):
    null_str = lit(None).cast("string")
    columns = {
        "lang": null_str,
        "source": null_str,
        "n_chars": length("text").cast("bigint"),
    }
    return make_corpus(spark, rows).withColumns(columns)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs = with_clashing_columns(
        make_documents(spark, ROWS + EDGE_CASE_ROWS), "kept", "n_lines", "n_tokens"
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        outputs[name] = docs.collect()

    def get_doc_ids(name: str) -> list[int]:
        return sorted(row.doc_id for row in outputs[name] if row.doc_id in range(900))

    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == [*range(10), 21, 22, 23]
    )
    (cleaned,) = (row for row in outputs["line_dedup"] if row.doc_id == 3)
    assert (cleaned.text, cleaned.n_chars) == (
        make_prose(3, 90),
        len(make_prose(3, 90)),
    )
    assert get_doc_ids("near_duplicates") == [*range(10), 22, 23]
    assert get_doc_ids("decontamination") == get_doc_ids("packing") == [*range(10), 23]
    assert {r.doc_id for r in outputs["packing"]} == {
        r.doc_id for r in outputs["decontamination"]
    }


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    make_documents(spark, [(1, "a")]).write.parquet(f"{folder}/documents.parquet")
    suffixes = iter([lit("b"), raise_error("stopped"), lit("c")])

    def add_suffix(spark, docs, sf_dir):
        return docs.withColumn("text", concat("text", next(suffixes)))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", add_suffix), ("second", add_suffix)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline(spark, folder, f"{folder}/stages")
    assert [
        row.text for row in run_pipeline(spark, folder, f"{folder}/stages").collect()
    ] == ["abc"]


def test_empty_corpus_returns_no_rows(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).count() == 0
