"""Tests for each corpus pipeline stage on dirty, edge-case and empty input."""

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.corpus import DOCUMENT_COLUMNS
from tickloom.plans.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(10)}
SHARED_PASSAGE = generate_text(50, 60)
# Deliberately corrupted or duplicated documents.
DIRTY_TEXTS = {
    20: None,
    21: "1234 5678 " * 40,
    22: generate_text(22, 150, "жа ши ко ва"),
    23: "### ".join(generate_text(23, 150).split()),
    24: CLEAN_TEXTS[1],
    25: CLEAN_TEXTS[2] + " Kilo banana",
    26: f"{generate_text(26, 80)}\n{SHARED_PASSAGE}",
    27: f"{SHARED_PASSAGE}\n{generate_text(27, 80)}",
}


def test_stages_remove_dirty_content_and_preserve_clean_documents(
    spark, tmp_path, scratch
):
    texts = CLEAN_TEXTS | DIRTY_TEXTS
    langs = ["xx" if doc_id in CLEAN_TEXTS else None for doc_id in texts]
    docs = make_documents(spark, list(texts.values()), list(texts), langs)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    remaining_ids = set(texts)
    for stage, dropped_ids in zip(
        STAGES.values(), [{20, 21, 22}, {23}, {24, 25}, set()]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert (
            docs.columns == DOCUMENT_COLUMNS
            and set(collect_by_id(docs)) == remaining_ids
        )
    expected = CLEAN_TEXTS | {
        26: f"{generate_text(26, 80)}\n",
        27: generate_text(27, 80),
    }
    assert sorted(collect_rows(docs)) == [
        (doc_id, text, "xx", None, len(text)) for doc_id, text in expected.items()
    ]

    scratch_paths_before = set(scratch.iterdir())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(scratch.iterdir()) - scratch_paths_before) == 1
    assert sorted(collect_rows(packed_df)) == sorted(
        collect_rows(STAGES["packing"](spark, docs, str(tmp_path)))
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name):
    texts = [CLEAN_TEXTS[0], CLEAN_TEXTS[0], CLEAN_TEXTS[1], *EDGE_CASE_TEXTS]
    ids = [-1, -1, None, *range(len(EDGE_CASE_TEXTS))]
    langs = ["xx", *[None] * (len(texts) - 1)]
    result_df = STAGES[name](
        spark, with_conflicting_columns(make_documents(spark, texts, ids, langs)), ""
    )
    output_ids = [row.doc_id for row in result_df.collect()]
    assert output_ids.count(-1) == 1 and None not in output_ids
    assert (0 in output_ids) == (name not in ("language_id", "quality_rules"))
    assert name == "packing" or result_df.columns == DOCUMENT_COLUMNS
    assert STAGES[name](spark, make_documents(spark, []), "").isEmpty()


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    result_df = STAGES["language_id"](
        spark, make_documents(spark, ["words", "123", None]), ""
    )
    assert collect_rows(result_df.select("text", "lang")) == [("words", None)]
