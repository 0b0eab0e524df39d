"""End-to-end pipeline test on the sample with injected rows, plus per-stage edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import rows
from tests.llm.made_up import sample
from tests.made_up_fleet import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The password and spam text are synthetic test data.
PASSWORD = "password=hunter2hunter2"
SPAM_TEXT = "WIN!! BIG!! NOW!! " * 40


@pytest.fixture(scope="module")
def clean(medium_fleet) -> list[str]:
    """Return high-quality sample texts with no shared content and nothing to redact."""
    high_quality_ids = {
        row["doc_id"] for row in sample(medium_fleet, "labels") if row["quality"]
    }
    item_texts = [item["text"] for item in sample(medium_fleet, "benchmark")]
    texts = [
        doc["text"]
        for doc in sample(medium_fleet, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    clean_texts = [
        t
        for t in texts
        if not any(map(str.isdigit, t)) and not any(item in t for item in item_texts)
    ]
    return list(
        {len(text) // 1000: text for text in clean_texts if len(text) > 2000}.values()
    )


def test_applies_all_stages_and_resumes_interrupted_run(
    spark, medium_fleet, clean, tmp_path, monkeypatch
):
    item_text = sample(medium_fleet, "benchmark")[0]["text"]
    injected_texts = {
        -1: clean[0] + " More.",
        -2: clean[0],
        -3: clean[0],
        -4: f"{clean[1]}\n{item_text}",
    }
    injected_texts |= {
        -5: f"{clean[2]} {PASSWORD}",
        -6: SPAM_TEXT,
        -7: None,
        -8: clean[3],
    }
    docs = sample(medium_fleet, "documents") + [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{medium_fleet}/{table}.parquet")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:2]] + stages[2:]
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    redacted = f"{clean[2]} [REDACTED]"
    assert sorted(
        rows(result_df.filter("doc_id < 0"), "doc_id", "text", "n_chars", "lossless")
    ) == [
        (-8, clean[3], None, True),
        (-5, redacted, len(redacted), True),
        (-3, clean[0], None, True),
    ]
    assert result_df.count() > 0.7 * len(docs)


# Expected row count per stage, given a null text, an empty text and a duplicated row with a null ID.
RETAINED_BY_STAGE = {
    "quality": 2,
    "near_dedup": 2,
    "decontamination": 4,
    "secrets": 4,
    "sentencepiece": 4,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, small_fleet, clean, name, stage
):
    input_rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(None, clean[0], None, "a", 1)] * 2,
    ]
    extra_cols = {
        column: F.lit(1)
        for column in ("score", "_class", "_original", "_contaminated", "secrets")
    }
    docs = create_df(spark, DOCUMENTS_SCHEMA, *input_rows).withColumns(extra_cols)
    result_df = stage(spark, docs, small_fleet)
    assert (
        result_df.dtypes[: None if name != "sentencepiece" else len(docs.columns)]
        == docs.dtypes
    )
    retained_rows = rows(result_df, *docs.columns)
    assert len(retained_rows) == RETAINED_BY_STAGE[name] and set(retained_rows) <= set(
        rows(docs)
    )
    assert stage(spark, docs.limit(0), small_fleet).collect() == []
