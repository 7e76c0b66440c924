"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest

import corpus_pipeline
from bincard.llm import byte_bpe
from tests.llm.support import RANKS, make_edge_case_rows, generate_text
from tests.support import create_dataframe, collect_sorted_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_key string"
ITEM = generate_text(5000, 12)
PASSAGE = f"[{generate_text(5001, 60)}]"


def store(spark, data_dir, rows: list[tuple]) -> str:
    docs = [
        (doc_id, text, None, "web", text and len(text) or None, "mine")
        for doc_id, text in rows
    ]
    create_dataframe(spark, COLUMNS, docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_dataframe(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.range(120).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    texts = {
        doc_id: generate_text(1000 + doc_id, 50 + doc_id % 20 * 7)
        for doc_id in range(200)
    }
    low_quality = {
        doc_id: generate_text(doc_id, 90).replace(" ", "$$$ ")
        for doc_id in range(300, 340)
    }
    texts |= low_quality | {
        400: texts[7],
        401: texts[150] + "more",
        402: generate_text(402, 90) + PASSAGE,
    }
    texts |= {403: PASSAGE + generate_text(403, 90), 404: generate_text(404, 90) + ITEM}
    data_dir = store(spark, tmp_path, list(texts.items()))
    expected_changes = [
        dict.fromkeys(low_quality),
        {400: None, 401: None},
        {403: generate_text(403, 90)},
        {404: None},
    ]

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        assert docs.schema == input_df.schema
        assert collect_sorted_rows(docs) == [
            (doc_id, text, None, "web", len(text), "mine")
            for doc_id, text in texts.items()
        ]

    decoded_df = byte_bpe.decode(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), RANKS
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (doc_id, text.encode()) for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    ("rows", "left"), [([], 0), (make_edge_case_rows(), len(make_edge_case_rows()) - 2)]
)
def test_pipeline_handles_edge_cases_and_empty_tables(
    spark, tmp_path, monkeypatch, rows, left
):
    monkeypatch.setattr(
        "sys.argv",
        ["corpus_pipeline.py", store(spark, tmp_path, rows), f"{tmp_path}/ids"],
    )
    corpus_pipeline.main()
    encoded_df = spark.read.parquet(f"{tmp_path}/ids")
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "ids", "n_tokens"],
        left,
    )
