import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deckmeta.llm.frames import settle
from deckmeta.llm.piece_coding import decode_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Sign up for our letter and never miss a thing"
BENCHMARK_ITEM = "\n".join(
    generate_text(part, 15) for part in ("question", "options", "answer")
)


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, 80).replace(" ", "$$$ ")


TEXTS = {
    **{i: generate_text(i, 80) for i in range(12)},
    **{20 + i: generate_corrupted_text(20 + i) for i in range(9)},
    30: "too short",
    40: f"{generate_text(40, 80)}\n{FOOTER}",
    41: f"{generate_text(41, 80)}\n{FOOTER}!",
    42: generate_text(0, 80),
    43: f"{generate_text(2, 80)}\nOnly this line is new",
    50: generate_text(1, 80).replace(" ", "\n", 1).replace(" ", "\t"),
    60: f"{generate_text(60, 40)} {BENCHMARK_ITEM} {generate_text(70, 40)}",
    61: f"{generate_text(61, 40)} {BENCHMARK_ITEM} {generate_text(71, 40)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(doc_id, text, "xx", "web", len(text)) for doc_id, text in TEXTS.items()],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id < 20)) for doc_id in range(28)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_stages_drop_expected_documents_and_encode_the_rest(spark, folder, vocabulary):
    docs_df, expected_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        TEXTS
    )
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{*range(20, 29), 30}, {42, 43}, {50}, {60, 61}]
    ):
        input_schema, docs_df = docs_df.schema, settle(stage(spark, docs_df, folder))
        expected_ids -= removed_ids
        assert docs_df.schema == input_schema
        assert {
            row.doc_id
            for row in docs_df.filter(F.col("n_chars") == F.length("text")).collect()
        } == expected_ids

    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder), vocabulary)
    assert dict(decoded_df.collect()) == {
        doc_id: TEXTS[doc_id] for doc_id in expected_ids
    } | {41: generate_text(41, 80)}


@pytest.mark.parametrize(
    ("number", "dropped"), [(0, len(EDGE_CASE_ROWS)), (1, 0), (2, 4), (3, 0), (4, 0)]
)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, number, dropped):
    _, stage = corpus_pipeline.STAGES[number]
    docs_df = table(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    conflicting_columns = [
        F.lit("x").alias(name)
        for name in ("kept", "kept_text", "contaminated", "token_ids", "lang", "TEXT")
    ]
    assert (
        len(stage(spark, docs_df.select("*", *conflicting_columns), folder).collect())
        == len(EDGE_CASE_ROWS) - dropped
    )
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []


def test_stages_process_long_texts_without_truncation(spark, folder, vocabulary):
    """The content each stage must detect is placed at the end of the text."""
    clean_text = generate_text("clean", 60_000)
    contaminated_prefix = generate_text("leaking", 60_000)
    texts = [
        f"{FOOTER}\n{clean_text}\n{FOOTER}",
        f"{FOOTER} {clean_text}".replace(" ", "\t"),
        f"{contaminated_prefix} {BENCHMARK_ITEM}",
    ]
    docs_df = table(
        spark,
        [(100 + i, text, "xx", "web", len(text)) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, [3, 3, 2, 1, 1]):
        docs_df = settle(stage(spark, docs_df, folder))
        assert docs_df.count() == expected_count
    assert dict(decode_pieces(docs_df, vocabulary).collect()) == {
        100: f"{FOOTER}\n{clean_text}"
    }
