"""From raw documents to token ids: filter by quality, remove repeats and benchmark leaks, and encode what is left.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Every stage takes a session, the previous stage's output, and the directory containing the other tables. All but the
last return the ``documents`` schema and drop any extra columns. Empty input produces empty output, and no stage
truncates long texts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.llm.decontamination import find_benchmark_items, add_long_lines_as_items
from deckmeta.llm.frames import select_and_cast, settle
from deckmeta.llm.inputs import TABLE_SCHEMAS, read_corpus_table, read_vocabulary
from deckmeta.llm.line_dedup import remove_repeated_lines
from deckmeta.llm.piece_coding import encode_pieces
from deckmeta.llm.quality_rules import evaluate_quality, learn_quality_rules
from deckmeta.llm.simhash import drop_near_duplicates
from deckmeta.llm.words import split_words
from deckmeta.session import build_session

_DOCUMENT_COLUMNS = TABLE_SCHEMAS["documents"]
_MIN_DOCUMENT_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed thresholds or the rules learned from ``labels``, and null or empty texts."""
    docs = select_and_cast(docs, **_DOCUMENT_COLUMNS)
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return evaluate_quality(docs, rules).filter("kept").select(*_DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Null and empty texts pass through unchanged.

    A document is dropped if it loses most of its text and falls below the quality rules' minimum word count. Such a
    stub is the remainder of a near-duplicate, which the next stage could no longer detect.
    """
    deduped = remove_repeated_lines(select_and_cast(docs, **_DOCUMENT_COLUMNS))
    unchanged = F.size("removed_lines") == 0
    text = F.col("kept_text")
    n_chars = F.when(unchanged, F.col("n_chars")).otherwise(F.length(text))
    is_stub = (
        ~unchanged
        & (2 * F.length(text) < F.length("text"))
        & (F.size(split_words(text)) < _MIN_DOCUMENT_WORDS)
    )
    return (
        deduped.filter(~is_stub)
        .withColumns({"text": text, "n_chars": n_chars})
        .select(*_DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Duplicate rows form a cluster, as do all texts with no words."""
    return drop_near_duplicates(
        select_and_cast(docs, **_DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match.

    Line deduplication has already removed the inner lines of any item quoted twice, so any long line of an item
    counts as a match.
    """
    items = add_long_lines_as_items(read_corpus_table(spark, sf_dir, "benchmark"))
    flagged = find_benchmark_items(select_and_cast(docs, **_DOCUMENT_COLUMNS), items)
    return flagged.filter(~F.col("contaminated")).select(*_DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, with a round-trip check. Null and empty texts produce no tokens."""
    encoded = encode_pieces(
        select_and_cast(docs, **_DOCUMENT_COLUMNS), read_vocabulary()
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "round_trip", "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
