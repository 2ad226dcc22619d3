"""Named queries that run each corpus operator on a full table and report the results."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckmeta.llm.decontamination import find_benchmark_items
from deckmeta.llm.inputs import read_corpus_table, read_vocabulary
from deckmeta.llm.language_id import identify_languages, train_language_model
from deckmeta.llm.line_dedup import remove_repeated_lines
from deckmeta.llm.minhash import group_similar_documents
from deckmeta.llm.piece_coding import encode_pieces
from deckmeta.llm.quality_rules import evaluate_quality, learn_quality_rules
from deckmeta.llm.secret_scan import DETECTORS, scan_secrets
from deckmeta.llm.simhash import group_near_duplicates
from deckmeta.llm.substring_dedup import remove_repeated_passages
from deckmeta.llm.suffix_dedup import remove_long_repeats
from deckmeta.llm.text_statistics import COUNT_COLUMNS
from deckmeta.llm.words import or_empty, split_words

REPEATED_PASSAGES_SQL = (
    files(__package__).joinpath("repeated_passages.sql").read_text(encoding="utf-8")
)
SIMILAR_DOCUMENT_GROUPS_SQL = (
    files(__package__)
    .joinpath("similar_document_groups.sql")
    .read_text(encoding="utf-8")
)


def report_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents and return each document's removed word count and retained text hash."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.array_join(split_words("kept_text"), " "), 256)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest.alias("kept_sha256"),
        F.size("removed").alias("n_spans"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets as ``kind:start:end``, with counts by kind and verdict.

    The ``source`` column is used as the owner, and each document is treated as its own repository. ``base_sha256``
    hashes the findings that are confirmed by a pattern match alone.
    """

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def count_secrets(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        owner="source",
        repository="doc_id",
    )
    return scanned.select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in high_confidence_kinds),
        F.sha2(
            format_spans(
                F.filter(
                    "secrets", lambda secret: secret.kind.isin(high_confidence_kinds)
                )
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "doubtful")
        ),
    )


def report_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return each document's removed byte count and retained bytes hash."""
    deduplicated = remove_long_repeats(read_corpus_table(spark, data_dir, "documents"))
    n_spans = F.size("removed").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def report_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clustered = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clustered.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster at an 80% Jaccard threshold on word bigrams, and whether the document is kept."""
    clustered = group_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2, min_percent=80
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def report_piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), read_vocabulary(model_path)
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def report_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def report_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line and return each document's removed lines and retained text."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select(
        "doc_id",
        "n_lines",
        n_removed,
        "removed_lines",
        or_empty("kept_text").alias("kept_text"),
    )


def report_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance to a match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("items").cast("long").alias("n_items"),
        F.array_min("items.edits").alias("min_edits"),
        F.col("items.item_id").alias("item_ids"),
    )
