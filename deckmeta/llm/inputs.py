"""Readers for the corpus tables and tokenizer model used by the named queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from deckmeta.llm.piece_vocabulary import Vocabulary
from deckmeta.sources.folder import Folder

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "benchmark": {"item_id": "long", "text": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "long", "embedding": "array<float>", "label": "int"},
}

_DEFAULT_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[name].items()
    )
    return Folder(spark, folder).read(f"{name}.parquet", schema)


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a model file, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_MODEL}."
        )
    return Vocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )
