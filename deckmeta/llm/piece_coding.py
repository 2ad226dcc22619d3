"""Encode text as SentencePiece token ids and decode it, in a single pass without a shuffle."""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeta.llm.batches import split_batches
from deckmeta.llm.frames import (
    unpack_documents,
    pack_documents,
    select_and_cast,
    with_struct_fields,
)
from deckmeta.llm.piece_vocabulary import Segmenter, Vocabulary
from deckmeta.llm.words import or_empty

_ENCODED_COLUMNS = ["token_ids", "n_tokens", "round_trip"]
_WORD_BATCH_SIZE = 1 << 16


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Each distinct word is segmented once per batch. The ids match the SentencePiece library's, without BOS or EOS
    tokens. The only exception is a literal word boundary marker in the text, which uses byte fallback so that it is not
    decoded as a space. Ties between segmentations are broken in favour of the longer last piece.

    A null or empty text has no tokens. Rows are encoded independently, so document ids may be null or duplicated.
    """

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        bytes_by_id = pa.array(vocabulary.spellings())
        for texts in batches:
            yield from _encode_batch(segmenter, bytes_by_id, texts)

    return unpack_documents(
        with_struct_fields(pack_documents(docs), encode(or_empty("text"))),
        *_ENCODED_COLUMNS
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and invalid UTF-8 sequences
    become the Unicode replacement character.
    """
    bytes_by_id = pa.array(vocabulary.spellings())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            pa.record_batch({"ids": token_ids}) for token_ids in batches
        ):
            yield _decode_batch(bytes_by_id, chunk["ids"])

    text = F.make_valid_utf8(decode(F.coalesce("token_ids", F.array())).cast("string"))
    return select_and_cast(encoded, doc_id="long", token_ids="array<int>").select(
        "doc_id", text.alias("text")
    )


def _encode_batch(
    segmenter: Segmenter, bytes_by_id: pa.Array, texts: pa.Array
) -> Iterator[pa.Array]:
    """Encode a batch using one trie for all of its words, materializing tokens only one chunk at a time."""
    text_chunks = [
        chunk["text"]
        for chunk in split_batches([pa.record_batch({"text": texts.cast(pa.binary())})])
    ]
    pretokenized = [_pretokenize(text_chunk) for text_chunk in text_chunks]
    distinct_words = (
        pa.chunked_array([words.dictionary for words, _ in pretokenized], pa.string())
        .unique()
        .sort()
    )
    ids_by_word = _segment_words(segmenter, distinct_words)
    for text_chunk, (words, first_word_indices) in zip(text_chunks, pretokenized):
        word_tokens = ids_by_word.take(
            pc.index_in(words.dictionary, distinct_words)
        ).take(words.indices)
        token_ids = pa.ListArray.from_arrays(
            word_tokens.offsets.take(first_word_indices), word_tokens.values
        )
        round_trip = pc.equal(_decode_batch(bytes_by_id, token_ids), text_chunk)
        yield pa.StructArray.from_arrays(
            [token_ids, token_ids.value_lengths().cast(pa.int64()), round_trip],
            _ENCODED_COLUMNS,
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split it before every run of spaces.

    Return the dictionary-encoded words and each text's offset into them.
    """
    prefixed = [b" " + text if text else text for text in texts.to_pylist()]
    text_offsets = np.cumsum([0, *map(len, prefixed)])
    data = b"".join(prefixed)
    is_space = np.frombuffer(data + b" ", np.uint8) == ord(" ")
    is_boundary = is_space & ~np.roll(is_space, 1)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _segment_words(segmenter: Segmenter, sorted_words: pa.Array) -> pa.ListArray:
    batches = (
        sorted_words.slice(start, _WORD_BATCH_SIZE)
        for start in range(0, len(sorted_words), _WORD_BATCH_SIZE)
    )
    token_ids, offsets = array("i"), array("i", [0])
    for word_tokens in segmenter.segment(
        word for batch in batches for word in batch.to_pylist()
    ):
        token_ids.fromlist(word_tokens)
        offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(token_ids, np.int32)
    )


def _decode_batch(bytes_by_id: pa.Array, token_ids: pa.ListArray) -> pa.Array:
    """Concatenate the bytes for each list of token ids and strip the leading space added during encoding."""
    flat_ids = token_ids.flatten()
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(bytes_by_id))
    )
    pieces = bytes_by_id.take(pc.if_else(in_vocabulary, flat_ids, None)).fill_null(b"")
    offsets = pc.subtract(token_ids.offsets, token_ids.offsets[0])
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, ""), joined
    )
