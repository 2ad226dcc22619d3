"""Format conversations for training with a loss mask, and audit the output by parsing it back."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deckmeta.llm.batches import CHUNK_BYTES, split_batches, apply_per_row
from deckmeta.llm.chat_template import ChatSyntaxError, ChatTemplate
from deckmeta.llm.frames import select_and_cast
from deckmeta.llm.words import or_empty

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_SUMMARY_BATCH_SIZE = 10_000


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    trained_role: str = "assistant",
    part_characters: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Each turn is rendered with enough escaping to round-trip through the parser. Rendering runs before the shuffle, so
    long conversations do not skew it. Turns are then sorted and streamed into parts numbered from 0. A new part starts
    once ``part_characters`` is reached, so no row or task holds an unbounded conversation. Each part is parsed again,
    and the code point offsets of the ``trained_role`` texts become its loss spans.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last. Ties are broken by role, then by the rendered turn, and duplicate rows are preserved. Other columns are
    ignored, and empty input produces no rows.
    """
    typed_df = select_and_cast(
        turns_df, conv_id="long", turn="long", role="string", text="string"
    )
    rendered = apply_per_row(
        lambda text, role: (template.render(role, text),),
        "text string",
        *map(or_empty, ("text", "role")),
    )
    rendered_df = typed_df.withColumns(
        {"text": rendered["text"], "role": or_empty("role")}
    )
    sorted_df = rendered_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )
    assemble = partial(_assemble_parts, template, trained_role, part_characters)
    return sorted_df.select("text", "conv_id").mapInArrow(
        assemble, from_arrow_schema(_PARTS_SCHEMA)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate, in_order: bool = False
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and checksums for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Matching checksums on the source confirm that nothing was lost or injected. Set ``in_order``
    to skip the shuffle when the parts come directly from ``format_conversations``.
    """
    parts_df = (
        formatted_df
        if in_order
        else formatted_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    )
    audit = partial(_audit_batches, template)
    return parts_df.select("text", "conv_id", "loss_spans").mapInArrow(
        audit, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _group_by_conversation(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby(
        (row for chunk in split_batches(batches) for row in chunk.to_pylist()),
        itemgetter("conv_id"),
    )


def _batch_by_characters(
    rows: Iterable[dict], target_chars: int
) -> Iterator[list[dict]]:
    """Group rows into batches, flushing each once its total text length reaches ``target_chars``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["text"])
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _assemble_parts(
    template: ChatTemplate,
    trained_role: str,
    part_characters: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_parts() -> Iterator[dict]:
        for conv_id, turns in _group_by_conversation(batches):
            for part_index, part_turns in enumerate(
                _batch_by_characters(turns, part_characters)
            ):
                text = "".join(turn["text"] for turn in part_turns)
                parsed_turns = list(template.parse(text))
                if len(parsed_turns) != len(part_turns):
                    raise ChatSyntaxError(
                        f"The turns of conversation {conv_id} run into each other."
                    )
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role == trained_role
                ]
                yield {
                    "conv_id": conv_id,
                    "part": part_index,
                    "text": text,
                    "loss_spans": loss_spans,
                }

    for batch in _batch_by_characters(iter_parts(), CHUNK_BYTES):
        yield pa.RecordBatch.from_pylist(batch, _PARTS_SCHEMA)


def _audit_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = (
        _summarize_conversation(template, conv_id, parts)
        for conv_id, parts in _group_by_conversation(batches)
    )
    while summary_batch := list(islice(summaries, _SUMMARY_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(summary_batch, _SUMMARY_SCHEMA)


def _summarize_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_SUMMARY_SCHEMA.names, values))
