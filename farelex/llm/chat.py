"""Format conversations as training text, with a loss mask and a list of attachments."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, struct

from farelex.llm.chat_parts import (
    ChatFormat,
    Flattener,
    parse_turns,
    parse_parts,
    unescape,
)
from farelex.llm.columns import null_to_empty
from farelex.llm.records import map_records

PARTS_TYPE = """array<struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>>"""
SEGMENT_TURNS = 256
SEGMENT_CHARS = 1 << 20

_SEGMENT_SCHEMA = """conv_id long, segment struct<block: long, piece: long>, text string, n_turns long,
    n_tokens long, loss_spans array<struct<start: long, end: long>>, attachments array<struct<
    placeholder: string, type: string, uri: string, start: long, tokens: long>>, is_whole boolean"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, n_attachments long"""
_LAST_BLOCK = 2**63 - 1


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    segment_turns: int = SEGMENT_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the chat template to ``(conv_id, turn, role, parts)`` rows; parts use ``PARTS_TYPE``.

    Returns ``conv_id``, ``segment``, ``text``, ``n_turns``, ``n_tokens`` with all attachments
    expanded, the ``loss_spans`` of the text, and the ``attachments`` in order, each with its
    placeholder, type, URI, offset and token count.

    A typical conversation produces one row, marked ``is_whole``. Long conversations are split on
    turn boundaries, at every multiple of ``segment_turns`` and after ``segment_chars`` characters,
    to distribute them across tasks and limit row size. Concatenating the texts in ``segment``
    order reconstructs the conversation.

    Null roles, texts and parts are treated as empty, and text is never truncated. Null turn numbers
    sort last. Rows with duplicate turn numbers are all kept, ordered by role and content. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored; empty input yields no rows.
    """

    def format_partition(records: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, block), group in groupby(records, itemgetter("conv_id", "block")):
            segments = _format_segments(
                group, chat_format, segment_chars, is_whole=block == 0
            )
            for segment_index, segment in enumerate(segments):
                yield {"conv_id": conv_id, "segment": (block, segment_index), **segment}

    block = coalesce(floor(col("turn") / segment_turns), lit(_LAST_BLOCK)).alias(
        "block"
    )
    role = null_to_empty("role").alias("role")
    df = turns.select(col("conv_id").cast("long"), block, "turn", role, "parts")
    # A sentinel row with a null role in block 0 marks a conversation that has other blocks.
    sentinels_df = (
        df.filter("block != 0").select("conv_id", lit(0).alias("block")).distinct()
    )
    df = df.unionByName(sentinels_df, allowMissingColumns=True)
    sorted_df = df.repartition("conv_id", "block").sortWithinPartitions(*df.columns)
    return map_records(sorted_df, format_partition, _SEGMENT_SCHEMA)


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute checksums and counts per formatted conversation, for validation against its source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.

    Unsplit conversations are hashed map-side, so only the text of split ones is shuffled. Partial
    SHA-256 hashes cannot be merged, so a single task streams through each split conversation,
    holding only a few segments in memory at a time.
    """

    def digest_unsplit(records: Iterator[dict]) -> Iterator[dict]:
        for segment in records:
            if segment["is_whole"]:
                yield {
                    "conv_id": segment["conv_id"],
                    "digests": _compute_digests([segment]),
                }
            else:
                yield segment

    def finalize_digests(records: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(records, itemgetter("conv_id")):
            first = next(group)
            yield {
                "conv_id": conv_id,
                **(first["digests"] or _compute_digests(chain([first], group))),
            }

    partial_df = map_records(
        segments, digest_unsplit, f"{_SEGMENT_SCHEMA}, digests struct<{_DIGEST_SCHEMA}>"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_records(sorted_df, finalize_digests, f"conv_id long, {_DIGEST_SCHEMA}")


def _format_segments(
    turns: Iterable[dict], chat_format: ChatFormat, segment_chars: int, is_whole: bool
) -> Iterator[dict]:
    flattener = Flattener(chat_format)
    for turn in turns:
        if turn["role"] is None:
            is_whole = False
            continue
        if flattener.n_turns and flattener.n_chars >= segment_chars:
            yield flattener.result() | {"is_whole": False}
            flattener = Flattener(chat_format)
            is_whole = False
        flattener.add_turn(turn["role"], parse_parts(turn["parts"] or ()))
    if flattener.n_turns:
        yield flattener.result() | {"is_whole": is_whole}


def _compute_digests(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for segment in segments:
        text = segment["text"]
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]])
            for span in segment["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        counts.update(
            n_turns=len(turns),
            loss_chars=len(loss_text),
            formatted_chars=len(text),
            n_tokens=segment["n_tokens"],
            n_attachments=len(segment["attachments"]),
        )
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
