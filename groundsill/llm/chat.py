"""Rebuild conversations from the event log of a chat service, and render them for training.

The log follows ``EVENT_SCHEMA``. Each event identifies a message by ``turn``, its position in the
conversation, and ``message_id``, which orders the messages within a turn. Events are ordered by ``seq``:

- ``open`` starts a message with its ``role`` and optional ``text``.
- ``delta`` appends streamed ``text``.
- ``edit`` replaces the text.
- ``regenerate`` discards a response; subsequent deltas stream the new one.
- ``delete`` removes the message until it is reopened.

Long conversations are split into parts with a bounded number of messages, so no task has to hold one in full.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from groundsill.functions.batches import rows_to_batches
from groundsill.llm.frames import iter_chunk_slices
from groundsill.skew import broadcast_if_small
from groundsill.workspace import materialise

EVENT_SCHEMA = "conv_id bigint, seq bigint, turn bigint, message_id string, kind string, role string, text string"

# Event kinds in precedence order, which breaks ties between events with the same ``seq``.
EVENT_KINDS = ("open", "delta", "edit", "regenerate", "delete")

# Opening and closing control tokens per standard role. Other role names go between the first two fallback tokens.
TEMPLATE = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
FALLBACK_ROLE_TEMPLATE = ("[ROLE]", "[TEXT]", "[/ROLE]")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

_CONTROL_TOKENS = [
    *(token for pair in TEMPLATE.values() for token in pair),
    *FALLBACK_ROLE_TEMPLATE,
]
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")

# Matches the first character of a control token when the rest follows after zero or more backslashes.
_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in _CONTROL_TOKENS
)
_TO_ESCAPE = re.compile(f"({_CONTROL_PREFIX_PATTERN})")
_ESCAPED = re.compile(rf"({_CONTROL_PREFIX_PATTERN})\\")

_MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "precedence": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

Message = tuple[str, str]


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control token, including already escaped ones."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def replay_events(events: Iterable[dict]) -> list[Message]:
    """Replay ``events``, already sorted by ``seq``, and return the final (role, text) of each message in order."""
    roles, fragments, deleted = {}, {}, set()
    for event, _ in groupby(events):
        key, kind = (event["turn"], event["message_id"]), event["kind"]
        if kind == "delete":
            deleted.add(key)
        elif kind == "delta":
            fragments.setdefault(key, []).append(event["text"])
        elif kind in ("open", "edit", "regenerate"):
            fragments[key] = [event["text"]]
        if kind == "open":
            roles[key] = event["role"]
            deleted.discard(key)
    return [
        (roles.get(key, ""), "".join(fragments[key]))
        for key in sorted(fragments.keys() - deleted)
    ]


def render(messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template, returning the text and the code point spans of the assistant's content."""
    turns, spans, length = [], [], 0
    for role, text in messages:
        opening, closing = TEMPLATE.get(role) or (
            FALLBACK_ROLE_TEMPLATE[0] + escape(role) + FALLBACK_ROLE_TEMPLATE[1],
            FALLBACK_ROLE_TEMPLATE[2],
        )
        turns.append(opening + escape(text) + closing)
        if role == TRAINED_ROLE:
            spans.append(
                (length + len(opening), length + len(turns[-1]) - len(closing))
            )
        length += len(turns[-1])
    return "".join(turns), spans


def parse(rendered: str) -> Iterator[Message]:
    """Parse text produced by :func:`render` back into messages."""
    role_by_token = {opening: role for role, (opening, _) in TEMPLATE.items()}
    segments = _CONTROL_TOKEN_PATTERN.split(rendered)
    for token, text in zip(segments[1::2], segments[2::2]):
        if token == FALLBACK_ROLE_TEMPLATE[0]:
            role_by_token[FALLBACK_ROLE_TEMPLATE[1]] = unescape(text)
        elif token in role_by_token:
            yield role_by_token[token], unescape(text)


def _sort_events(events: DataFrame, *group_cols: str) -> DataFrame:
    """Restore the ``kind`` column and sort each partition by ``group_cols``, then in replay order."""
    sort_cols = dict.fromkeys(
        [*group_cols, "seq", "precedence", "turn", "message_id", "role", "text"]
    )
    return events.withColumn(
        "kind", expr(f"get(array{EVENT_KINDS}, precedence - 1)")
    ).sortWithinPartitions(*sort_cols)


def _replay_groups(
    batches: Iterator[pa.RecordBatch], *group_cols: str
) -> Iterator[tuple[tuple, list[Message]]]:
    events = (
        event
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
        for event in batch[chunk].to_pylist()
    )
    return (
        (key, replay_events(group))
        for key, group in groupby(events, itemgetter(*group_cols))
    )


def _replay_to_message_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    open_code, delete_code = (
        1 + EVENT_KINDS.index(kind) for kind in ("open", "delete")
    )
    messages = _replay_groups(batches, "conv_id", "turn", "message_id")
    rows = (
        (key[0], open_code, *state[0]) if state else (key[0], delete_code, "", "")
        for key, state in messages
    )
    return rows_to_batches(rows, _MESSAGE_SCHEMA, size_of=lambda row: 64 + len(row[3]))


def _format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, len(messages), *render(messages))
        for key, messages in _replay_groups(batches, "conv_id", "part")
    )
    return rows_to_batches(rows, _RENDERED_SCHEMA, size_of=lambda row: 64 + len(row[3]))


def _compact_log(events: DataFrame) -> DataFrame:
    """Compact the log to one equivalent event per message, with ``turn`` set to the message's zero-based index.

    Each range partition is replayed and counted independently; only the counts are combined in a single task.
    """
    key_cols = ["conv_id", "turn", "message_id"]
    sorted_df = _sort_events(events.repartitionByRange(*key_cols), *key_cols)
    compacted_df = sorted_df.mapInArrow(
        _replay_to_message_batches, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    compacted_df = materialise(
        compacted_df.withColumns(
            {"range": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    counts_df = compacted_df.groupBy("conv_id", "range").agg(
        count("*").alias("size"), F.min("row").alias("first")
    )
    offset = (
        F.sum("size").over(Window.partitionBy("conv_id").orderBy("range"))
        - col("size")
        - col("first")
    )
    offsets_df = materialise(
        counts_df.select("conv_id", "range", offset).toDF(
            "own_id", "own_range", "shift"
        )
    )
    joined_df = compacted_df.join(
        broadcast_if_small(offsets_df), expr("conv_id <=> own_id AND range = own_range")
    )
    return joined_df.selectExpr(
        *_MESSAGE_SCHEMA.names, "0L AS seq", "row + shift AS turn", "'' AS message_id"
    )


def _format_log(events: DataFrame, part: Column) -> DataFrame:
    sorted_df = _sort_events(
        events.repartition("conv_id", part).withColumn("part", part), "conv_id", "part"
    )
    return sorted_df.mapInArrow(_format_parts, from_arrow_schema(_RENDERED_SCHEMA))


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay an event log and render the final messages with the chat template.

    Returns one row per ``conv_id`` and ``part``. Parts are numbered from 0, and each covers the next
    ``turns_per_part`` messages in the log, including deleted ones, regardless of their ``turn`` values. A typical
    conversation is one row; the full ``text`` of a longer one is the concatenation of its parts. ``loss_spans``
    holds the zero-based code point ranges of the assistant's content, and ``n_turns`` is the message count.

    The log is scanned more than once, first to count events per conversation. Conversations with at most
    ``turns_per_part`` events are shuffled once; longer ones are first compacted to one event per message.

    Events are deduplicated. Those with the same ``seq`` are applied in the order open, delta, edit,
    regenerate, delete, and then by text. Unknown kinds and extra columns are ignored. A null ``seq``
    sorts first, a null ``turn`` defaults to 0, a null ``message_id``, ``role`` or ``text`` is treated as empty,
    and all rows with a null ``conv_id`` form one conversation. ``role`` is only read from ``open`` events, so a
    message that was never opened has an empty role.
    """
    # Deltas are short, so keep per-row shuffle overhead low by omitting values that can be recomputed afterwards.
    normalised_df = events.selectExpr(
        "bigint(conv_id) AS conv_id",
        "seq",
        f"int(array_position(array{EVENT_KINDS}, kind)) AS precedence",
        "coalesce(turn, 0) AS turn",
        "coalesce(string(message_id), '') AS message_id",
        "if(kind = 'open', coalesce(role, ''), '') AS role",
        "coalesce(make_valid_utf8(text), '') AS text",
    )
    counts_df = normalised_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = materialise(
        counts_df.where(col("count") > turns_per_part).select("long_id")
    )
    if long_ids_df.isEmpty():
        return _format_log(normalised_df, lit(0))
    long_ids_df = broadcast_if_small(long_ids_df)
    short_df, long_df = (
        normalised_df.join(long_ids_df, expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    return _format_log(short_df, lit(0)).union(
        _format_log(_compact_log(long_df), floor(col("turn") / turns_per_part))
    )
