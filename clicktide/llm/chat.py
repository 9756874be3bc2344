"""Reconstruct conversations from event logs and render them for training."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from hashlib import sha256
from itertools import batched, groupby, product, starmap
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.llm.texts import SPANS_TYPE

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
SECTION_SCHEMA = f"conv_id bigint, first_turn bigint, first_message_id bigint, n_turns bigint, formatted string, loss_spans {SPANS_TYPE}"
AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

_BATCH_CHARS = 4 << 20


class ChatTemplate:
    """Chat template that wraps each turn in its role's opening and closing markers.

    Unknown roles fall back to the ``other`` markers, which also enclose the role name. Escaping doubles backslashes
    and inserts a backslash after the first character of any marker. This prevents marker injection and is reversible.
    """

    def __init__(
        self, markers: Mapping[str, tuple[str, str]], other: tuple[str, str, str]
    ):
        self._markers, self._other = dict(markers), other
        self._roles = {opener: role for role, (opener, _) in markers.items()}
        tokens = sorted(
            {*other, *(marker for pair in markers.values() for marker in pair)}
        )
        if len({*self._roles, other[0]}) <= len(markers):
            raise ValueError("each role needs an opening marker of its own")
        for token, other_token in product(tokens, repeat=2):
            overlaps = any(
                other_token.startswith(token[offset:])
                for offset in range(1, len(token))
            )
            if (
                len(token) < 2
                or "\\" in token
                or overlaps
                or (other_token != token and other_token in token)
            ):
                raise ValueError(
                    f"the marker {token!r} is too short, holds a backslash or overlaps {other_token!r}"
                )
        self._control = re.compile(f"({'|'.join(map(re.escape, tokens))})")
        start_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in tokens
        )
        self._unsafe = re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def frame(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix that wrap an escaped message for this role."""
        opener, separator, closer = self._other
        return self._markers.get(role) or (
            opener + self.escape(role) + separator,
            closer,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn."""
        parts = iter(self._control.split(formatted)[1:])
        for opener in parts:
            role = self._roles.get(opener)
            if role is None:
                role = self.unescape(next(parts))
                _separator = next(parts)
            text = next(parts)
            _closer = next(parts)
            _between = next(parts)
            yield role, self.unescape(text)


DEFAULT_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[SAYS]", "[/ROLE]"),
)


class _Event(NamedTuple):
    conv_id: int | None
    stretch: int | None
    turn: int | None
    message_id: int | None
    seq: int | None
    kind: str
    role: str
    text: str


def _replay_message_events(events: Iterable[_Event]) -> tuple[str, str] | None:
    """Replay a message's events and return its final role and text, or None if it was deleted or never created."""
    role, chunks = "", None
    for event, _duplicates in groupby(events):
        match event.kind:
            case "message" | "edit" | "regenerate":
                chunks = [event.text]
            case "delta" if chunks is not None:
                chunks.append(event.text)
            case "delete":
                chunks = None
            case _:
                continue
        role = event.role or role
    return None if chunks is None else (role, "".join(chunks))


def _build_sections(
    events: Iterable[_Event], template: ChatTemplate, trained: frozenset, max_chars: int
) -> Iterator[tuple]:
    for (conv_id, _), bucket_events in groupby(
        events, lambda event: (event.conv_id, event.stretch)
    ):
        first_key, turns, spans, length = None, [], [], 0
        for message_key, message_events in groupby(
            bucket_events, lambda event: (event.turn, event.message_id)
        ):
            if (message := _replay_message_events(message_events)) is None:
                continue
            if length >= max_chars:
                yield conv_id, *first_key, len(turns), "".join(turns), spans
                first_key, turns, spans, length = None, [], [], 0
            role, text = message
            (prefix, suffix), body = template.frame(role), template.escape(text)
            if role in trained:
                spans.append((length + len(prefix), length + len(prefix) + len(body)))
            turns.append(prefix + body + suffix)
            first_key = first_key or message_key
            length = length + len(turns[-1])
        if turns:
            yield conv_id, *first_key, len(turns), "".join(turns), spans


def _render_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, **options
) -> Iterator[pa.RecordBatch]:
    events = (
        _Event(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffer, buffered_chars = [], 0
    for section in _build_sections(events, **options):
        buffer.append(dict(zip(schema.names, section)))
        buffered_chars += len(buffer[-1]["formatted"])
        if buffered_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_roles: Iterable[str] = ("assistant",),
    section_turns: int = 256,
    section_chars: int = 1 << 20,
) -> DataFrame:
    """Replay an ``EVENT_SCHEMA`` log and render the final messages as ``SECTION_SCHEMA`` rows.

    Messages are ordered by ``turn`` and ``message_id``, and each message's events are applied in ``seq`` order:
    ``message`` creates it, ``delta`` appends text, ``edit`` replaces the text, ``regenerate`` starts a replacement
    response, and ``delete`` removes it. ``loss_spans`` holds the code point ranges of the escaped text for
    ``trained_roles``.

    Most conversations produce one row. Long ones are split at message boundaries, first into buckets of
    ``section_turns`` turns that are processed in parallel, then whenever a section reaches ``section_chars``.
    Concatenating the sections in ``first_turn``, ``first_message_id`` order reproduces the full conversation.

    Null numeric values sort last, and messages with a null turn form a final section. All rows with a null ``conv_id``
    form one conversation. A null role or text is treated as an empty string. Identical events are deduplicated, and
    ties in ``seq`` are broken by kind, role and text. Events with an unknown or null kind are ignored, as are deltas
    for a message that does not exist. An empty log or a conversation with no remaining messages produces no rows.
    Other columns are not read.
    """
    if min(section_turns, section_chars) < 1:
        raise ValueError("a section must have room for something")
    numeric_cols = [
        F.col(name).cast("bigint") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    string_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("kind", "role", "text")
    ]
    log_df = events_df.select(*numeric_cols, *string_cols).withColumn(
        "stretch", F.expr(f"turn div {section_turns}")
    )
    schema = StructType.fromDDL(SECTION_SCHEMA)
    options = {
        "template": template,
        "trained": frozenset(trained_roles),
        "max_chars": section_chars,
    }
    return (
        log_df.select(*_Event._fields)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(*map(F.asc_nulls_last, _Event._fields))
        .mapInArrow(
            partial(_render_batches, schema=to_arrow_schema(schema), **options), schema
        )
    )


def _audit_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def summarize_conversation(conv_id: int | None, sections: Iterable[dict]) -> dict:
        turns_hash = sha256()
        loss_hash = sha256()
        turn_count = 0
        loss_chars = 0
        formatted_chars = 0
        for section in sections:
            formatted_chars += len(section["formatted"])
            for role, text in template.parse(section["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                turn_count += 1
            for span in section["loss_spans"]:
                text = template.unescape(
                    section["formatted"][span["start"] : span["end"]]
                )
                loss_hash.update(text.encode())
                loss_chars += len(text)
        values = (
            conv_id,
            turn_count,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values))

    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    for summaries in batched(starmap(summarize_conversation, conversations), 10_000):
        yield pa.RecordBatch.from_pylist(summaries, schema)


def audit_chats(
    sections_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse the output of :func:`format_chats` and return per-conversation checksums as ``AUDIT_SCHEMA`` rows.

    Turns are hashed as role and text, each followed by a newline. Text in the loss spans is hashed without separators.
    Hashing is sequential, so a single task processes all of a conversation's sections, streaming them one at a time.
    """
    schema = StructType.fromDDL(AUDIT_SCHEMA)
    return (
        sections_df.repartition("conv_id")
        .sortWithinPartitions(
            *map(F.asc_nulls_last, ["conv_id", "first_turn", "first_message_id"])
        )
        .select("conv_id", "formatted", "loss_spans")
        .mapInArrow(
            partial(_audit_batches, template=template, schema=to_arrow_schema(schema)),
            schema,
        )
    )
