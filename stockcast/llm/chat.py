"""Format conversations as training text, with round-trip validation against the source turns.

The grammar, with the default template::

    conversation = "<s>" turn*
    turn         = "<<SYS>>" content "<</SYS>>" | "[INST]" content "[/INST]" | "[REPLY]" content "</s>"
                 | "[ROLE]" content "[SAYS]" content "[/ROLE]"

Content cannot contain an unescaped delimiter. Escaping inserts a backslash after the delimiter's first character,
even if it already looks escaped, so it is always reversible. Content that already round-trips is left unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, desc, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockcast.errors import StockcastError
from stockcast.llm.columns import Batches, map_batches, to_text

# Opening and closing turn delimiters, by role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Delimiters before, between and after the name and the text of any other role.
FALLBACK_DELIMITERS = ("[ROLE]", "[SAYS]", "[/ROLE]")

_RECORD_SCHEMA = (
    "conv_id long, section long, part long, text string, loss_spans array<struct<start: long, end: long>>, "
    "n_escaped long, whole boolean"
)
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_RECORDS_PER_BATCH = 64


class ChatSyntaxError(StockcastError):
    """Raised when text does not follow the template's grammar."""


@dataclass(frozen=True)
class Turn:
    """A parsed turn, with the code point offsets of its escaped content in the formatted text."""

    role: str
    text: str
    start: int
    end: int


class Template:
    """A chat template that renders and parses turns using a set of delimiters."""

    def __init__(
        self,
        bos_token: str = "<s>",
        roles: Mapping[str, tuple[str, str]] = ROLE_DELIMITERS,
        fallback: tuple[str, str, str] = FALLBACK_DELIMITERS,
    ) -> None:
        self.begin = bos_token
        self._roles = dict(roles)
        self._other = fallback
        self._openers = {opener: role for role, (opener, _) in roles.items()}
        delimiters = sorted(
            {
                bos_token,
                *fallback,
                *(delim for pair in roles.values() for delim in pair),
            }
        )
        if len({bos_token, fallback[0], *self._openers}) < len(roles) + 2:
            raise ValueError(
                "the beginning and every role need opening strings of their own"
            )
        if any(
            len(delim) < 2
            or "\\" in delim
            or sum(delim in candidate for candidate in delimiters) > 1
            for delim in delimiters
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and must not lie inside another"
            )
        self._control = re.compile("|".join(map(re.escape, delimiters)))
        delimiter_parts = [
            (re.escape(delim[0]), re.escape(delim[1:])) for delim in delimiters
        ]
        self._escapable = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in delimiter_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in delimiter_parts)
        )

    def escape(self, content: str) -> str:
        return self._escapable.sub(lambda match: match[0] + "\\", content)

    def unescape(self, content: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], content)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a conversation, or one of its records, into turns from left to right without backtracking."""

        def read_content(start: int, closer: str) -> tuple[str, re.Match]:
            match = self._control.search(formatted, start)
            if not match or match[0] != closer:
                raise ChatSyntaxError(
                    f"the content at {start} does not end in {closer}"
                )
            return self.unescape(formatted[start : match.start()]), match

        turns = []
        position = len(self.begin) if formatted.startswith(self.begin) else 0
        while position < len(formatted):
            opener = self._control.match(formatted, position)
            if opener and opener[0] in self._openers:
                role = self._openers[opener[0]]
                text, closer = read_content(opener.end(), self._roles[role][1])
            elif opener and opener[0] == self._other[0]:
                role, opener = read_content(opener.end(), self._other[1])
                text, closer = read_content(opener.end(), self._other[2])
            else:
                raise ChatSyntaxError(f"no turn opens at {position}")
            turns.append(Turn(role, text, opener.end(), closer.start()))
            position = closer.end()
        return turns

    def render(
        self, turns: Sequence[tuple[str, str]], opens: bool = True
    ) -> tuple[str, list[Turn], int]:
        """Render ``turns``, and return the formatted text, the parsed turns and the number of escaped turns.

        Turns are first rendered unescaped. Those that fail the round-trip check are retried at the next
        escape level: first their text is escaped, then also their role name.
        """
        escape_levels = [0] * len(turns)
        for _ in range(3):
            rendered = [
                self._write(role, text, level)
                for (role, text), level in zip(turns, escape_levels)
            ]
            formatted = (self.begin if opens else "") + "".join(rendered)
            if (parsed := self._recover(formatted, turns)) is not None:
                return formatted, parsed, sum(level > 0 for level in escape_levels)
            needs_escaping = [
                self._recover(text, [turn]) is None
                for text, turn in zip(rendered, turns)
            ]
            escape_levels = [
                level + failed for level, failed in zip(escape_levels, needs_escaping)
            ]
        raise ChatSyntaxError(
            "the template's control strings overlap, so no escaping makes the turns parse back"
        )

    def _write(self, role: str, text: str, escape_level: int) -> str:
        text = self.escape(text) if escape_level > 0 else text
        if role in self._roles:
            opener, closer = self._roles[role]
            return opener + text + closer
        opener, separator, closer = self._other
        return (
            opener
            + (self.escape(role) if escape_level > 1 else role)
            + separator
            + text
            + closer
        )

    def _recover(
        self, formatted: str, expected: Sequence[tuple[str, str]]
    ) -> list[Turn] | None:
        """Return the turns parsed from ``formatted`` if they match ``expected``, otherwise ``None``."""
        try:
            parsed = self.parse(formatted)
        except ChatSyntaxError:
            return None
        return (
            parsed
            if [(turn.role, turn.text) for turn in parsed] == list(expected)
            else None
        )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _chunk_turns(rows: Iterable[dict], record_chars: int) -> Iterator[list[dict]]:
    """Yield chunks of complete turns, starting a new chunk once the current one reaches ``record_chars``."""
    chunk, size = [], 0
    for row in rows:
        if size >= record_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += 1 + len(row["role"]) + len(row["text"])
    yield chunk


def format_conversations(
    turns: DataFrame,
    template: Template | None = None,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 4096,
    record_chars: int = 1 << 20,
) -> DataFrame:
    """Build training records from rows of ``conv_id``, ``turn``, ``role`` and ``text``, shuffling the rows once.

    A record has ``conv_id``, ``section``, ``part``, the formatted ``text``, the escaped turn count ``n_escaped``,
    and ``loss_spans``, the code point ranges of content from ``loss_roles``. It normally holds a ``whole``
    conversation. A very long conversation is partitioned into sections of ``section_turns`` turn numbers, then split
    into parts of about ``record_chars``. Concatenating its records by section and part gives the full text.
    A turn is never split.

    A null text or role is treated as empty. Rows are sorted by ``turn`` (nulls last), then role and text, and are
    not deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns an empty result.
    """
    if min(section_turns, record_chars) < 1:
        raise ValueError("section_turns and record_chars must be at least 1")
    template, schema = template or Template(), to_arrow_schema(
        StructType.fromDDL(_RECORD_SCHEMA)
    )

    def iter_records(batches: Batches) -> Iterator[dict]:
        for (conv_id, section), rows in groupby(
            _iter_rows(batches), itemgetter("conv_id", "section")
        ):
            for part_index, part in enumerate(_chunk_turns(rows, record_chars)):
                messages = [
                    (row["role"], row["text"]) for row in part if not row["announced"]
                ]
                header_turn_count = part[0]["announced"]
                text, parsed, n_escaped = template.render(
                    messages, opens=header_turn_count > 0
                )
                spans = [
                    {"start": turn.start, "end": turn.end}
                    for turn in parsed
                    if turn.role in loss_roles
                ]
                yield dict(
                    zip(
                        schema.names,
                        (
                            conv_id,
                            section,
                            part_index,
                            text,
                            spans,
                            n_escaped,
                            len(messages) == header_turn_count,
                        ),
                    )
                )

    turn = coalesce(col("turn").cast("long"), lit((1 << 63) - 1))
    rows = turns.select(
        col("conv_id").cast("long"),
        call_function("div", turn, lit(section_turns)).alias("section"),
        lit(0).alias("announced"),
        turn.alias("turn"),
        *[to_text(name).alias(name) for name in ("role", "text")],
    )
    # A header row carries the conversation's turn count and tells the first section's task to write the BOS token.
    first_sections = rows.groupBy("conv_id").agg(F.min("section"), count("*"))
    header_rows = first_sections.select("*", lit(0), lit(""), lit(""))
    sections = rows.union(header_rows).repartition("conv_id", "section")
    ordered = sections.sortWithinPartitions(
        "conv_id", "section", desc("announced"), "turn", "role", "text"
    )
    return map_batches(
        ordered,
        lambda batches: _to_record_batches(iter_records(batches), schema),
        _RECORD_SCHEMA,
    )


def audit_conversations(
    records: DataFrame, template: Template | None = None
) -> DataFrame:
    """Parse formatted ``records`` and compute per-conversation checksums for reconciliation with the source.

    ``turns_sha256`` hashes role, line feed, text, line feed for each of ``n_turns``. ``loss_sha256`` hashes the
    ``loss_chars`` unescaped code points in the loss spans. Only multi-record conversations are shuffled,
    and their records are hashed incrementally, one at a time. ``records`` is read twice.
    """
    template, schema = template or Template(), to_arrow_schema(
        StructType.fromDDL(_AUDIT_SCHEMA)
    )

    def iter_audit_rows(batches: Batches) -> Iterator[dict]:
        for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["text"])
                for turn in template.parse(part["text"]):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    text = template.unescape(part["text"][span["start"] : span["end"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
            yield dict(
                zip(
                    schema.names,
                    (
                        conv_id,
                        n_turns,
                        turns_hash.hexdigest(),
                        loss_chars,
                        loss_hash.hexdigest(),
                        formatted_chars,
                    ),
                )
            )

    required_columns = ["conv_id", "section", "part", "text", "loss_spans"]
    single_part = records.where("whole").select(required_columns)
    multi_part = records.where("NOT whole").select(required_columns)
    ordered = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(
        single_part.union(ordered),
        lambda batches: _to_record_batches(iter_audit_rows(batches), schema),
        _AUDIT_SCHEMA,
    )
