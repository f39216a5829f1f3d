"""Tokenize conversations and build their loss masks using the ChatML template::

    <|im_start|>role
    text<|im_end|>

Roles and texts are encoded separately, and turn delimiters are inserted as special token ids that ordinary encoding
cannot produce. As a result, text cannot inject a turn and no token spans a loss mask boundary. Control strings in
the text are also reversibly escaped, so the decoded output is safe to re-encode.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from tablecook.llm.arrays import RaggedArray, sizes_to_offsets, text_slices
from tablecook.llm.columns import sanitize_text
from tablecook.llm.vocabulary import resolve_tokenizer_path
from tablecook.workspace import Workspace

# Special tokens. Their ids are assigned in this order, starting after the last vocabulary id.
END_OF_TEXT, TURN_START, TURN_END = CONTROL_STRINGS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)
# Pre-tokenization pattern, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTROL_TAIL = (
    rf"\\*+(?:{'|'.join(re.escape(control[1:]) for control in CONTROL_STRINGS)})"
)
_UNESCAPED = re.compile(rf"<(?={_CONTROL_TAIL})")
_ESCAPED = re.compile(rf"<\\(?={_CONTROL_TAIL})")
# The encoder's stack usage grows with runs of the same character class, so longer runs are encoded in chunks.
_LONG_RUN = re.compile(r"\S{4096}|\s{4096}")
_BATCH_TOKENS = 1 << 20
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def escape(text: str) -> str:
    r"""Insert a backslash after the ``<`` of each control string, even if already escaped: ``<\|im_end|>``."""
    return _UNESCAPED.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


@dataclass(frozen=True)
class ChatSettings:
    """Settings for tokenization, loss masking and splitting long conversations.

    :param vocabulary: a ``tiktoken`` file of byte-level BPE ranks.
    :param trained_roles: the roles whose text is included in the loss.
    :param trains_turn_end: whether the end-of-turn token for those roles is also included in the loss.
    :param section_turns: conversations are partitioned across tasks in ranges of this many turn numbers.
    :param part_chars: an output row ends after the turn that brings it to at least this many characters.
    """

    vocabulary: str | Path = "byte_bpe_50k.tiktoken"
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_turn_end: bool = False
    section_turns: int = 1024
    part_chars: int = 1 << 20


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Converts between turns and token ids within a single process."""

    def __init__(self, ranks: bytes, settings: ChatSettings) -> None:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        special_ids = {
            control: max(merges.values()) + 1 + i
            for i, control in enumerate(CONTROL_STRINGS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=merges,
            special_tokens=special_ids,
        )
        self._settings = settings
        self.start_id = special_ids[TURN_START]
        self.end_id = special_ids[TURN_END]
        self._newline_id = merges[b"\n"]

    def _encode(self, text: str) -> list[int]:
        text = escape(text)
        offsets = [0, *(run.end() for run in _LONG_RUN.finditer(text)), len(text)]
        return [
            token
            for start, end in pairwise(offsets)
            for token in self._encoding.encode_ordinary(text[start:end])
        ]

    def assemble(self, turns: Sequence[Turn]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for consecutive turns."""
        segments: list[list[int]] = []
        for role, text in turns:
            # A newline terminates the role, so percent-encode any newlines within it.
            role_ids = self._encode(role.replace("%", "%25").replace("\n", "%0A"))
            header_ids = [self.start_id, *role_ids, self._newline_id]
            segments += [
                header_ids,
                self._encode(text),
                [self.end_id],
                [self._newline_id],
            ]
        offsets = sizes_to_offsets([len(segment) for segment in segments])
        trained_starts = 4 * np.flatnonzero(
            [turn.role in self._settings.trained_roles for turn in turns]
        )
        mask_deltas = np.zeros(offsets[-1], np.int64)
        mask_deltas[offsets[trained_starts + 1]] += 1
        mask_deltas[offsets[trained_starts + 2 + self._settings.trains_turn_end]] -= 1
        return (
            np.array([token for segment in segments for token in segment], np.int32),
            mask_deltas.cumsum() > 0,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, keeping special tokens and escapes."""
        return self._encoding.decode(ids.tolist())

    def turns_of(self, ids: np.ndarray) -> Iterator[Turn]:
        """Yield the original turns from the token ids produced by :meth:`assemble`."""
        for start, end in zip(
            np.flatnonzero(ids == self.start_id),
            np.flatnonzero(ids == self.end_id),
            strict=True,
        ):
            header, _, text = self.decode(ids[start + 1 : end]).partition("\n")
            yield Turn(
                unescape(header).replace("%0A", "\n").replace("%25", "%"),
                unescape(text),
            )

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text selected by the loss mask."""
        boundaries = np.flatnonzero(
            np.diff(mask & (ids != self.end_id), prepend=False, append=False)
        )
        return "".join(
            unescape(self.decode(ids[start:end]))
            for start, end in boundaries.reshape(-1, 2)
        )


class _PartPosition(NamedTuple):
    conv_id: int | None
    section: int
    part: int
    is_whole: bool


def _split_into_parts(
    rows: Iterable[tuple], part_chars: int
) -> Iterator[tuple[_PartPosition, list[Turn]]]:
    """Group sorted ``(conv_id, section, role, text)`` rows into size-limited parts of consecutive turns.

    A row with a null role is a sentinel in section 0, indicating that the conversation has other sections.
    """
    for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
        part = 0
        turns = []
        n_chars = 0
        is_only_section = section == 0
        for *_, role, text in section_rows:
            if role is None:
                is_only_section = False
                continue
            if n_chars >= part_chars:
                yield _PartPosition(conv_id, section, part, False), turns
                part, turns, n_chars = part + 1, [], 0
            turns.append(Turn(role, text))
            n_chars += len(TURN_START + role + text + TURN_END)
        if turns:
            yield _PartPosition(
                conv_id, section, part, is_only_section and not part
            ), turns


def _build_formatted_batch(
    positions: list[_PartPosition], ids: list[np.ndarray], masks: list[np.ndarray]
) -> pa.RecordBatch:
    offsets = sizes_to_offsets([len(part) for part in ids])
    list_columns = (
        RaggedArray(np.concatenate(parts), offsets).to_lists() for parts in (ids, masks)
    )
    return pa.record_batch([*zip(*positions), *list_columns], _FORMATTED_SCHEMA)


def format_conversations(
    turns: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Apply the chat template to a DataFrame with one row per turn.

    Returns ``conv_id``, ``section``, ``part``, ``is_whole``, ``input_ids`` and ``loss_mask``. A typical conversation
    fits in one row. Longer ones are split across rows, ordered by ``section`` and ``part``, so that no single task
    or row has to hold the entire conversation.

    Turns are ordered by ``turn`` (nulls last), then by ``role`` and ``text``. Duplicate rows are kept as repeated
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    ranks = resolve_tokenizer_path(settings.vocabulary).read_bytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
        template, pending, n_tokens = None, [], 0
        for position, part in _split_into_parts(rows, settings.part_chars):
            template = template or ChatTemplate(ranks, settings)
            pending.append((position, *template.assemble(part)))
            n_tokens += len(pending[-1][1])
            if n_tokens >= _BATCH_TOKENS:
                yield _build_formatted_batch(*zip(*pending))
                pending, n_tokens = [], 0
        if pending:
            yield _build_formatted_batch(*zip(*pending))

    section = expr(
        f"coalesce(bigint(turn) div {settings.section_turns}, {2**63 - 1}) AS section"
    )
    text_columns = (sanitize_text(name).alias(name) for name in Turn._fields)
    sectioned = turns.select(
        col("conv_id").cast("long"), section, "turn", *text_columns
    )
    sentinels = (
        sectioned.where("section <> 0")
        .select("conv_id")
        .distinct()
        .selectExpr("*", "0 AS section", "'' AS text")
    )
    partitioned = sectioned.unionByName(
        sentinels, allowMissingColumns=True
    ).repartition("conv_id", "section")
    return (
        partitioned.sortWithinPartitions(*sectioned.columns)
        .drop("turn")
        .mapInArrow(tokenize_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _audit_conversation(
    conv_id: int | None, parts: Iterable[tuple], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, ids, mask in parts:
        for role, text in template.turns_of(ids):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update((text := template.trained_text(ids, mask)).encode())
        loss_chars += len(text)
        formatted_chars += len(template.decode(ids))
        n_tokens += len(ids)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )
    return dict(zip(_AUDIT_SCHEMA.names, values))


def _iter_formatted_parts(formatted: pa.RecordBatch) -> Iterator[tuple]:
    ids = RaggedArray.of_lists(formatted["input_ids"])
    masks = RaggedArray.of_lists(formatted["loss_mask"])
    return (
        (conv_id, ids.row(i), masks.row(i))
        for i, conv_id in enumerate(formatted["conv_id"].to_pylist())
    )


def audit_conversations(
    formatted: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Decode each conversation from its token ids and return counts and checksums to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the text selected by the loss mask. Single-row conversations are audited without a shuffle. Partial hashes
    cannot be combined, so a split conversation is streamed through one task, holding only one batch in memory.
    """
    ranks = resolve_tokenizer_path(settings.vocabulary).read_bytes()
    audit_type = pa.struct(_AUDIT_SCHEMA)
    staging_schema = _FORMATTED_SCHEMA.append(pa.field("audit", audit_type))

    def audit_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(ranks, settings)
        for batch in batches:
            audits = (
                _audit_conversation(part[0], [part], template)
                for part in _iter_formatted_parts(batch.filter(batch["is_whole"]))
            )
            yield pa.RecordBatch.from_pylist(
                [{"audit": audit} for audit in audits], staging_schema
            )
            split_rows = batch.filter(pc.invert(batch["is_whole"]))
            yield split_rows.append_column(
                "audit", pa.nulls(len(split_rows), audit_type)
            ).cast(staging_schema)

    def audit_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = None
        for conv_id, parts in groupby(
            chain.from_iterable(map(_iter_formatted_parts, batches)), itemgetter(0)
        ):
            template = template or ChatTemplate(ranks, settings)
            yield pa.RecordBatch.from_pylist(
                [_audit_conversation(conv_id, parts, template)], _AUDIT_SCHEMA
            )

    partially_audited = formatted.select(_FORMATTED_SCHEMA.names).mapInArrow(
        audit_unsplit, from_arrow_schema(staging_schema)
    )
    staged = Workspace(formatted.sparkSession).keep(partially_audited).rows
    sorted_parts = (
        staged.where("audit IS NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    split_audits = sorted_parts.mapInArrow(
        audit_split, from_arrow_schema(_AUDIT_SCHEMA)
    )
    return staged.where("audit IS NOT NULL").select("audit.*").union(split_audits)
