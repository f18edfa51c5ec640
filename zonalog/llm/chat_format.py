r"""Format conversations with typed content parts as training text with a loss mask.

A visitor renders the parts of each turn in order. Text is escaped, and each image, audio clip or document becomes a
placeholder, whose URI and expanded token count are recorded alongside the text::

    <turn>user</role>What is in <image>? Not <\&image>.</turn><turn>assistant</role>A heron.</turn>

Turns are rendered in the JVM and shuffled once. Python is used only to count tokens and extract masked text.
"""

import base64
import os
import re
from dataclasses import dataclass
from functools import partial
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from zonalog.functions.basics import int_div, evaluate_once, zero_if_null
from zonalog.llm.columns import prefix_scan, with_struct_fields
from zonalog.llm.content_parts import TokenExpansion, PartVisitor, parts_from_text
from zonalog.llm.sharing import broadcast_model
from zonalog.llm.turns import with_turn_range

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Byte-level BPE pre-tokenization pattern. Without the bound, the lookahead overflows on very long whitespace runs.
_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"
# Fixed overhead per turn and per part, added to the string sizes when estimating the size of a conversation.
_OVERHEAD_BYTES = 32


def _escape_regex(text: str) -> str:
    """Escape text for use as a literal in a Java regex."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


@dataclass(frozen=True)
class ChatTemplate:
    r"""The markers and placeholders of a chat format, plus ``reserved`` strings that must also be escaped in text.

    Escaping doubles each backslash and inserts ``\&`` after the first character of each control string, so even a
    tokenizer that is unaware of escapes cannot match one. A control string prefix at the end of a text is escaped
    too, because the next part could complete it.
    """

    turn_open: str = "<turn>"
    role_close: str = "</role>"
    turn_close: str = "</turn>"
    image: str = "<image>"
    audio: str = "<audio>"
    document: str = "<document>"
    reserved: tuple[str, ...] = (
        "### System:",
        "### User:",
        "### Assistant:",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(control) < 2 or re.search(r"[\\&]", control)
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash or ampersand"
            )
        for marker_idx, marker in enumerate(self.markers):
            for control_idx, control in enumerate(self.controls):
                suffixes = (
                    marker[start:]
                    for start in range(marker_idx == control_idx, len(marker))
                )
                if any(
                    suffix.startswith(control) or control.startswith(suffix)
                    for suffix in suffixes
                ):
                    raise ValueError(f"{control!r} could start inside {marker!r}")

    @property
    def placeholders(self) -> tuple[str, ...]:
        return self.image, self.audio, self.document

    @property
    def markers(self) -> tuple[str, ...]:
        return self.turn_open, self.role_close, self.turn_close, *self.placeholders

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape text for use between markers. Null becomes an empty string, and invalid UTF-8 is replaced."""

        def build_pattern(control: str) -> str:
            truncated = (
                rf"{_escape_regex(control[1:end])}\z" for end in range(1, len(control))
            )
            return f"{_escape_regex(control[0])}(?={'|'.join([_escape_regex(control[1:]), *truncated])})"

        escaped = replace(
            make_valid_utf8(coalesce(text, lit(""))), lit("\\"), lit("\\\\")
        )
        # Checking the first character rejects most positions before any control string is tried.
        first_chars = _escape_regex(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return regexp_replace(
            escaped,
            f"(?=[{first_chars}])(?:{'|'.join(map(build_pattern, self.controls))})",
            r"$0\\&",
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"\\(?:(\\)|&)", "$1")


@dataclass(frozen=True)
class _PartRenderer(PartVisitor):
    """Render a part as a struct of its resolved ``type`` and its output text, ``spelling``."""

    template: ChatTemplate

    @staticmethod
    def _piece(part_type: str, rendered_text: Column | str) -> Column:
        return struct(
            lit(part_type).alias("type"), lit(rendered_text).alias("spelling")
        )

    def visit_text(self, part: Column) -> Column:
        return self._piece("text", self.template.escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        return self._piece("image", self.template.image)

    def visit_audio(self, part: Column) -> Column:
        return self._piece("audio", self.template.audio)

    def visit_document(self, part: Column) -> Column:
        return self._piece("document", self.template.document)


def _render_turn(template: ChatTemplate, expansion: TokenExpansion) -> Column:
    """Return a turn's ``text``, ``loss_spans`` and ``attachments``, with offsets relative to the start of the turn."""
    header = concat(
        lit(template.turn_open), template.escape(col("role")), lit(template.role_close)
    )
    is_trained = col("role").isin(*template.trained_roles)

    def assemble_turn(rendered: Column, header_len: Column) -> Column:
        def build_span(end: Column, part_idx: Column) -> Column:
            rendered_part = rendered[part_idx]
            part = col("parts")[part_idx]
            return struct(
                (header_len + end - length(rendered_part["spelling"])).alias("start"),
                (header_len + end).alias("end"),
                col("turn"),
                part_idx.alias("part"),
                rendered_part["type"].alias("type"),
                part["uri"].alias("uri"),
                part["text"].alias("caption"),
                expansion.visit(part).alias("tokens"),
            )

        def build_result(spans: Column) -> Column:
            loss_spans = F.filter(
                spans,
                lambda s: is_trained & (s["type"] == "text") & (s["start"] < s["end"]),
            )
            return struct(
                concat(
                    header,
                    array_join(rendered["spelling"], ""),
                    lit(template.turn_close),
                ).alias("text"),
                transform(
                    loss_spans,
                    lambda s: struct(s["start"].alias("start"), s["end"].alias("end")),
                ).alias("loss_spans"),
                F.filter(spans, lambda s: s["type"] != "text").alias("attachments"),
            )

        end_offsets = prefix_scan(
            transform(rendered, lambda part: length(part["spelling"])), add
        )
        return evaluate_once(transform(end_offsets, build_span), build_result)

    rendered_parts = transform(
        "parts", lambda part: _PartRenderer(template).visit(part)
    )
    return evaluate_once(
        rendered_parts,
        lambda parts: evaluate_once(length(header), lambda n: assemble_turn(parts, n)),
    )


def _shift_spans(spans: Column, offset: Column) -> Column:
    return transform(
        spans,
        lambda s: s.withField("start", s["start"] + offset).withField(
            "end", s["end"] + offset
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _turn_bytes() -> Column:
    def byte_size(*texts: Column) -> Column:
        return sum(
            (zero_if_null(octet_length(text)) for text in texts),
            lit(_OVERHEAD_BYTES).cast("long"),
        )

    return byte_size(col("role")) + _array_sum(
        transform("parts", lambda part: byte_size(part["text"], part["uri"]))
    )


def format_chats(
    turns: DataFrame,
    parts: Column | None = None,
    *,
    template: ChatTemplate = ChatTemplate(),
    expansion: TokenExpansion = TokenExpansion(),
    segment_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Format (conv_id, turn, role) rows and their ``parts`` (default: ``text``) as one row per conversation.

    The result has ``conv_id``, ``n_turns``, ``text``, ``loss_spans`` covering the text parts of the trained roles, and
    ``attachments`` in placeholder order, each with its turn, part, type, uri, caption and expanded ``tokens``. Span
    offsets are in code points of ``text`` and are end-exclusive.

    A conversation larger than ``segment_bytes`` is distributed across tasks and split at turn boundaries into rows of
    about that size. These rows are ordered by ``segment`` and have ``is_whole`` set to false; nothing is truncated.

    Turns are ordered by turn number, nulls first, with ties broken by role and then content. Duplicate rows are kept
    as separate turns. A null role, text or parts array is treated as empty, and null is a valid conversation id. Other
    columns are ignored, and empty input produces no rows.
    """
    parts = parts_from_text(col("text")) if parts is None else parts
    normalized_df = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce(parts, array()).alias("parts"),
    ).withColumn("bytes", _turn_bytes())
    partition_cols = ("conv_id", "is_whole", "stretch")
    # Render after repartitioning to avoid shuffling a second copy of every text.
    partitioned_df = with_turn_range(
        normalized_df, col("bytes"), segment_bytes
    ).repartition(*partition_cols)
    turn_window = Window.partitionBy(*partition_cols).orderBy(
        asc_nulls_first("turn"), "role", "parts"
    )
    preceding_window = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    rendered_df = with_struct_fields(
        partitioned_df, _render_turn(template, expansion)
    ).withColumns(
        {
            "offset": zero_if_null(F.sum(length("text")).over(preceding_window)),
            "piece": int_div(
                zero_if_null(F.sum("bytes").over(preceding_window)), segment_bytes
            ),
        }
    )

    span_cols = ("loss_spans", "attachments")
    turn = struct(
        "offset",
        "text",
        *(_shift_spans(col(name), col("offset")).alias(name) for name in span_cols),
    )
    segments_df = rendered_df.groupBy(*partition_cols, "piece").agg(
        sort_array(collect_list(turn)).alias("turns"), F.min("offset").alias("origin")
    )
    return segments_df.select(
        "conv_id",
        (shiftleft("stretch", 32) + col("piece")).alias("segment"),
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        *(
            _shift_spans(flatten(f"turns.{name}"), -col("origin")).alias(name)
            for name in span_cols
        ),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into turns, each with its ``role`` and its unescaped ``texts``, split on placeholders."""
    placeholder_pattern = "|".join(map(_escape_regex, template.placeholders))

    def parse_turn(turn: Column) -> Column:
        escaped_texts = split(
            substring_index(turn, template.role_close, -1), placeholder_pattern
        )
        return struct(
            template.unescape(substring_index(turn, template.role_close, 1)).alias(
                "role"
            ),
            transform(escaped_texts, lambda escaped: template.unescape(escaped)).alias(
                "texts"
            ),
        )

    turn_pattern = f"(?s){_escape_regex(template.turn_open)}(.*?){_escape_regex(template.turn_close)}"
    return transform(regexp_extract_all(text, lit(turn_pattern), 1), parse_turn)


def _extract_masked_text(texts: pa.Array, masks: pa.Array) -> pa.Array:
    def concat_spans(text: str, spans: list[dict]) -> str:
        return "".join(text[span["start"] : span["end"]] for span in spans)

    return pa.array(
        (concat_spans(text.as_py(), mask.as_py()) for text, mask in zip(texts, masks)),
        pa.string(),
    )


def extract_training_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by a loss mask. Uses a UDF because ``substring`` rescans the text per span."""
    return ChatTemplate.unescape(
        arrow_udf(_extract_masked_text, "string")(text, loss_spans)
    )


def load_vocabulary(
    path: str | None = None, template: ChatTemplate = ChatTemplate()
) -> tiktoken.Encoding:
    """Load byte-level BPE ranks, by default from ``TOKENIZER_DIR``, and register each marker as a special token."""
    file = (
        Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
        if path is None
        else Path(path)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    marker_ids = {
        marker: token_id
        for token_id, marker in enumerate(template.markers, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat", pat_str=_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=marker_ids
    )


def _token_counts(
    vocabulary: tiktoken.Encoding,
    placeholders: list[int],
    texts: pa.Array,
    expansions: pa.Array,
) -> pa.Array:
    counts, starts = [], []
    for text, attachment_tokens in zip(texts, expansions.to_pylist()):
        token_ids = vocabulary.encode_to_numpy(text.as_py(), allowed_special="all")
        offsets = np.cumsum([0, *(count - 1 for count in attachment_tokens)])
        counts.append(len(token_ids) + offsets[-1])
        starts.append(
            np.flatnonzero(np.isin(token_ids, placeholders)) + offsets[:-1]
            if attachment_tokens
            else []
        )
    fields = {
        "n_tokens": pa.array(counts, pa.int64()),
        "token_starts": pa.array(starts, pa.list_(pa.int64())),
    }
    return pa.record_batch(fields).to_struct_array()


def with_token_counts(
    formatted_df: DataFrame,
    vocabulary: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add ``n_tokens``, the token count after placeholder expansion, and the ``token_starts`` of the attachments."""
    placeholder_ids = [
        vocabulary.encode_single_token(placeholder)
        for placeholder in template.placeholders
    ]
    broadcast_counter = broadcast_model(
        formatted_df.sparkSession, partial(_token_counts, vocabulary, placeholder_ids)
    )

    def count_tokens(texts: pa.Array, expansions: pa.Array) -> pa.Array:
        return broadcast_counter.value(texts, expansions)

    counts = arrow_udf(count_tokens, "n_tokens long, token_starts array<long>")(
        "text", "attachments.tokens"
    )
    return with_struct_fields(formatted_df, counts)
