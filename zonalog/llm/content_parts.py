"""Typed content parts of a chat message: text, images, audio and documents.

All parts share one struct schema, ``PART_TYPE``, and ``type`` determines which fields apply. Type-specific logic is
implemented as a ``PartVisitor``. Visitors build column expressions, so the dispatch runs in the JVM.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    forall,
    from_json,
    get_json_object,
    greatest,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

# For an attachment, uri references the content and text holds the caption.
_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name} {dtype}' for name, dtype in _PART_FIELDS.items())}>"
)
# Keys that common chat export formats use for an attachment. The value is a URI or an object that describes it.
_ATTACHMENT_KEYS = (
    "url",
    "image",
    "image_url",
    "audio",
    "audio_url",
    "input_audio",
    "file",
    "file_url",
    "file_id",
    "source",
)
# Upper bound on a valid attachment size, in pixels, seconds or pages.
_MAX_SIZE = 2**31


def parts_from_text(text: Column) -> Column:
    """Wrap a plain-text message in an array with a single text part."""
    values = {"type": lit("text"), "text": text}
    fields = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in _PART_FIELDS.items()
    )
    return array(struct(*fields))


def _normalize_part(exported: Column) -> Column:
    attachment = coalesce(*(exported[key] for key in _ATTACHMENT_KEYS))
    nested_uris = (
        get_json_object(attachment, f"$.{key}") for key in ("url", "file_id")
    )
    normalized = {
        "type": regexp_replace(exported["type"], r"\A(?:input|output)_|_url\z", ""),
        "uri": coalesce(exported["uri"], *nested_uris, attachment),
    }
    return struct(
        *(normalized.get(name, exported[name]).alias(name) for name in _PART_FIELDS)
    )


def parts_from_json(content: Column) -> Column:
    """Parse a JSON array of objects that each have a ``type``. Any other content becomes one text part, unchanged.

    Common chat export formats are also supported, such as ``{"type": "image_url", "image_url": {"url": ...}}``. An
    attachment with inline data and no URI uses its entire JSON object as the ``uri``.
    """
    fields = _PART_FIELDS | dict.fromkeys(_ATTACHMENT_KEYS, "string")
    schema = f"array<struct<{', '.join(f'{name} {dtype}' for name, dtype in fields.items())}>>"
    parsed = transform(from_json(content, schema), _normalize_part)
    is_json_array = content.rlike(r"\A\s*\[\s*\{") & content.rlike(r"\]\s*\z")
    return when(
        is_json_array & forall(parsed, lambda part: part["type"].isNotNull()), parsed
    ).otherwise(parts_from_text(content))


class PartVisitor(ABC):
    """Base class for visitors that build a column expression for each part type."""

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. A null or unknown type is treated as a document if it has a uri, else as text."""
        part_type = part["type"]
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(
                (part_type == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )


def _size_or_default(value: Column, default: int) -> Column:
    return (
        when((value > 0) & (value <= _MAX_SIZE), value)
        .otherwise(default)
        .cast("double")
    )


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """Compute the number of tokens that a model's encoders substitute for an attachment, or 0 for a text part.

    An image is downscaled to fit ``longest_side`` and split into square patches. A missing, non-positive or
    out-of-range size defaults to ``longest_side`` pixels, ``default_seconds`` or one page.
    """

    patch_pixels: int = 28
    longest_side: int = 896
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return lit(0).cast("long")

    def visit_image(self, part: Column) -> Column:
        width, height = (
            _size_or_default(part[side], self.longest_side)
            for side in ("width", "height")
        )
        divisor = greatest(width, height, lit(self.longest_side)) * self.patch_pixels
        return ceil(width * self.longest_side / divisor) * ceil(
            height * self.longest_side / divisor
        )

    def visit_audio(self, part: Column) -> Column:
        return ceil(
            _size_or_default(part["seconds"], self.default_seconds)
            * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return ceil(_size_or_default(part["pages"], 1) * self.tokens_per_page)
