"""Typed content parts of a chat turn, and a visitor that renders them with the chat template.

A turn is rendered as ``<|im_start|>role\\n...<|im_end|>\\n``. All special tokens start with ``<|``.
In text content, every ``<`` followed by zero or more backslashes and then ``|`` is escaped with an
extra backslash. This prevents special token injection and is reversible.
"""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PLACEHOLDER_PATTERN = re.compile(r"<\|[a-z]+_\d+\|>")


def escape(text: str) -> str:
    """Escape the text so that it cannot contain the special token prefix."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted_chat: str) -> list[tuple[str, str]]:
    """Parse a formatted chat into unescaped ``(role, text)`` pairs, dropping attachments."""
    return [
        (unquote(role), "".join(map(unescape, _PLACEHOLDER_PATTERN.split(body))))
        for role, body in _TURN_PATTERN.findall(formatted_chat)
    ]


def count_words(text: str) -> int:
    """Count words to estimate the token count when no tokenizer is provided."""
    return len(text.split())


@dataclass(frozen=True)
class ChatFormat:
    """Settings for loss masking and for counting the tokens of each part type."""

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    count_tokens: Callable[[str], int] = count_words
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    tokens_if_unmeasured: int = 256


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A file attachment."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def parse_parts(records: Iterable[Mapping | None]) -> list[Part]:
    """Parse stored records into typed parts, merging adjacent text parts.

    Escaping adjacent texts separately would miss a special token split across them. A record of
    unknown type is parsed as a document if it has a URI, and as text otherwise.
    """
    parts = [_parse_part(record) for record in records if record is not None]
    merged = []
    for is_text, group in groupby(parts, key=lambda part: isinstance(part, Text)):
        merged += [Text("".join(part.text for part in group))] if is_text else group
    return merged


def _parse_part(record: Mapping) -> Part:
    def get_size(field: str) -> float | None:
        value = record.get(field)
        return value if value is not None and 0 < value < 2**31 else None

    part_type = record.get("type")
    uri = record.get("uri")
    if part_type == "image":
        return Image(uri, get_size("width"), get_size("height"))
    if part_type == "audio":
        return Audio(uri, get_size("seconds"))
    if part_type == "document" or (part_type != "text" and uri is not None):
        return Document(uri, get_size("pages"))
    return Text(record.get("text") or "")


class Flattener:
    """Visitor that renders successive turns into a single string. Offsets are in code points."""

    def __init__(self, layout: ChatFormat):
        self.layout = layout
        self.n_turns = self.n_chars = self.n_tokens = 0
        self._written = []
        self._loss_spans = []
        self._attachments = []
        self._in_trained_turn = False

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append one turn. The role is percent-encoded, which leaves standard roles unchanged."""
        self._in_trained_turn = role in self.layout.trained_roles
        header = quote(role) + "\n"
        self._write(TURN_START + header, 1 + self.layout.count_tokens(header))
        for part in parts:
            part.accept(self)
        self._write(
            TURN_END, 1, trained=self._in_trained_turn and self.layout.train_on_turn_end
        )
        self._write("\n", self.layout.count_tokens("\n"))
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        text = escape(part.text)
        self._write(text, self.layout.count_tokens(text), trained=self._in_trained_turn)

    def visit_image(self, part: Image) -> None:
        dimensions = (part.width or 0, part.height or 0)
        n_patches = math.prod(
            math.ceil(dim / self.layout.patch_pixels) for dim in dimensions
        )
        self._attach("image", part.uri, n_patches)

    def visit_audio(self, part: Audio) -> None:
        n_frames = math.ceil((part.seconds or 0) * self.layout.tokens_per_second)
        self._attach("audio", part.uri, n_frames)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document", part.uri, (part.pages or 0) * self.layout.tokens_per_page
        )

    def result(self) -> dict:
        """Return the rendered text, turn and token counts, loss spans and attachments."""
        return {
            "text": "".join(self._written),
            "n_turns": self.n_turns,
            "n_tokens": self.n_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, part_type: str, uri: str | None, measured_tokens: int) -> None:
        n_tokens = measured_tokens or self.layout.tokens_if_unmeasured
        placeholder = f"<|{part_type}_{len(self._attachments) + 1}|>"
        self._attachments.append(
            {
                "placeholder": placeholder,
                "type": part_type,
                "uri": uri,
                "start": self.n_chars,
                "tokens": n_tokens,
            }
        )
        self._write(placeholder, n_tokens)

    def _write(self, text: str, n_tokens: int, trained: bool = False) -> None:
        if trained and text:
            self._loss_spans.append(
                {"start": self.n_chars, "end": self.n_chars + len(text)}
            )
        self._written.append(text)
        self.n_chars += len(text)
        self.n_tokens += n_tokens
