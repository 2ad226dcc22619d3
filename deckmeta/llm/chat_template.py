"""A chat template grammar with a renderer and a deterministic parser, validated by round-tripping.

    conversation = turn*
    turn         = opening role separator text closing line-feed

Within a role or text, the escape character escapes the next character only if that is another escape character or could
start a delimiter. Otherwise it is treated as a literal, so most texts are rendered unchanged.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_ESCAPE_CHAR = "\\"

# Labels for the standard roles. Any other role is used as its own label.
ROLE_LABELS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the template's grammar."""


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the offsets of its escaped text in the rendered conversation."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses turns in the format ``### User: text</turn>``, with configurable delimiters."""

    def __init__(
        self,
        opening: str = "### ",
        separator: str = ": ",
        closing: str = "</turn>",
        labels: Mapping[str, str] = ROLE_LABELS,
    ):
        delimiters = (opening, separator, closing)
        if not all(delimiters) or _ESCAPE_CHAR in "".join(delimiters):
            raise ValueError(
                "Control strings must not be empty or hold the escape character."
            )
        self._opening, self._separator, self._closing = delimiters
        self._labels = dict(labels)
        self._roles = {label: role for role, label in labels.items()}
        self._role = _DelimitedField(
            separator,
            delimiters,
            also_escapable="".join(label[0] for label in labels.values()),
        )
        self._text = _DelimitedField(closing, (opening, closing))

    def render(self, role: str, text: str) -> str:
        """Render a turn with the least escaping needed for its role and text to round-trip through the parser."""
        labels = (
            [self._labels[role]]
            if role in self._labels
            else [*self._role.spellings(role), _ESCAPE_CHAR + role]
        )
        for label, body in (
            (label, body) for body in self._text.spellings(text) for label in labels
        ):
            rendered = f"{self._opening}{label}{self._separator}{body}{self._closing}\n"
            try:
                if [(turn.role, turn.text) for turn in self.parse(rendered)] == [
                    (role, text)
                ]:
                    return rendered
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError(
            "The template's control strings overlap, so that this turn cannot be read back."
        )

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse turns from left to right, without backtracking."""
        position = 0
        while position < len(rendered):
            role_start = _consume_literal(rendered, position, self._opening)
            role_end = self._role.end(rendered, role_start)
            start = role_end + len(self._separator)
            end = self._text.end(rendered, start)
            position = _consume_literal(rendered, end, self._closing + "\n")
            label = rendered[role_start:role_end]
            role = (
                self._roles[label]
                if label in self._roles
                else self._role.unescape(label)
            )
            yield Turn(role, self.unescape(rendered[start:end]), start, end)

    def unescape(self, escaped_text: str) -> str:
        """Recover a turn's original text from its escaped form."""
        return self._text.unescape(escaped_text)


class _DelimitedField:
    """A field that ends at ``terminator`` and contains no other unescaped delimiter."""

    def __init__(
        self, terminator: str, delimiters: tuple[str, ...], also_escapable: str = ""
    ):
        escape_pattern = re.escape(_ESCAPE_CHAR)
        delimiter_pattern = "|".join(map(re.escape, delimiters))
        leading_chars = re.escape(
            _ESCAPE_CHAR + "".join(delimiter[0] for delimiter in delimiters)
        )
        escapable_pattern = f"[{leading_chars}{re.escape(also_escapable)}]"
        self._terminator = terminator
        self._escaped = re.compile(f"{escape_pattern}({escapable_pattern})")
        self._token = re.compile(
            f"{escape_pattern}{escapable_pattern}|({delimiter_pattern})"
        )
        self._conflicts = (
            re.compile(
                f"(?={delimiter_pattern}|{escape_pattern}(?:{escapable_pattern}|\\Z))"
            ),
            re.compile(f"(?=[{leading_chars}])"),
        )

    def spellings(self, content: str) -> Iterator[str]:
        """Yield ``content`` unchanged, then with actual conflicts escaped, then with all potential ones escaped."""
        yield content
        for conflict_regex in self._conflicts:
            yield _ESCAPE_CHAR.join(conflict_regex.split(content))

    def unescape(self, escaped_text: str) -> str:
        return self._escaped.sub(r"\1", escaped_text)

    def end(self, rendered: str, start: int) -> int:
        delimiter_match = next(
            (token for token in self._token.finditer(rendered, start) if token[1]), None
        )
        if delimiter_match is None or delimiter_match[1] != self._terminator:
            raise ChatSyntaxError(
                f"Expected {self._terminator!r} to end what starts at {start}."
            )
        return delimiter_match.start()


def _consume_literal(rendered: str, position: int, expected: str) -> int:
    if not rendered.startswith(expected, position):
        raise ChatSyntaxError(f"Expected {expected!r} at {position}.")
    return position + len(expected)
