r"""The ChatML template: each turn is `<|im_start|>role\ntext<|im_end|>\n`.

Every control token begins with `<|`. Text is escaped by adding a backslash between any `<` and `|` separated by zero or
more backslashes, so it cannot open or close a turn. Unescaping removes one backslash. Roles are percent-encoded.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"

# Template overhead per turn: two control tokens and two newlines, one token each.
FRAME_TOKENS = 4

_CONTROL_TOKEN_PREFIX = re.compile(r"<(\\*\|)")
_ESCAPED_CONTROL_TOKEN_PREFIX = re.compile(r"<\\(\\*\|)")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(turn: Turn) -> Turn:
    """Percent-encode the role and escape control token prefixes in the text."""
    return Turn(quote(turn.role), _CONTROL_TOKEN_PREFIX.sub(r"<\\\1", turn.text))


def unescape(text: str) -> str:
    """Restore escaped text to its original form."""
    return _ESCAPED_CONTROL_TOKEN_PREFIX.sub(r"<\1", text)


def render(escaped_turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render escaped turns as one string, and return it with each text's (start, end) offsets in code points."""
    parts, spans, length = [], [], 0
    for role, text in escaped_turns:
        header = f"{START}{role}\n"
        parts.append(f"{header}{text}{END}\n")
        spans.append((length + len(header), length + len(header) + len(text)))
        length += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """Parse a rendered string back into its original turns."""
    escaped_turns = (
        part.removesuffix(f"{END}\n").split("\n", 1)
        for part in formatted.split(START)[1:]
    )
    return [Turn(unquote(role), unescape(text)) for role, text in escaped_turns]
