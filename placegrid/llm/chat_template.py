"""A plain-text chat template that escapes content so it cannot be mistaken for a turn delimiter."""

from __future__ import annotations

import re
from collections.abc import Sequence

_ESCAPE = "\\"


class ChatTemplate:
    r"""Formats a turn as ``<s>role<|text|>text</s>``.

    In roles and texts, backslashes are doubled and special tokens get a backslash after their first character, so
    ``</s>`` becomes ``<\/s>``. The special tokens are the three delimiters and the ``reserved`` strings.
    """

    def __init__(
        self,
        turn_start: str = "<s>",
        text_start: str = "<|text|>",
        turn_end: str = "</s>",
        reserved: Sequence[str] = ("[INST]", "[/INST]", "<|endoftext|>"),
    ) -> None:
        special_tokens = (turn_start, text_start, turn_end, *reserved)
        first_chars = {token[0] for token in special_tokens}
        if any(
            len(token) < 2 or _ESCAPE in token or first_chars & set(token[1:])
            for token in special_tokens
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and no opening one inside."
            )
        self._turn_start = turn_start
        self._text_start = text_start
        self._turn_end = turn_end
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._to_escape = re.compile("|".join([re.escape(_ESCAPE), *patterns]))

    def escape(self, text: str) -> str:
        """Escape backslashes and special tokens in ``text``."""
        return self._to_escape.sub(lambda match: match[0] + _ESCAPE, text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as a tuple of prefix, escaped text and suffix."""
        return (
            self._turn_start + self.escape(role) + self._text_start,
            self.escape(text),
            self._turn_end,
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self._turn_start)
            for turn in formatted.split(self._turn_end)[:-1]
        )
        parts = (turn.partition(self._text_start) for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, _, text in parts]
