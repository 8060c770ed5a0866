"""Reading words out of texts of any length in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

_BLOCK = 1 << 17


def lower_ascii(text: bytes) -> str:
    """UTF-8 bytes as text with A-Z in lower case and all other letters as they are."""
    return text.lower().decode("utf-8", "replace")


def blocks(text: str, separator: re.Pattern[str], size: int = _BLOCK) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only before a character that ``separator`` matches."""
    start = 0
    while start < len(text):
        cut = separator.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
