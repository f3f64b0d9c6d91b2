"""Words of texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def stretches(text: bytes, breaks: bytes = WHITE_SPACE, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in stretches of about ``size`` bytes that end where a word does.

    A very long text is thus never held as words at once.
    """
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in breaks:
            end += 1
        yield text[start:end]
        start = end
