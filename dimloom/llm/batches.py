"""Work on texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

#: Characters of text worked on in one go; arrays over them take up to some fifty bytes for each.
SLICE_CHARS = 500_000


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of at least ``chars`` characters together; the last slice may be shorter."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
