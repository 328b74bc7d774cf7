"""Arrow batches in small parts.

Spark hands Python workers thousands of rows at a time. What a function makes of long texts (strings,
token ids, chunks) takes several times the room of the texts. Made for one part after another, it
stays small however many rows a batch has and however long they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

PART_BYTES = 1 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def in_parts(batches: Iterable[Rows], limit: int = PART_BYTES) -> Iterator[Rows]:
    """All rows of ``batches`` in order, at most ``limit`` bytes at a time; a longer row comes alone."""
    for batch in batches:
        waiting = [batch]
        while waiting:
            part = waiting.pop()
            if len(part) < 2 or part.nbytes <= limit:
                yield part
            else:
                half = len(part) // 2
                waiting += [part.slice(half), part.slice(0, half)]
