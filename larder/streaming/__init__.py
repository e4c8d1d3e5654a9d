"""Structured Streaming variants of the ingest and silver jobs.

Progress lives in a checkpoint, so a stream can be stopped and restarted at any time
without losing or repeating input.
"""

from __future__ import annotations

#: How much input, as it is stored, a micro-batch takes unless told otherwise. Every batch
#: commits to a table or rewrites it, so their number follows the data, not the number of files.
BATCH_BYTES = 1 << 30


def batch_limit(files: int | None) -> dict[str, int]:
    """Reader options for micro-batches of ``files`` files, or else of as many as ``BATCH_BYTES`` hold."""
    return {"maxBytesPerTrigger": BATCH_BYTES} if files is None else {"maxFilesPerTrigger": files}
