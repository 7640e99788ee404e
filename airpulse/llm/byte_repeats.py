"""Removing long byte strings that occur earlier in the corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airpulse.llm.repeats import Windows, without_repeats

RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _remove(text: bytes, gone: np.ndarray, *_: np.ndarray) -> tuple:
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
    return len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def remove_repeated_bytes(docs: DataFrame, length: int = 100, with_kept: bool = True) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller doc_id, or the same document at an earlier start; overlaps count.
    Strings are judged on the input, not on what is left, and never cross documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` and, ``with_kept``, ``kept``, the remaining bytes, which may cut a character. See
    ``without_repeats`` for nulls and repeated rows.
    """
    return without_repeats(docs, Windows(length, max(1, length // 4), False, False), _remove,
                           RESULT if with_kept else RESULT.remove(len(RESULT) - 1))
