"""Removing word sequences that occur in an earlier document."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airpulse.llm.repeats import Windows, without_repeats

RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("kept_sha256", pa.string()), ("kept", pa.string())])


def _remove(text: bytes, gone: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple:
    kept = b" ".join([text[a:b] for a, b in zip(begin[~gone].tolist(), end[~gone].tolist())])
    return len(gone), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()


def remove_repeated_words(docs: DataFrame, length: int = 13, with_kept: bool = True) -> DataFrame:
    """Remove each word covered by ``length`` words in a row that also start in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space and are compared unchanged, by
    Rabin-Karp hashes. Windows are judged on the input, not on what is left.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and,
    ``with_kept``, ``kept``, the remaining words joined by single spaces. See ``without_repeats`` for nulls and
    repeated rows.
    """
    return without_repeats(docs, Windows(length, max(1, length // 3), True, True), _remove,
                           RESULT if with_kept else RESULT.remove(len(RESULT) - 1))
