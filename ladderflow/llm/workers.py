"""Small helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import sys
import types

import numpy as np
import pyarrow as pa

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))

# A-Z to a-z, every other byte as it is.
LOWER_CASE = bytes.maketrans(_UPPER, _LOWER)

# As LOWER_CASE, and every ASCII byte that is no letter or digit to a space.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def worker_cache(name: str) -> dict:
    """A dict that lives as long as the Python worker.

    Functions arrive by value, so the globals of their module last for one
    task only. What is dear to build is kept here between tasks.
    """
    holder = sys.modules.setdefault("ladderflow_worker_cache", types.ModuleType("ladderflow_worker_cache"))
    return holder.__dict__.setdefault(name, {})


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(LETTERS_AND_DIGITS).split() if text else []


def binary_lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
