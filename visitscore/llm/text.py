"""Small text helpers that run inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash

# Lower-cases A-Z, keeps digits, a-z and every non-ASCII byte, and blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A
    else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
    else 0x20
    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of ``text`` as UTF-8: runs of digits, letters and non-ASCII characters.

    Only A-Z are lower-cased. A missing text has no words.
    """
    return text.encode().translate(_WORD_BYTES).split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def texts_of(column: pd.Series) -> list[str | None]:
    """The values of a text column, with every kind of missing value as ``None``."""
    return [t if isinstance(t, str) else None for t in column]
