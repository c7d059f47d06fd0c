"""Words of a text as hashes, computed on whole arrays.

A word is a run of bytes that are neither ASCII white space nor ASCII punctuation, with A-Z
lower-cased. Its hash is the sum of its bytes, each times a fixed random number for its
place, mixed with its length.
"""

from __future__ import annotations

import string

import numpy as np

PLACES = 4096
PIECE = 1 << 22
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_GAPS = (string.whitespace + string.punctuation + "\0").encode()

def byte_table(gaps: bytes) -> bytes:
    """What each byte of a text becomes: 0 between words, and lower case for A-Z."""
    return bytes(0 if b in gaps else b + 32 if 65 <= b <= 90 else b for b in range(256))


_TABLE = byte_table(_GAPS)
_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(27))


def _piece_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    terms = codes[inside].astype(np.uint64) * _FACTORS[place % PLACES]
    return mix(np.add.reduceat(terms, first) + sizes.astype(np.uint64))


def word_hashes(text: str | None, table: bytes = _TABLE) -> np.ndarray:
    """One uint64 for each word of the text, in order. ``table`` tells which bytes lie between words."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(table)
    if len(data) <= PIECE:
        return _piece_hashes(data)
    found, at = [], 0
    while at < len(data):
        end = len(data) if at + PIECE >= len(data) else data.find(b"\0", at + PIECE)
        end = len(data) if end < 0 else end
        found.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(found)
