"""Words of Arrow text columns as numpy arrays of 64-bit codes, without a Python object per word.

By default a word is a longest run of bytes other than space and the ASCII
controls tab to carriage return.  Equal words have equal codes; different words share a
code with a probability of about 2**-64 per pair, so results that must be
exact compare two independent codes or the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, *range(0x09, 0x0E))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly (an invertible scramble)."""
    codes = (codes ^ (codes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    codes = (codes ^ (codes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return codes ^ (codes >> np.uint64(33))


def byte_values(separators, fold_case: bool) -> np.ndarray:
    """A value for each byte: 0 for separators, and A-Z like a-z with ``fold_case``."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


WORDS = byte_values(SEPARATORS, fold_case=False)
#: Words are runs of ASCII letters and digits and of non-ASCII characters, in any case.
BARE_WORDS = byte_values([b for b in range(128) if not chr(b).isalnum()], fold_case=True)


def powers(n: int, base: np.uint64) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out) if n else out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its rows in them; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def small_slices(batch: pa.RecordBatch, text: str = "text",
                 max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text, to bound numpy's memory."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in ``data``, and for each row the index of its first word (n + 1)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = (values != 0)[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~solid[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(solid & fresh)
    return starts, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = WORDS) -> np.ndarray:
    """The 64-bit code of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = values[data] * powers(len(data), _BASE)
    return mix(np.add.reduceat(terms, starts) * powers(len(data), _INVERSE)[starts])


def gram_codes(codes: np.ndarray, n: int, salt: int = 0) -> np.ndarray:
    """Codes of the runs of ``n`` consecutive words that start at each word; the last n - 1 have none."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    if salt:
        codes = mix(codes ^ np.uint64(salt))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes), _BASE), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(len(codes), _INVERSE)[:len(codes) - n + 1])


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values
