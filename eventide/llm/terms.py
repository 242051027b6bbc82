"""Terms of whole texts, found for many texts at once."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _plain(kept: str) -> bytes:
    """For each byte of a text what stands in its place: A-Z in lower case, a blank between terms."""
    return bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in kept else 32 for b in range(256))


# Terms are runs of ASCII letters (and digits) and of any characters beyond ASCII.
LETTERS = _plain(string.ascii_letters)
LETTERS_AND_DIGITS = _plain(string.ascii_letters + string.digits)


class Terms(NamedTuple):
    words: pa.Array  # distinct terms, maybe also an unused empty one
    row: np.ndarray  # for each occurrence the text ...
    word: np.ndarray  # ... and the term


def terms_of(texts: pa.Array, plain: bytes) -> Terms:
    """All terms of the texts in turn; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    held = memoryview(data)[bounds[0]:bounds[-1]].tobytes().translate(plain) if len(texts) and data else b""
    own = pa.py_buffer((bounds - bounds[:1]).astype(np.int32))
    lists = pc.split_pattern(pa.Array.from_buffers(pa.string(), len(texts), [None, own, pa.py_buffer(held)]), " ")
    coded = lists.flatten().dictionary_encode()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    word = coded.indices.to_numpy().astype(np.int64)
    filled = word != pc.index(coded.dictionary, "").as_py()
    return Terms(coded.dictionary, row[filled], word[filled])


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]]))
    return values[first], np.diff(first, append=len(values))
