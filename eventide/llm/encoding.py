"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

Words repeat, so texts are cut into pieces that encode on their own, each
distinct piece is encoded once, and the ids of a text are gathered from those of
its pieces. The result equals the library's ids of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = "\x01"
_SPACE = r"\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# A token may begin with one blank and never holds white space after its first
# character, so a text can be cut before each blank that a word follows or precedes.
_BLANK_IN_RUN = rf"[{_SPACE}] ([{_SPACE}]|$)"
_BLANK_AFTER_WORD = rf"([^{_SPACE}]) "
# Within a piece, a run of Latin letters ends before punctuation.
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_PLAIN = re.compile(" ?[a-z]+")
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[.,;:!?|]|\Z)|(?s:.+)")

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``most`` bytes of text; one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _as_list(texts: pa.Array) -> list[str]:
    """The texts as Python strings, several times as fast as by ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Encodes arrays of texts; remembers the ids of at most ``capacity`` parts."""

    def __init__(self, vocabulary: str, capacity: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}
        self._capacity = capacity
        # Where the steps before the model leave plain words as they are, the model is
        # asked directly, which takes half the time. ``_blank`` stands for a blank before.
        self._model = self._tokenizer.model
        self._blank = self._before_model(" " + _LETTERS).removesuffix(_LETTERS)
        self._direct = (self._before_model(_LETTERS) == _LETTERS
                        and self._before_model(" " + _LETTERS).endswith(_LETTERS))

    def _before_model(self, text: str) -> str:
        steps = self._tokenizer
        if steps.normalizer:
            text = steps.normalizer.normalize_str(text)
        if steps.pre_tokenizer:
            text = "\n".join(piece for piece, _ in steps.pre_tokenizer.pre_tokenize_str(text))
        return text

    def _library(self, texts: list[str]) -> list[bytes]:
        done = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in done]

    def _of_parts(self, parts: list[str]) -> list[tuple[str, bytes]]:
        plain = [p for p in parts if _PLAIN.fullmatch(p)] if self._direct else []
        other = list(set(parts).difference(plain))
        ask, blank = self._model.tokenize, self._blank
        ids = [array("I", [t.id for t in ask(blank + p[1:] if p[0] == " " else p)]).tobytes() for p in plain]
        return [*zip(plain, ids), *zip(other, self._library(other))]

    def _of_pieces(self, pieces: list[str]) -> list[bytes]:
        found = list(map(self._known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        parts = [_PARTS.findall(pieces[i]) for i in missing]
        new = list({x for p in parts for x in p if x not in self._known})
        now = dict(self._of_parts(new))
        for i, own in zip(missing, parts):
            found[i] = b"".join([now[x] if x in now else self._known[x] for x in own])
        if len(self._known) + len(now) > self._capacity:
            self._known = {}
        self._known.update(now)
        return found

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """Ids of each text and then ``end``, as little-endian unsigned 32-bit integers.

        A null text has no ids of its own, so only ``end`` stands for it.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring(texts, _CUT).to_numpy(zero_copy_only=False)
        if whole.any():
            last = array("I", [end]).tobytes()
            odd = iter([x + last for x in self._library(texts.filter(pa.array(whole)).to_pylist())])
            rest = iter(self.encode(texts.filter(pa.array(~whole)), end) if not whole.all() else [])
            return pa.array([next(odd) if w else next(rest).as_py() for w in whole], pa.binary())
        runs = pc.match_substring_regex(texts, _BLANK_IN_RUN)
        marked = pc.replace_substring(texts, " ", _CUT + " ")
        if pc.any(runs).as_py():
            marked = pc.if_else(
                runs, pc.replace_substring_regex(texts, _BLANK_AFTER_WORD, "\\1" + _CUT + " "), marked)
        lists = pc.split_pattern(marked, _CUT)
        pieces = lists.flatten().dictionary_encode()
        ids = self._of_pieces(_as_list(pieces.dictionary)) + [array("I", [end]).tobytes()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(ids), "<u4")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        used = np.insert(pieces.indices.to_numpy(), bounds[1:], len(ids) - 1)
        n = lengths[used]
        after = np.cumsum(n)
        out = flat[np.repeat(starts[used] - after + n, n) + np.arange(after[-1])]
        ends = after[bounds[1:] + np.arange(len(texts))] * 4
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


_ENCODERS: dict[str, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python process, kept between tasks."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = Encoder(vocabulary)
    return _ENCODERS[vocabulary]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
