"""Quality rules on words, lines and how a tokenizer's vocabulary fits a text.

A vocabulary that was made from clean text cuts such text into long, varied pieces.
Garbage needs many short pieces, single bytes or the same pieces again and again. What
is usual differs between languages, so each language has bands of its own, taken from
all of its texts. Copies of a text count once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.encoding import slices
from eventide.llm.storage import store

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
ENTROPY_RUN = 128
# A band reaches this many interquartile ranges beyond the quartiles ...
REACH = 4.0
# ... but at least so far from the median, lest texts that are much alike make it narrow.
LEAST_REACH = {"chars_per_token": 0.2, "byte_share": 0.03, "entropy": 0.05}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, entropy double")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words found twice or more."""
    runs = list(zip(*[words[i:] for i in range(window)]))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    first = np.array([seen.setdefault(run, i) for i, run in enumerate(runs)])
    often = np.bincount(first, minlength=len(runs))[first] > 1
    inside = np.zeros(len(words), bool)
    for i in range(window):
        inside[i:i + len(runs)] |= often
    return int(inside.sum())


def text_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, SPACE))
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def token_entropy(ids: np.ndarray) -> float:
    """Mean entropy of runs of tokens, from 0 (one token) to 1 (all different).

    Runs of equal length keep the measure independent of the length of the text.
    """
    runs = -(-len(ids) // ENTROPY_RUN)
    run = np.arange(len(ids)) * runs // max(len(ids), 1)
    _, counts = np.unique(run * (1 << 32) + ids, return_counts=True)
    size = len(ids) / runs if runs else 0
    if size <= 1:
        return 1.0
    share = counts / size
    return float(min(1.0, -(share * np.log2(share)).sum() / runs / np.log2(size)))


_MODELS: dict[str, tuple] = {}


def _model(path: str):
    """The vocabulary in this Python process, and which of its pieces are single bytes."""
    if path not in _MODELS:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        _MODELS[path] = model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return _MODELS[path]


def measure(docs: DataFrame, vocabulary: str, columns: list[str], text_col: str = "text") -> DataFrame:
    """The given columns of each document and the measures of its text."""
    kept = [docs.schema[c] for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, is_byte = _model(vocabulary)
        names = [m.split()[0] for m in MEASURES.split(", ")]
        for batch in batches:
            for rows in slices(batch, 0, most=1 << 20):
                texts = [t or "" for t in rows.column(0).to_pylist()]
                found = []
                for text, tokens in zip(texts, model.encode(texts, num_threads=1)):
                    ids, rules = np.array(tokens, np.int64), text_rules(text)
                    n = len(ids)
                    found.append((*rules, n, rules[1] / n if n else 0.0,
                                  float(is_byte[ids].mean()) if n else 0.0, token_entropy(ids)))
                yield pa.record_batch([*rows.columns[1:], *map(pa.array, zip(*found))], columns + names)

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(text_col, *columns).mapInArrow(run, kinds + MEASURES)


def judge_quality(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """Measures of each document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows
    of three. Others are kept if characters per token, the share of single-byte tokens and
    the entropy of tokens lie in the bands of their language. Documents without a language
    form a group of their own; a null text is an empty one.
    """
    measured = store(measure(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                                         F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")),
                             vocabulary, ["doc_id", "lang", "text_hash"])
                     .withColumn("base_failed", (F.col("n_words") < 50)
                                 | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)), "quality")
    texts = measured.where(~F.col("base_failed")).groupBy("lang", "text_hash").agg(*[
        F.max(m).alias(m) for m in LEAST_REACH])  # equal in all copies
    quartiles = texts.groupBy(F.col("lang").alias("of")).agg(*[
        F.percentile_approx(m, [0.25, 0.5, 0.75], 10000).alias(f"q_{m}") for m in LEAST_REACH])
    inside = F.lit(True)
    for name, least in LEAST_REACH.items():
        low, middle, high = (F.col(f"q_{name}")[i] for i in range(3))
        reach = (high - low) * REACH
        inside &= F.col(name).between(F.least(low - reach, middle - least), F.greatest(high + reach, middle + least))
    return (measured.join(quartiles, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("of", "text_hash", *[f"q_{m}" for m in LEAST_REACH]))
