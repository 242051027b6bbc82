"""Scores texts for toxicity by words that resemble insults, also when disguised.

Words are compared by the letters that they have in common in the same order, letters
in between allowed at a price (a subsequence string kernel). So an insult with letters
slipped in or with a new ending still resembles the word that was learned. A set of
landmarks, parts of words that are typical of toxic texts, spans the space of the kernel
(Nyström's method). A text, the sum of its sentences' words, has a place in that space,
and a support vector machine is trained on the places of labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store

ORDER = 3  # letters of a common subsequence
DECAY = 0.7  # for each place that a subsequence spans
LANDMARKS = 48
PART_LENGTHS = range(5, 10)  # with the marks of a word's beginning and end
# Words below this similarity to a landmark say nothing of it.
RESEMBLANCE = 0.6
# Insults are counted for so many words; short texts count as having some more.
PER_WORDS, MORE_WORDS = 60, 120
# Repeats of a word are damped within runs of at most so many words, so that a long text
# with as many insults for its length as a short one is as toxic.
RUN_WORDS = 500
LONGEST = 24  # letters that are compared at once; longer words overlap by LONGEST // 3
SAMPLE = 3000  # labelled texts of either class that a model is trained on

_OTHER = re.compile(r"[\W_]+")
# an insult with a blank between its letters
_SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words in rows, -1 after the last, and a set of letters as bits."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int32)
    out = np.full((len(words), max(lengths.max(initial=0), 1)), -1, np.int32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    bits = np.where(out >= 0, np.uint64(1) << (out & 63).astype(np.uint64), np.uint64(0))
    return out, np.bitwise_or.reduce(bits, axis=1)


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Subsequence kernel of the words in equal rows of ``a`` and ``b``."""
    width = b.shape[1]
    step = np.subtract.outer(np.arange(width), np.arange(width)).T
    reach = np.where(step >= 0, DECAY ** np.abs(step), 0).astype(np.float32)
    # sums[p]: common subsequences of p + 1 letters up to here, by the place of their end in b
    sums = np.zeros((ORDER - 1, len(a), width), np.float32)
    total = np.zeros(len(a), np.float32)
    for i in range(a.shape[1]):
        same = ((a[:, i, None] == b) & (b >= 0)) * np.float32(DECAY ** 2)
        ends = [same]
        for p in range(ORDER - 1):
            ends.append(np.zeros_like(same))
            ends[-1][:, 1:] = same[:, 1:] * sums[p][:, :-1]
        for p in range(ORDER - 1):
            sums[p] = sums[p] * DECAY + ends[p] @ reach
        total += ends[-1].sum(axis=1)
    return total


class Landmarks:
    """Similarity of words to parts of words: 1 if the part is in the word, else less."""

    def __init__(self, parts: list[str]):
        self.parts = parts
        self._codes, self._letters = _codes(parts)
        self._own = _kernel(self._codes, self._codes)
        self._needs = np.maximum(np.bitwise_count(self._letters) - 1, 1)

    def similarity(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.parts)), np.float32)
        if words:
            codes, letters = _codes(words)
            shared = np.bitwise_count(letters[:, None] & self._letters[None, :])
            word, part = np.nonzero(shared >= self._needs)
            for i in range(0, len(word), 1 << 16):
                w, p = word[i:i + (1 << 16)], part[i:i + (1 << 16)]
                out[w, p] = np.minimum(_kernel(codes[w], self._codes[p]) / self._own[p], 1)
        return np.where(out >= RESEMBLANCE, out, 0)


def _pieces(word: str) -> list[str]:
    """Letters and digits of a word between marks of its ends, in parts if it is long."""
    word = f"^{_OTHER.sub('', word)}$"
    if len(word) <= LONGEST:
        return [word]
    return [word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 3, LONGEST * 2 // 3)]


class Reader:
    """Measures how much of a text resembles the landmarks; remembers words."""

    def __init__(self, landmarks: Landmarks):
        self._landmarks = landmarks
        self._plain: set[str] = set()
        self._telling: dict[str, np.ndarray] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self._plain) > 500_000:
            self._plain = set()
        new = list(words.difference(self._plain, self._telling))
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            pieces = [_pieces(w) for w in part]
            values = self._landmarks.similarity([p for own in pieces for p in own])
            starts = np.cumsum([0] + [len(own) for own in pieces[:-1]])
            values = np.maximum.reduceat(values, starts, axis=0)
            telling = values.any(axis=1)
            self._telling.update((part[k], values[k]) for k in np.flatnonzero(telling).tolist())
            self._plain.update(part[k] for k in np.flatnonzero(~telling).tolist())

    def places(self, texts: list[str]) -> np.ndarray:
        """By rows, the summed similarities of a text's words, for ``PER_WORDS`` words.

        A word that is repeated over and over counts with the logarithm of its number in
        each run of words. A text's place is the mean of its runs, which are equally long.
        """
        words = []
        for text in texts:
            words.append(_SPACED.sub(lambda s: f"{s[0]} {s[0].replace(' ', '')}", text.lower()).split())
        self._learn(set().union(*words))
        out = np.zeros((len(texts), len(self._landmarks.parts)))
        telling = self._telling
        for row, own in zip(out, words):
            runs = -(-len(own) // RUN_WORDS)
            for i in range(runs):
                run = own[len(own) * i // runs:len(own) * (i + 1) // runs]
                for word, count in Counter(filter(telling.__contains__, run)).items():
                    row += telling[word] * math.log2(1 + count)
            row *= PER_WORDS / (len(own) + MORE_WORDS)
        return out


class Model(NamedTuple):
    landmarks: list[str]
    weights: np.ndarray  # for the similarities to the landmarks
    bias: float
    slope: float  # from the machine's distance to a probability
    shift: float

    def scores(self, places: np.ndarray) -> np.ndarray:
        distance = places @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(distance * self.slope + self.shift, -50, 50)))


def _support_vector_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, by Newton steps; classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
    solution = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ solution) < 1
        part = x[inside] * weight[inside, None]
        ridge = penalty * np.eye(x.shape[1])
        ridge[-1, -1] = 1e-6
        new = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ y[inside])
        if np.allclose(new, solution):
            break
        solution = new
    return solution[:-1], float(solution[-1])


def _typical_parts(words: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Parts of words that are more common in toxic texts than chance allows, best first."""
    marked = F.concat(F.lit("^"), F.regexp_replace("word", r"[^\p{L}\p{N}]+", ""), F.lit("$"))
    words = words.withColumn("word", marked)
    starts = F.sequence(F.lit(1), F.greatest(F.length("word") - min(PART_LENGTHS) + 1, F.lit(1)))
    parts = F.flatten(F.transform(starts, lambda i: F.array(*[
        F.substring("word", i, F.lit(n)) for n in PART_LENGTHS])))
    counts = (words.select("toxic", "clean", F.explode(F.array_distinct(parts)).alias("part"))
              .where(F.length("part") >= min(PART_LENGTHS)).groupBy("part")
              .agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a >= 3"))
    a, b = F.col("a") / n_toxic, F.col("b") / n_clean
    excess = (a - b) / F.sqrt((F.col("a") + F.col("b") + 1) / (n_toxic + n_clean)
                              * (1 / n_toxic + 1 / n_clean))
    rows = (counts.select("part", excess.alias("excess")).where("excess > 3")
            .orderBy(F.desc("excess"), F.desc(F.length("part")), "part").limit(10 * LANDMARKS).collect())
    found = [r["part"] for r in rows]
    like = Landmarks(found).similarity(found) if found else []
    chosen: list[int] = []
    for i in range(len(found)):
        if len(chosen) < LANDMARKS and not any(like[i][k] or like[k][i] for k in chosen):
            chosen.append(i)
    return [found[i] for i in chosen]


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit a model to at most ``sample`` labelled texts of either class.

    ``labels`` has the ids and 0 or 1; null labels are left out. The sample is the same on
    every run. Without toxic examples the model takes every text for clean.
    """
    ranked = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("toxic"), F.xxhash64(id_col).alias("rank"))
    chosen = None
    for label in (0, 1):
        own = ranked.where(F.col("toxic") == label).orderBy("rank", "id").limit(sample)
        chosen = own if chosen is None else chosen.union(own)
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = store(own.join(F.broadcast(chosen), "id").select("toxic", "text"), "labelled-texts")  # 2 * sample ids
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = Model([], np.zeros(0), 0.0, 0.0, math.log((n_toxic + 1) / (n_clean + 2 + n_toxic)) - 1)
    if not n_toxic or not n_clean:
        return nothing
    words = (texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    parts = _typical_parts(words, n_toxic, n_clean)
    if not parts:
        return nothing
    landmarks = Landmarks(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(landmarks)
        for batch in batches:
            places = reader.places(batch.column(1).to_pylist()).tolist()
            yield pa.record_batch([batch.column(0), pa.array(places, pa.list_(pa.float64()))], ["toxic", "place"])

    rows = texts.mapInArrow(run, "toxic int, place array<double>").toArrow()  # 2 * sample short rows
    x = np.array(rows["place"].to_pylist())
    y = np.where(rows["toxic"].to_numpy() == 1, 1.0, -1.0)
    # Nyström: coordinates in the space of the kernel that the landmarks span
    gram = landmarks.similarity(parts).astype(np.float64)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    keep = values > 1e-3
    to_space = vectors[:, keep] / np.sqrt(values[keep])
    weights, bias = _support_vector_machine(x @ to_space, y)
    weights = to_space @ weights
    slope, shift = _probability(x @ weights + bias, y > 0)
    return Model(parts, weights, bias, slope, shift)


def _probability(distance: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the distances of either class."""
    x, solution = np.stack([distance, np.ones_like(distance)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ solution, -50, 50)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        solution = solution - np.linalg.solve(curve, x.T @ (p - toxic) + 0.1 * (solution - [1.0, 0.0]))
    return float(solution[0]), float(solution[1])


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic; null and empty texts count as clean ones.

    A column that already has this name is replaced.
    """
    columns = [c for c in docs.columns if c != name]
    at = columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(Landmarks(model.landmarks)) if model.landmarks else None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                texts = [t or "" for t in rows.column(at).to_pylist()]
                places = reader.places(texts) if reader else np.zeros((len(texts), 0))
                yield pa.record_batch([*rows.columns, pa.array(model.scores(places))], [*columns, name])

    schema = docs.select(*columns).schema.add(name, "double")
    return docs.select(*columns).mapInArrow(run, schema)
