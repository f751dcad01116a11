"""Toxicity scores from a support vector machine on a subsequence kernel.

The kernel compares words by the letter triples they share in order, gaps
allowed at a discount.  So "i-d-i-o-t" or "idxiot" still resemble "idiot".
Comparing with every training word would be slow: a fixed number of landmark
words stands for them (Nystroem's method).  Most words resemble none of them,
which a bound shows before any comparison is made.

Only whole documents carry labels, but a toxic one has mostly harmless
sentences.  Training therefore labels, in each toxic document, the sentence
that looks worst so far, fits the machine, and chooses anew.
"""

import math
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from sys import intern

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.batches import Memo, documents, texts_of
from cardlens.sources.tables import read_table

#: A triple's letters lie within this many characters; each skipped one costs this factor.
SPAN = 6
GAP = 0.6
#: Similarities count by this power, and not at all below the limit.
POWER = 3
LEAST_SIMILARITY = 0.5
#: A sentence ends at a mark, at a line's end or after this many words.
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
SENTENCE_WORDS = 20
#: Letters set apart by single blanks are read as one word.
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
MARKS = re.compile(r"[^\w\s]+|_+")

#: Bounds of the training sample, whose texts are read whole: texts of each label, landmark words.
TRAINING_TEXTS = 1_500
LANDMARKS = 120
#: Rounds of choosing the worst sentences and fitting.
ROUNDS = 5
REGULARIZATION = 1e-5
FIT_ROWS = 8_192
#: Directions among the landmarks with less than this part of the largest variance don't count.
LEAST_VARIANCE = 1e-3


def triples(word: str) -> dict[str, float]:
    """Gap-weighted letter triples of a word."""
    found: dict[str, float] = {}
    size = len(word)
    for i in range(size - 2):
        for k in range(i + 2, min(i + SPAN, size)):
            weight = GAP ** (k - i - 2)
            for middle in word[i + 1 : k]:
                key = word[i] + middle + word[k]
                found[key] = found.get(key, 0.0) + weight
    return found


def least_norm(size: int) -> float:
    """The length of the triple vector of a word of ``size`` letters that are all different."""
    gaps = range(2, SPAN)
    return math.sqrt(sum(max(size - gap, 0) * (gap - 1) * GAP ** (2 * (gap - 2)) for gap in gaps)) or 1.0


class Landmarks:
    """Similarities of a word to landmark words: the cosine of their triple vectors, or 0 if small."""

    def __init__(self, words: list[str]):
        self.words = words
        self.by_triple: dict[str, list[tuple[int, float]]] = {}
        for number, word in enumerate(words):
            found = triples(word)
            norm = math.sqrt(sum(v * v for v in found.values())) or 1.0
            for key, value in found.items():
                self.by_triple.setdefault(key, []).append((number, value / norm))
        #: By first and last letter, the middle letters and the most that the triple counts for any landmark.
        self.highest: dict[str, dict[str, float]] = {}
        for key, of in self.by_triple.items():
            self.highest.setdefault(key[0] + key[2], {})[key[1]] = max(v for _, v in of)

    def similarities(self, word: str) -> dict[int, float]:
        """Landmark numbers and similarities to the power of :data:`POWER`."""
        highest, size, bound = self.highest, len(word), 0.0
        for i in range(size - 2):
            first = word[i]
            for k in range(i + 2, min(i + SPAN, size)):
                middles = highest.get(first + word[k])
                if middles:
                    for middle in word[i + 1 : k]:
                        if middle in middles:
                            bound += middles[middle] * GAP_WEIGHTS[k - i]
        if bound < LEAST_SIMILARITY * NORMS[min(size, len(NORMS) - 1)]:
            return {}
        found = triples(word)
        norm = math.sqrt(sum(v * v for v in found.values()))
        products: dict[int, float] = {}
        for key, value in found.items():
            for number, weight in self.by_triple.get(key, ()):
                products[number] = products.get(number, 0.0) + value * weight
        return {n: (p / norm) ** POWER for n, p in products.items() if p >= LEAST_SIMILARITY * norm}


GAP_WEIGHTS = [0.0, 0.0] + [GAP**gap for gap in range(SPAN - 2)]
NORMS = [least_norm(size) for size in range(64)]


def sentences(text: str) -> Iterable[list[str]]:
    """The words of each sentence, in lower case and without marks."""
    text = SPACED.sub(lambda m: m[0].replace(" ", ""), text.lower())
    for sentence in SENTENCE_END.split(text):
        words = MARKS.sub("", sentence).split()
        for at in range(0, len(words), SENTENCE_WORDS):
            yield words[at : at + SENTENCE_WORDS]


class ToxicityModel:
    """Weights per landmark, and the curve from the worst sentence's score to a probability."""

    def __init__(self, landmarks: list[str], weights: list[float], slope: float, middle: float):
        self.parts = (landmarks, weights, slope, middle)
        self.landmarks, self.weights, self.slope, self.middle = Landmarks(landmarks), weights, slope, middle
        self.word_score = Memo(self._word_score)

    def _word_score(self, word: str) -> float:
        return sum(self.weights[n] * v for n, v in self.landmarks.similarities(word).items())

    def worst(self, text: str) -> float:
        score = self.word_score.__getitem__
        return max((sum(map(score, words)) for words in sentences(text)), default=0.0)

    def probability(self, text: str) -> float:
        return 1 / (1 + math.exp(min(50.0, max(-50.0, -self.slope * (self.worst(text) - self.middle)))))


def word_sets(texts: Iterable[str]) -> list[set[str]]:
    """The distinct words of each text; texts share equal words in memory."""
    return [{intern(w) for words in sentences(text) for w in words} for text in texts]


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Half the landmarks are the words most typical of toxic texts, half the most frequent ones."""
    bad, good = (Counter(w for words in texts for w in words if 3 <= len(w) <= 20) for texts in (toxic, clean))
    share = len(toxic) / (len(toxic) + len(clean))

    def surprise(word: str) -> float:
        n = bad[word] + good[word]
        return (bad[word] - n * share) / math.sqrt(n * share * (1 - share) + 1)

    typical = sorted(bad, key=lambda w: (-surprise(w), w))[: LANDMARKS // 2]
    frequent = sorted((bad + good).items(), key=lambda x: (-x[1], x[0]))
    return list(dict.fromkeys(typical + [w for w, _ in frequent[: LANDMARKS - len(typical)]]))


def whitening(landmarks: Landmarks) -> np.ndarray:
    """The inverse square root of the similarities among the landmarks.

    Nystroem's method multiplies similarities to the landmarks by it, so that inner
    products of the results stand for the kernel.  Directions in which
    landmarks hardly differ are left out.
    """
    among = np.zeros((len(landmarks.words), len(landmarks.words)))
    for row, word in enumerate(landmarks.words):
        for column, value in landmarks.similarities(word).items():
            among[row, column] = value
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > LEAST_VARIANCE * values.max(initial=0)
    return vectors[:, kept] / np.sqrt(values[kept]) @ vectors[:, kept].T


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss by Newton steps; the last column of ``x`` is constant."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        gradient, curvature = REGULARIZATION * w, REGULARIZATION * np.eye(len(w))
        for at in range(0, len(x), FIT_ROWS):  # in blocks, to copy few rows at a time
            block = slice(at, at + FIT_ROWS)
            margin = 1 - y[block] * (x[block] @ w)
            active = (margin > 0) & (weight[block] > 0)
            xa, ya, ca = x[block][active], y[block][active], weight[block][active]
            gradient -= xa.T @ (ca * ya * margin[active])
            curvature += (xa * ca[:, None]).T @ xa
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[tuple[str, int]], toxic_share: float | None = None) -> ToxicityModel | None:
    """Fit on (text, label) rows; None unless both labels occur.

    ``toxic_share`` is the share of label 1 among the texts to score, where the
    rows have another one.
    """
    texts = sorted(texts)
    labels = np.array([label for _, label in texts])
    toxic, clean = (word_sets(text for text, l in texts if l == label) for label in (1, 0))
    if not any(toxic) or not any(clean):
        return None
    landmarks = Landmarks(choose_landmarks(toxic, clean))
    del toxic, clean
    size = len(landmarks.words)
    similar = Memo(landmarks.similarities)
    # Sentences that resemble no landmark all look alike: one of them per text is enough.
    owner, row, column, values = array("q"), array("q"), array("q"), array("d")
    for number, (text, _) in enumerate(texts):
        owner.append(number)
        for words in sentences(text):
            found = [item for w in words for item in similar[w].items()]
            if found:
                for landmark, value in found:
                    row.append(len(owner))
                    column.append(landmark)
                    values.append(value)
                owner.append(number)
    owner = np.array(owner)
    x = np.zeros((len(owner), size + 1))
    np.add.at(x, (np.array(row, dtype=np.int64), np.array(column, dtype=np.int64)), np.array(values))
    x[:, -1] = 1
    y = labels[owner] * 2.0 - 1
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    score = x[:, : LANDMARKS // 2].sum(axis=1)  # first choice: most like the words typical of toxic texts
    to_kernel = whitening(landmarks)
    for at in range(0, len(x), FIT_ROWS):
        x[at : at + FIT_ROWS, :-1] = x[at : at + FIT_ROWS, :-1] @ to_kernel
    for _ in range(ROUNDS):
        worst = np.zeros(len(y), dtype=bool)
        for begin, end in zip(starts, [*starts[1:], len(y)]):
            worst[begin + int(score[begin:end].argmax())] = True
        used = worst | (y < 0)
        weight = used * np.where(y > 0, 0.5 / max(1, (used & (y > 0)).sum()), 0.5 / (y < 0).sum())
        w = fit_svm(x, y, weight)
        score = x @ w
    highest = np.maximum.reduceat(score, starts) - w[-1]
    share = toxic_share if toxic_share is not None else float(labels.mean())
    slope, middle = fit_curve(highest, labels, np.where(labels == 1, share / labels.sum(), (1 - share) / (1 - labels).sum()))
    return ToxicityModel(landmarks.words, (to_kernel @ w[:-1]).tolist(), slope, middle)


def fit_curve(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic curve through (score, label): slope and middle."""
    x = np.column_stack([score, np.ones(len(score))])
    w = np.array([1.0, -float(np.median(score))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        gradient = x.T @ (weight * (p - label)) + 1e-4 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), gradient)
    slope = max(w[0], 1e-3)
    return slope, -w[1] / slope


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def usable_labels(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most :data:`TRAINING_TEXTS` texts of each label, chosen by a hash of their ids."""
    usable = usable_labels(labels)
    chosen = [
        usable.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
        for label in (0, 1)
    ]
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """The model that :func:`train` fits on the labelled documents.

    The sample is bounded, so one task fits it, and the driver gets only the
    model.  The share of toxic documents comes from all usable labels, as the
    sample may hold as many toxic texts as clean ones.
    """
    toxic_share = usable_labels(labels).agg(F.avg("toxic")).first()[0]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train([(row["text"], row["toxic"]) for batch in batches for row in batch.to_pylist()], toxic_share)
        if model:
            yield pa.RecordBatch.from_arrays([pa.array([part]) for part in model.parts], names=["landmarks", "weights", "slope", "middle"])

    fitted = "landmarks array<string>, weights array<double>, slope double, middle double"
    rows = training_texts(docs, labels).repartition(1).mapInArrow(fit, fitted).collect()
    return ToxicityModel(*rows[0]) if rows else None


#: The model that this process used last, by its key.  A worker's next task goes on with its word scores.
LAST_MODEL: dict[str, ToxicityModel] = {}


def remembered_model(key: str, parts: tuple) -> ToxicityModel:
    if key not in LAST_MODEL:
        LAST_MODEL.clear()
        LAST_MODEL[key] = ToxicityModel(*parts)
    return LAST_MODEL[key]


def scorer(spark: SparkSession, model: ToxicityModel | None) -> Callable[[Column], Column]:
    """Makes a score column from a text column.  Null texts score as empty ones, and all texts 0 without a model."""
    shared, key = spark.sparkContext.broadcast(model and model.parts), uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        probability = remembered_model(key, shared.value).probability if shared.value else lambda text: 0.0
        for batch in texts:
            yield pd.Series([probability(text or "") for text in batch], dtype="float64")

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each whole text.

    A text scores as its worst sentence; null and empty texts as a sentence
    without words.  Every input row gives one output row; a row without an id
    counts as not held out.
    """
    scored = texts_of(docs).withColumn("score", scorer(docs.sparkSession, model)(F.col("text")))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a model learned from ``labels`` predicts to be toxic."""
    model = learn(docs, labels)
    return docs.where(scorer(docs.sparkSession, model)(F.col("text")) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    docs = documents(spark, tables_dir)
    return toxicity_scores(docs, learn(docs, read_table(spark, tables_dir, "labels")))
