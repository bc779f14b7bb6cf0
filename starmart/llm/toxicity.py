"""Score texts for toxicity after undoing letter substitutions, spacing and repetition.

A disguised word is read through a noisy channel: each of its characters may stand for
one of several letters or for none, and a Viterbi search finds the reading that a
character model of the corpus likes best. The restored words are scored by how much more
often their beginnings occur in texts labelled toxic than in others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import map_text, prepare_workers, small_slices, stored

# Letters that a digit or sign often stands for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
#: The signs among them with the first, and with the last, of their letters.
SIGNS = [str.maketrans({sign: letters[i] for sign, letters in LOOKALIKES.items() if not sign.isdigit()}) for i in (0, -1)]
#: Natural logs of the channel: a sign for a letter; a sign, or a digit, put between letters;
#: a letter said twice, or once more.
SWAPPED, SIGN, DIGIT, TWICE, AGAIN = -2.0, -3.0, -8.0, -3.0, -0.3
LETTERS = 64
CODES = np.zeros(0x250, np.int64)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿßœąćęłńśźż"[: LETTERS - 1]):
    CODES[ord(_c)] = _i + 1
# Signs around a word; one that may stand for its first or last letter stays.
EDGES = re.compile(r"^[^\w@$!|(+€]+|(?:([^\w])\1+|[^\w@$])+$")
# Words with a letter and with a digit or sign, a letter said twice, or single letters between hyphens.
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[\d_]|.*[^\w'’-]|.*(\w)\1\1|[^\W\d_]*([^\W\d_])\2[^\W\d_]*$|.*(?<![^\W_]{2})(?:[^\W_]['’-]){2})", re.S)
# Four single characters or more with blanks between them.
SPACED = re.compile(r"(?<!\S)[\w@$!|(+€](?: {1,3}[\w@$!|(+€]){3,}(?!\S)")

REPEATED = re.compile(r"(.)\1+", re.S)


def squeezed(word: str) -> str:
    """The word with each run of one letter as a single letter; all readings of a word of letters alone share it."""
    return REPEATED.sub(r"\1", word)


def letter_codes(text: str) -> np.ndarray:
    """The number of each character's letter, 0 for all that isn't one."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    return np.where(points < len(CODES), CODES[np.minimum(points, len(CODES) - 1)], 0)


def letter_model(docs: DataFrame, text_col: str) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all texts."""
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for part in small_slices(batches, "text"):
            codes = letter_codes("  ".join(part.column("text").to_pylist()))
            if len(codes) > 2:
                total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    counts = np.full(LETTERS**3, 0.1)
    for row in texts.mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] += row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def meanings(word: str, i: int) -> list[tuple[str, float]]:
    """What the character at ``i`` may stand for: a letter or nothing, each with its cost."""
    char = word[i]
    if not char.isalpha():
        return [*((c, SWAPPED) for c in LOOKALIKES.get(char, "")), ("", DIGIT if char.isdigit() else SIGN)]
    if i and char == word[i - 1]:
        return [(char, 0.0), ("", AGAIN if i > 1 and char == word[i - 2] else TWICE)]
    return [(char, 0.0)]


def restored(word: str, model: np.ndarray) -> str:
    """The most likely plain word behind ``word``, by Viterbi search over what each character may mean."""
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for i in range(len(word)):
        choices = meanings(word, i)
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in best.items():
            for c, cost in choices:
                code = CODES[ord(c)] if c and ord(c) < len(CODES) else 0
                state, value = ((b, code), score + cost + model[a, b, code]) if c else ((a, b), score + cost)
                if state not in following or value > following[state][0]:
                    following[state] = (value, text + c)
        best = following
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in best.items())[1]


def beginnings(word: str) -> list[str]:
    """The features of a word, most special first: the whole, then its first 9 to 3 letters."""
    return [word + "$", *(word[:n] for n in range(min(len(word), 9), 2, -1))]


@dataclass
class ToxicWords:
    """Weights of word beginnings, and how a text's weights make its score."""

    letters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    curve: np.ndarray = field(default_factory=lambda: np.zeros(4))
    least: float = 2.0
    remembered: int = 500_000

    def __post_init__(self) -> None:
        self.known: set[str] = set()
        self.toxic: dict[str, float] = {}

    def words(self, text: str) -> list[str]:
        """Lower-cased words, each run of single letters also as one word, with and without its ends.

        A short word of its own, such as an article, may stand beside the letters.
        """
        text = text.lower()
        runs = [run.replace(" ", "") for run in SPACED.findall(text)]
        return [*text.split(), *(part for run in runs for part in (run, run[1:], run[:-1]))]

    def plain(self, word: str) -> str:
        core = EDGES.sub("", word)
        return restored(core, self.letters) if DISGUISED.match(core) else core

    def readings(self, word: str) -> list[str]:
        """The plain word; also with every sign that looks like a letter taken for one.

        A bracket before a word looks the same as one for a c, and the letter model can't always tell.
        """
        core = EDGES.sub("", word)
        taken = {core.translate(table) for table in SIGNS} - {core}
        return [self.plain(word), *(self.plain(reading) for reading in sorted(taken))]

    def weight(self, word: str) -> float:
        """The most that any reading of ``word`` weighs, by its most special known beginning."""
        return max(next((self.weights[f] for f in beginnings(reading) if f in self.weights), 0.0) for reading in self.readings(word))

    @cached_property
    def counting(self) -> set[str]:
        """The squeezed form of every beginning that weighs enough to count."""
        return {squeezed(f) for f, weight in self.weights.items() if weight > self.least}

    def harmless(self, word: str) -> bool:
        """Whether no reading of ``word`` can weigh enough to count, told without a search.

        Only for words of letters: all that a search may do to them is to drop repeated letters.
        """
        core = word if word.isalpha() else EDGES.sub("", word)
        if not core.isalpha():
            return False
        short = squeezed(core)
        return self.counting.isdisjoint([short + "$", *(short[:n] for n in range(1, 10))])

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > self.remembered:
            self.known, self.toxic = set(), {}
        for word in words:
            if self.harmless(word):
                continue
            weight = self.weight(word)
            if weight > self.least:
                self.toxic[word] = weight
        self.known |= words

    def measures(self, text: str) -> list[float]:
        """What the score is made of: the weight of the distinct toxic words, alone and per 100 words, and the length."""
        words = self.words(text)
        distinct = set(words)
        self._learn(distinct - self.known)
        weight = sum(self.toxic[w] for w in distinct & self.toxic.keys())
        return [1.0, np.log1p(weight), 100 * weight / (len(words) + 30), np.log1p(len(words))]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.curve, self.measures(text)), -30, 30))))


def fit_curve(measures: np.ndarray, toxic: np.ndarray, ridge: float = 0.01, steps: int = 40) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on large coefficients."""
    curve, penalty = np.zeros(measures.shape[1]), ridge * np.eye(measures.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(measures @ curve, -30, 30)))
        slope = measures.T @ (toxic - p) - penalty @ curve
        curve += np.linalg.solve(measures.T @ (measures * (p * (1 - p))[:, None]) + penalty, slope)
    return curve


def learn_toxic_words(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_count: int = 10, id_col: str = "doc_id", text_col: str = "text") -> ToxicWords:
    """Learn from the texts of at most ``max_labelled`` rows of ``labels`` (``toxic`` 0 or 1), drawn by a hash of the id.

    A beginning counts if it occurs ``min_count`` times in them. The letter model is
    counted over all texts. Without labels of both kinds every score is one half.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    model = ToxicWords(letter_model(docs, text_col))
    # The limit bounds the broadcast.
    drawn = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    sample = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(drawn), "_id")
    sample = stored(sample.select("toxic", "text"), "toxicity")
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, found, total = {}, (Counter(), Counter()), [0, 0]
        for part in small_slices(batches, "text"):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                for word, n in Counter(shared.value.words(text)).items():
                    # A word said many times in one text says little more than three times.
                    n = min(n, 3)
                    if word not in plain:
                        plain[word] = beginnings(shared.value.plain(word))
                    total[toxic] += n
                    for feature in plain[word]:
                        found[toxic][feature] += n
        found[0][""], found[1][""] = total
        names = list(found[0] | found[1])
        columns = [pa.array(names), *(pa.array([found[k][f] for f in names], pa.int64()) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    counts = sample.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rows = counts.where(F.col("clean") + F.col("toxic") >= min_count).collect()
    total = next((r for r in rows if r["feature"] == ""), None)
    if total is None or not total["clean"] or not total["toxic"]:
        return model
    for r in rows:
        model.weights[r["feature"]] = float(np.log((r["toxic"] + 0.5) / total["toxic"]) - np.log((r["clean"] + 0.5) / total["clean"]))
    fitted = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "text"):
            values = [fitted.value.measures(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(values, pa.list_(pa.float64()))], names=["toxic", "values"])

    measured = sample.mapInArrow(measure, "toxic int, values array<double>").collect()
    model.curve = fit_curve(np.array([r["values"] for r in measured]), np.array([r["toxic"] for r in measured], float))
    return model


def score_texts(docs: DataFrame, model: ToxicWords, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The toxicity of every whole text, from 0 to 1, beside the columns ``keep``; NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: [[shared.value.score(t) for t in texts.to_pylist()]]

    return map_text(docs, text_col, list(keep), "score double", make)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from three quarters of the labels; the rest are held out."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_texts(docs, learn_toxic_words(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
