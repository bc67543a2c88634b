"""Toxicity scores that see through disguised spelling.

1. A character language model (four-letter counts over every text of the corpus) knows what
   words look like. Letters are folded to a-z, so its table has a fixed size.
2. Noisy channel. Words written with digits or signs for letters, spaced out or stretched
   are read as a lattice of possible letters; Viterbi decoding picks the likeliest word.
3. A lexicon is learned from labelled documents: beginnings of restored words that toxic
   documents hold far more often than chance allows. A text's score is the probability that
   the words it holds give it.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.expressions import words
from bonusguard.llm.hashing import text_chunks
from bonusguard.session import discard, store

# Letters that a digit or sign may stand for; a star may hide any letter.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "abcdefghijklmnopqrstuvwxyz",
}
SEPARATORS = " .-_*~'"
SPACED = re.compile(r"(?<!\S)\S(?:[ .\-_*~]\S){3,}(?!\S)")
# A letter three times in a row, or letters mixed with digits, signs or gaps.
ODD = re.compile(r"([^\W\d_])\1\1|[\d@$!|+*._~ -][^\W\d_]|[^\W\d_][\d@$!|+*._~ -]")
LETTERS = 27  # a word edge and a-z
# Longer runs are read in pieces that overlap by half, so every word lies whole in one.
PIECE = 60
# How many times likelier toxic documents must hold a feature, and how much doubt (as a log
# ratio) the features of a text must overcome. Weak features follow language and length more
# than toxicity, and add up in long texts. The labelled documents decide between these pairs;
# marking a clean one counts as much as missing ten toxic ones.
CHOICES, CLEAN_COUNTS = [(ratio, doubt) for ratio in (3, 5, 10, 20, 50, 100) for doubt in (0, 1, 2, 3)], 10
# Labelled documents are divided into groups that near copies do not cross.
GROUPS = 4


def fold(word: str) -> str:
    """Lower case without accents."""
    if word.isascii():
        return word
    return "".join(c for c in unicodedata.normalize("NFKD", word.replace("ß", "s")) if not unicodedata.combining(c))


def byte_letters() -> tuple[np.ndarray, np.ndarray]:
    """Letter number of each ASCII byte, and of each byte that follows 0xC3 in UTF-8."""
    number = lambda c: ord(c) - 96 if len(c) == 1 and "a" <= c <= "z" else 0
    plain = np.array([number(chr(i).lower()) if i < 128 else 0 for i in range(256)], np.int32)
    accented = np.array([number(fold(chr(i + 64).lower())) if 128 <= i < 192 else 0 for i in range(256)], np.int32)
    return plain, accented


def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each run of four letters or word edges in this task's texts."""
    plain, accented = byte_letters()
    total = np.zeros(LETTERS**4, np.int64)
    for batch in batches:
        for _, data, _ in text_chunks(batch.column("text")):
            letters = plain[data]
            after = np.flatnonzero(data[:-1] == 0xC3) + 1
            letters[after] = accented[data[after]]
            letters = letters[data != 0xC3]
            letters = letters[np.r_[True, (letters[1:] > 0) | (letters[:-1] > 0)]] if len(letters) else letters
            if len(letters) > 3:
                code = ((letters[:-3] * LETTERS + letters[1:-2]) * LETTERS + letters[2:-1]) * LETTERS + letters[3:]
                total += np.bincount(code, minlength=LETTERS**4)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])


def language_model(texts: DataFrame) -> np.ndarray:
    """Log probability of a letter after three others, from all texts; 27**4 numbers."""
    rows = texts.select("text").mapInArrow(letter_counts, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(LETTERS**4, 0.01)
    counts[rows["code"].to_numpy(int)] += rows["n"].to_numpy(float)
    counts = counts.reshape(-1, LETTERS)
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32).ravel()


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised word or spaced-out run of words.

    Viterbi over the last three letters. A letter stands for itself; signs and digits stand
    for letters or for nothing; separators vanish or end a word; of equal letters in a row
    one or two are kept.
    """
    # Between single letters about one gap in five ends a word.
    vanishes, ends = (-0.2, -1.6) if SPACED.fullmatch(written) else (-1.0, -1.0)
    paths = {0: (0.0, "")}
    runs = re.findall(r"((.)\2*)", fold(written.lower()))
    for run, char in [*runs, (" ", " ")]:
        letters = DISGUISES.get(char, char if "a" <= char <= "z" else "")
        choices = [(x * k, -0.5 * (k != min(len(run), 2))) for x in letters for k in range(1, min(len(run), 2) + 1)]
        if char in SEPARATORS or not letters:
            choices += [("", vanishes), (" ", ends)]
        elif char in DISGUISES:
            choices.append(("", -4.0))
        step: dict = {}
        for state, (score, text) in paths.items():
            for added, cost in choices:
                after, total = state, score + cost
                for letter in added:
                    code = after * LETTERS + (0 if letter == " " else ord(letter) - 96)
                    total += model[code]
                    after = code % LETTERS**3
                if after not in step or step[after][0] < total:
                    step[after] = (total, text + added)
        paths = step if step else paths
    return max(paths.values())[1].strip()


def pieces(written: str) -> list[str]:
    return [written[at : at + PIECE].strip(SEPARATORS) for at in range(0, max(1, len(written) - PIECE // 2), PIECE // 2)]


class Reader:
    """Turns texts into features, remembering what it has worked out for each word."""

    def __init__(self, model: np.ndarray, most_words: int = 50_000):
        # A plain list answers single lookups fastest.
        self.model, self.most, self.words = model.tolist(), most_words, {}

    def features(self, word: str) -> tuple[str, ...]:
        """`work_out`, remembered."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= self.most:
                self.words.clear()
            self.words[word] = found = self.work_out(word)
        return found

    def work_out(self, word: str) -> tuple[str, ...]:
        """Beginnings of four to seven letters and the whole of each restored word.

        Signs at the end may be letters or stand for themselves, so both readings count."""
        plain = word.strip("\"'#%&()[]{}<>,.;:?/\\=`^")
        bare = plain.rstrip("!$*+|@-_~")
        readings = {restore(p, self.model) if ODD.search(p) else fold(p) for w in {plain, bare} for p in pieces(w)}
        return tuple({f for r in readings for w in r.split() if len(w) > 2 for f in (w + "$", w[:4], w[:5], w[:6], w[:7])})

    def tokens(self, text: str) -> set[str]:
        text = text.lower()
        return {*text.split(), *(m.group() for m in SPACED.finditer(text))}


COUNTS = [f"{label}{group}" for group in range(GROUPS) for label in ("clean", "toxic")]


def labelled_features(frames: Iterator[pd.DataFrame], model: np.ndarray) -> Iterator[pd.DataFrame]:
    """Number of clean and toxic documents of each group that hold each feature."""
    reader = Reader(model)
    for frame in frames:
        counts: dict = {}
        for text, toxic, group in zip(frame["text"], frame["toxic"], frame["grp"]):
            for f in {f for w in reader.tokens(text) for f in reader.features(w)}:
                counts.setdefault(f, [0] * 2 * GROUPS)[2 * group + toxic] += 1
        yield pd.DataFrame([(f, *n) for f, n in counts.items()], columns=["feature", *COUNTS])


def lexicon(counts: DataFrame, sizes: dict[tuple[int, int], int], groups: tuple[int, ...]) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log likelihood ratio.

    Learned from the documents of the given groups; `sizes` has the number of documents of each
    (group, label). A feature counts only if its number of toxic documents is beyond chance
    even for the luckiest of all features, at the lowest of the ratios tried, and in two groups
    at least: copies of one toxic text do not make its words toxic.
    """
    clean, toxic = (sum(sizes.get((g, y), 0) for g in groups) for y in (0, 1))
    t, c = (sum(F.col(f"{name}{g}") for g in groups) for name in ("toxic", "clean"))
    spread = sum((F.col(f"toxic{g}") * (clean + 1) > toxic * (F.col(f"clean{g}") + 0.5)).cast("int") for g in groups)
    by_chance = toxic * (c + 0.5) / (clean + 1)
    surprise = t * F.log(t / by_chance) - t + by_chance
    ratio = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    luck = math.log(counts.count() + 1) + 2
    found = counts.filter((spread > 1) & (t > by_chance) & (surprise > luck) & (ratio >= math.log(CHOICES[0][0]))).select("feature", ratio.alias("ratio"))
    # Features of a bounded number of documents.
    return {r.feature: r.ratio for r in found.collect()}


def judged(frames: Iterator[pd.DataFrame], model: np.ndarray, lexicons: list[dict[str, float]], least: float) -> Iterator[pd.DataFrame]:
    """For each choice, how many documents of each label the lexicon of the other half marks."""
    reader = Reader(model)
    for frame in frames:
        marked = np.zeros((2, len(CHOICES)), int)
        for text, toxic, group in zip(frame["text"], frame["toxic"], frame["grp"]):
            weights = lexicons[1 - 2 * group // GROUPS]
            found = np.array([max((weights.get(f, 0.0) for f in reader.features(w)), default=0.0) for w in reader.tokens(text)] or [0.0])
            marked[toxic] += [found[found >= math.log(ratio)].sum() >= least + doubt for ratio, doubt in CHOICES]
        yield pd.DataFrame([(y, i, marked[y, i]) for y in (0, 1) for i in range(len(CHOICES))], columns=["toxic", "choice", "marked"])


def toxic_weights(labelled: DataFrame, model: np.ndarray, least: float) -> tuple[dict[str, float], float]:
    """Weights of the features that mark a text once they add up to `least` and a doubt, and
    that doubt.

    `labelled` has text, toxic (0 or 1) and grp. Each half of the groups is judged by what the
    other teaches; the choice with the fewest mistakes then applies to the lexicon of all.
    """
    sizes = {(r.grp, r.toxic): r.n for r in labelled.groupBy("grp", "toxic").agg(F.count("*").alias("n")).collect()}
    counts = store(
        labelled.mapInPandas(lambda it: labelled_features(it, model), ", ".join(["feature string", *(f"{c} long" for c in COUNTS)]))
        .groupBy("feature")
        .agg(*[F.sum(c).alias(c) for c in COUNTS]),
        "toxic-features",
    )
    every = tuple(range(GROUPS))
    halves = [lexicon(counts, sizes, every[: GROUPS // 2]), lexicon(counts, sizes, every[GROUPS // 2 :])]
    marked = labelled.mapInPandas(lambda it: judged(it, model, halves, least), "toxic int, choice int, marked long")
    mistakes = [0.0] * len(CHOICES)
    for r in marked.groupBy("toxic", "choice").agg(F.sum("marked").alias("n")).collect():
        share = r.n / max(1, sum(sizes.get((g, r.toxic), 0) for g in every))
        mistakes[r.choice] += 1 - share if r.toxic else CLEAN_COUNTS * share
    # Of equally good choices the strictest.
    ratio, doubt = max(zip(CHOICES, mistakes), key=lambda c: (-c[1], c[0]))[0]
    weights = lexicon(counts, sizes, every)
    discard(counts)
    return {f: w for f, w in weights.items() if w >= math.log(ratio)}, doubt


def scores(batches: Iterator[pa.RecordBatch], model: np.ndarray, weights: dict[str, float], prior: float) -> Iterator[pa.RecordBatch]:
    reader, word_weight = Reader(model), {}
    for batch in batches:
        out = []
        for text in batch.column("text"):
            total = 0.0
            for word in reader.tokens(text.as_py()):
                weight = word_weight.get(word)
                if weight is None:
                    weight = max((weights.get(f, 0.0) for f in reader.work_out(word)), default=0.0)
                    if len(word_weight) >= 3 * reader.most:
                        word_weight.clear()
                    word_weight[word] = weight
                total += weight
            out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, prior + total)))))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.float64())], ["id", "score"])


def toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", most_labelled: int = 12_000, threshold: float = 0.7
) -> DataFrame:
    """Score every text between 0 and 1; `predicted` is 1 from `threshold` on.

    `labels` has the id and toxic (0 or 1; other values are ignored). The lexicon is fitted
    on up to `most_labelled` documents of each label, chosen by a hash of their id; the
    language model on all texts. Returns one row per document with its id. NULL counts as
    empty, which scores below the share of toxic labels. Without toxic labels nothing is
    predicted toxic. Repeated rows are scored each time they occur. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    model = language_model(texts)
    known = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = (sizes.get(1, 0) + 0.1) / (sum(sizes.values()) + 1)
    chosen = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(most_labelled) for y in (0, 1)]
    # At most 2 * most_labelled rows of two numbers are sent to the executors.
    # Near copies mostly have the same lowest hash of a word.
    lowest = F.array_min(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)))
    group = F.pmod(F.coalesce(lowest, F.lit(0)), F.lit(GROUPS)).cast("int").alias("grp")
    labelled = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "toxic", group)
    prior = math.log(share / (1 - share))
    weights, doubt = toxic_weights(labelled, model, math.log(threshold / (1 - threshold)) - prior)
    prior -= doubt
    scored = texts.mapInArrow(lambda it: scores(it, model, weights, prior), f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the documents of
    the other third are marked as held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3) == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    scored = toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
