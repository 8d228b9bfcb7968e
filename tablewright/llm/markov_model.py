"""Hidden Markov language model: training on a whole corpus, exact scores of whole texts.

Latent states emit classes of words. Each of the most frequent words is a class of its own; all
others share classes by their ending, and within such a class a word has its smoothed relative
frequency. A text's probability is then that of its classes, by the scaled forward recursion over
the whole text, times that of each word within its class.

Word counts cover all training texts. Baum-Welch runs over all training texts in every round:
each task sums the expected counts of its texts, Spark adds these up, and only the sums, whose size
is fixed by the numbers of states and classes, return to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.staging import slices, staged
from tablewright.llm.words import byte_hashes, word_bounds
from tablewright.sources.tables import read_table

#: Latent states.
STATES = 8
#: Frequent words that are classes of their own, and classes for all other words.
SINGLES, ENDINGS = 16_384, 1_024
#: Frequent words whose counts every task holds; counts of rarer words are joined.
LOCAL_WORDS = 262_144
#: Rounds of Baum-Welch.
ROUNDS = 6
#: Tokens that are trained on as one sequence; longer texts are trained on in consecutive pieces.
PIECE = 128
END_CLASS = SINGLES + ENDINGS
CLASSES = END_CLASS + 1


def words_and_endings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as hashes, the class of each word's last two bytes, and each text's first word."""
    data, starts, ends, first = word_bounds(texts)
    last = data[ends - 1].astype(np.int64)
    previous = np.where(ends - starts > 1, data[ends - 2], 0)
    return byte_hashes(data, starts, ends).view(np.int64), (last * 257 + previous * 31) % ENDINGS, first


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over rows of (text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            words, endings, _ = words_and_endings(batch["text"])
            names, place, n = np.unique(words, return_index=True, return_counts=True)
            columns = [pa.array(names), pa.array(endings[place].astype(np.int32)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    found = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts that every task holds; their size is fixed by LOCAL_WORDS and the classes."""

    words: np.ndarray  # sorted hashes of the frequent words
    counts: np.ndarray
    classes: np.ndarray  # SINGLES and above: by ending
    within: np.ndarray  # log10 of the denominator of a word's probability within its class
    texts: int  # training texts, which is the count of the end token
    tokens: int
    distinct: int


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Pick the frequent words of (word, ending, n) and sum up the rest."""
    top = counts.orderBy(F.desc("n"), "word").limit(LOCAL_WORDS).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    classes = np.arange(len(words))
    classes[SINGLES:] = SINGLES + top["ending"].to_numpy()[SINGLES:]
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        total[SINGLES + row[0]], distinct[SINGLES + row[0]] = row[1], row[2]
    tokens, kinds = total.sum(), distinct.sum()
    single = SINGLES + top["ending"].to_numpy()[:SINGLES]
    np.subtract.at(total, single, n[:SINGLES])
    np.subtract.at(distinct, single, 1)
    within = np.log10(total + distinct + 1)
    within[:SINGLES] = within[END_CLASS] = 0
    order = np.argsort(words)
    return Vocabulary(
        words[order], n[order], classes[order], within, texts, int(tokens) + texts, int(kinds) + (texts > 0)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows of (doc_id, held_out, text) as class sequences, with sums over words of known count.

    Returns doc_id, held_out, n_tokens, n_known, base and inner (sums of log10(count + 1) over all
    and over words in shared classes), classes (unsigned 16-bit) and rare, the words still to join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            words, endings, first = words_and_endings(batch["text"])
            place = np.minimum(np.searchsorted(known.words, words), max(0, len(known.words) - 1))
            local = known.words[place] == words if len(known.words) else np.zeros(len(words), bool)
            classes = SINGLES + endings
            weight = np.zeros(len(words))
            classes[local] = known.classes[place[local]]
            weight[local] = np.log10(known.counts[place[local]] + 1)
            sums = lambda x: np.diff(np.r_[0, np.cumsum(x)][first])
            rows = [classes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~local)][first], pa.int32()), pa.array(words[~local]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["held_out"],
                    pa.array(np.diff(first) + 1),
                    pa.array(sums(local) + (known.texts > 0)),
                    pa.array(sums(weight) + np.log10(known.texts + 1)),
                    pa.array(sums(np.where(classes >= SINGLES, weight - known.within[classes], 0))),
                    pa.array([np.append(x, END_CLASS).astype(np.uint16).tobytes() for x in rows], pa.binary()),
                    rare,
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "inner", "classes", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "held_out boolean, n_tokens long, n_known long, base double, inner double, classes binary, rare array<long>"
    return docs.select("doc_id", "held_out", "text").mapInArrow(code, f"doc_id {kind}, {columns}")


@dataclass
class HiddenMarkov:
    """Parameters over STATES states and CLASSES classes."""

    start: np.ndarray
    step: np.ndarray  # from state, to state
    emit: np.ndarray  # class, state

    @classmethod
    def initial(cls, frequency: np.ndarray) -> HiddenMarkov:
        """States that last, each with its own random tilt of the class frequencies."""
        tilt = np.random.default_rng(11).gamma(2.0, 0.5, (CLASSES, STATES))
        emit = (frequency[:, None] + 1e-3) * (tilt + 0.05)
        step = np.full((STATES, STATES), 0.02 / (STATES - 1))
        np.fill_diagonal(step, 0.98)
        return cls(np.full(STATES, 1 / STATES), step, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> HiddenMarkov:
        """Maximum-likelihood parameters, smoothed so that nothing is impossible."""
        start, step, emit = start + 1e-2, step + 1e-2, emit + 1e-2
        return cls(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))

    def expected_counts(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts (start, step, emit) of sequences in rows, padded with CLASSES; ``first`` marks text starts."""
        emit = np.vstack([self.emit, np.ones(STATES)])
        count, length = classes.shape
        real = classes < CLASSES
        seen = emit[classes]
        alpha, scale = np.empty((length, count, STATES)), np.empty((length, count))
        state = np.where(first[:, None], self.start, np.full(STATES, 1 / STATES))
        for t in range(length):
            state = (state if t == 0 else state @ self.step) * seen[:, t]
            scale[t] = state.sum(1)
            alpha[t] = state = state / scale[t][:, None]
        beta, step = np.ones((count, STATES)), np.zeros((STATES, STATES))
        for t in range(length - 1, 0, -1):
            ahead = seen[:, t] * beta / scale[t][:, None]
            step += alpha[t - 1].T @ (ahead * real[:, t, None])
            alpha[t] *= beta
            beta = ahead @ self.step.T
        alpha[0] *= beta
        where = classes.T.ravel()
        emitted = [np.bincount(where, alpha[:, :, s].ravel(), CLASSES + 1)[:CLASSES] for s in range(STATES)]
        return alpha[0][first].sum(0), step * self.step, np.stack(emitted, 1)

    def log10_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each class sequence, by the scaled forward recursion over all of it."""
        order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        starts = np.cumsum(np.r_[0, lengths[:-1]])
        seen = np.concatenate([texts[i] for i in order])
        total = np.zeros(len(texts))
        state = np.tile(self.start, (len(texts), 1))
        for t in range(lengths[0] if len(texts) else 0):
            # Sequences are sorted by length, so those still running come first.
            running = int(np.searchsorted(-lengths, -t, "left"))
            state = (state[:running] if t == 0 else state[:running] @ self.step) * self.emit[seen[starts[:running] + t]]
            scale = state.sum(1)
            total[:running] += np.log10(scale)
            state /= scale[:, None]
        result = np.empty(len(texts))
        result[order] = total
        return result


def _pieces(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of PIECE classes, the last of each padded, and which rows start a text."""
    rows = [-(-len(x) // PIECE) for x in texts]
    padded = np.full((sum(rows), PIECE), CLASSES, np.int64)
    first = np.zeros(len(padded), bool)
    at = 0
    for text, count in zip(texts, rows, strict=True):
        padded[at : at + count].reshape(-1)[: len(text)] = text
        first[at] = True
        at += count
    return padded, first


def train(encoded: DataFrame, rounds: int = ROUNDS) -> HiddenMarkov:
    """Fit by Baum-Welch on the ``classes`` of all rows, in every round."""
    context = encoded.sparkSession.sparkContext

    def totals(work) -> np.ndarray:
        """Sum, over all tasks, of the CLASSES + STATES + 1 rows of counts that ``work`` gives."""

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES + 1, STATES))
            for batch in slices(batches, "classes", 1 << 19):
                work([np.frombuffer(x.as_buffer(), np.uint16) for x in batch["classes"]], total)
            used = np.flatnonzero(total.any(1))
            counts = pa.FixedSizeListArray.from_arrays(pa.array(total[used].ravel()), STATES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(used), counts], ["row", "counts"])

        sums = [F.sum(F.col("counts")[s]).alias(f"s{s}") for s in range(STATES)]
        rows = encoded.select("classes").mapInArrow(add, "row long, counts array<double>").groupBy("row").agg(*sums).toArrow()
        total = np.zeros((CLASSES + STATES + 1, STATES))
        total[rows["row"].to_numpy()] = np.stack([rows[f"s{s}"].to_numpy() for s in range(STATES)], 1)
        return total

    def frequencies(texts: list[np.ndarray], total: np.ndarray) -> None:
        total[:CLASSES, 0] += np.bincount(np.concatenate(texts), minlength=CLASSES)

    model = HiddenMarkov.initial(totals(frequencies)[:CLASSES, 0])
    for _ in range(rounds):
        shared = context.broadcast(model)

        def expect(texts: list[np.ndarray], total: np.ndarray, shared=shared) -> None:
            rows, first = _pieces(texts)
            for at in range(0, len(rows), 1024):
                start, step, emit = shared.value.expected_counts(rows[at : at + 1024], first[at : at + 1024])
                total += np.vstack([emit, step, start])

        total = totals(expect)
        model = HiddenMarkov.from_counts(total[-1], total[CLASSES:-1], total[:CLASSES])
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on rows of (doc_id, held_out, text) that are not held out, and score all rows.

    Returns doc_id, held_out, n_tokens and n_known (the text's words and its end; those that occur
    in training), train_tokens, base_score (log10 under smoothed word frequencies alone) and score
    (log10 under the model). A null or empty text has one token, its end. Without training rows all
    words are unknown.
    """
    docs = docs.select("doc_id", "held_out", "text")
    training = docs.filter(~F.col("held_out"))
    counts = staged(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts, training.count())
    encoded = staged(encode(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()), "classes")
    model = encoded.sparkSession.sparkContext.broadcast(train(encoded.filter(~F.col("held_out"))))

    def forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "classes"):
            texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch["classes"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(model.value.log10_probability(texts))], ["row", "forward"])

    # Frequent words are settled; the counts of all rarer ones come by a join.
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rare"), F.count("*").alias("rare_known"))
    )
    scored = encoded.drop("classes", "rare").join(encoded.select("row", "classes").mapInArrow(forward, "row long, forward double"), "row")
    rare_sum = F.coalesce("rare", F.lit(0.0))
    smoothing = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_sum - F.col("n_tokens") * smoothing).alias("base_score"),
        (F.col("forward") + F.col("inner") + rare_sum).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of those outside fold 2 of 7.

    The fold is the CRC-32 of the doc_id in decimal text, modulo 7; a null id is never held out.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"))
