"""Language-model scores of documents from a hidden Markov model trained on the corpus itself.

Words are ``[^\\x20\\x09-\\x0D]+`` after lower-casing A-Z, and every text closes with an end
token. Frequent words are observation classes of their own; every other word belongs to
one of a fixed number of classes by its last two bytes and is drawn from that class by
its smoothed count. A text's probability is thus the hidden Markov likelihood of its
classes times the probabilities of its words within them.

Word counts, Baum-Welch counts and scores cover every text whole. Only the most frequent
words (``DICTIONARY`` at most) are sent to the executors; the counts of all others reach
the texts by a join. A NULL text counts as empty, repeated rows count and score one by
one, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hidden_markov import HiddenMarkov, expected_counts, log_likelihoods
from starloom.llm.text import byte_texts, fold_of, read_table, stored, word_blocks

DICTIONARY = 200_000
OWN_CLASSES = 4_000
ENDINGS = 1_024
LONGEST = 64
ADDED = 0.1
END = b""


class Lookup(dict):
    """Positions of words; -1 for any other."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class Vocabulary:
    """Word counts of the training texts, with what every task needs of them."""

    counts: DataFrame
    total: int
    distinct: int
    words: list[bytes]
    word_counts: np.ndarray
    own: int
    ending_total: np.ndarray
    ending_distinct: np.ndarray

    @property
    def classes(self) -> int:
        return self.own + ENDINGS

    def class_share(self) -> np.ndarray:
        counts = np.concatenate([self.word_counts[: self.own], self.ending_total]) + ADDED
        return counts / counts.sum()

    def base_floor(self) -> float:
        return self.total + ADDED * (self.distinct + 1)


def count_words(texts: DataFrame, most: int = 400_000) -> DataFrame:
    """(word, n) of the single text column; each task sums up to ``most`` words before it passes them on."""

    def partial(batches):
        counts = Counter()
        for batch in batches:
            for _, _, words, _ in word_blocks(byte_texts(batch.column(0)), END):
                counts.update(words)
                if len(counts) > most:
                    yield pa.record_batch([list(counts), list(counts.values())], names=["word", "n"])
                    counts.clear()
        if counts:
            yield pa.record_batch([list(counts), list(counts.values())], names=["word", "n"])

    return texts.mapInArrow(partial, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending_class(word: Column) -> Column:
    return (F.crc32(F.substring(word, -2, 2)) % ENDINGS).cast("int")


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach, from the number of words of each count."""
    words, least = 0, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).limit(most).collect():
        words += row["count"]
        if words > most:
            break
        least = row["n"]
    return least if least is not None else 2**62


def build_vocabulary(texts: DataFrame, dictionary: int = DICTIONARY, own_classes: int = OWN_CLASSES) -> Vocabulary:
    counts = stored(count_words(texts), "lm-words")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    short = counts.where(F.length("word") <= LONGEST)
    frequent = short.where(F.col("n") >= least_count(short, dictionary)).toArrow()
    ranked = sorted(zip(frequent["n"].to_pylist(), frequent["word"].to_pylist()), key=lambda x: (-x[0], x[1]))
    ranked = [(0, END)] * (not ranked) + ranked
    own = min(own_classes, len(ranked))
    own_words = {word for _, word in ranked[:own]}
    endings = counts.groupBy(ending_class(F.col("word")).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    total, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in endings.collect():
        total[row["ending"]], distinct[row["ending"]] = row["n"], row["words"]
    for n, word in ranked[:own]:
        total[crc32(word[-2:]) % ENDINGS] -= n
        distinct[crc32(word[-2:]) % ENDINGS] -= word in own_words and n > 0
    return Vocabulary(counts, sums["total"], sums["distinct"], [w for _, w in ranked], np.array([n for n, _ in ranked], float), own, total, distinct)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row's classes, the logarithms of its frequent words, and its other words for the join."""
    own, floor = vocabulary.own, vocabulary.base_floor()
    endings = np.array([crc32(w[-2:]) % ENDINGS for w in vocabulary.words])
    within = np.log10((vocabulary.word_counts + ADDED) / (vocabulary.ending_total + ADDED * (vocabulary.ending_distinct + 1))[endings])
    within[:own] = 0
    classes = own + endings
    classes[:own] = np.arange(own)
    tables = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.words, classes.astype(np.uint16), np.log10((vocabulary.word_counts + ADDED) / floor), within, vocabulary.word_counts > 0)
    )

    def run(batches):
        words_of, classes_of, base_of, within_of, seen = tables.value
        position = Lookup(zip(words_of, range(len(words_of))))
        for batch in batches:
            for first, last, words, lengths in word_blocks(byte_texts(batch.column("text")), END):
                at = np.fromiter(map(position.__getitem__, words), np.int64, len(words))
                missing = np.flatnonzero(at < 0)
                codes, base, inner, known = classes_of[at], base_of[at], within_of[at], seen[at].astype(np.int64)
                others = [words[i] for i in missing.tolist()]
                codes[missing] = [own + crc32(w[-2:]) % ENDINGS for w in others]
                base[missing] = inner[missing] = known[missing] = 0
                starts = np.cumsum(lengths) - lengths
                cuts = [*np.searchsorted(missing, starts), len(missing)]
                data, offsets = codes.tobytes(), [*(2 * starts).tolist(), 2 * len(words)]
                yield pa.record_batch(
                    [
                        batch.column("row_id")[first:last],
                        batch.column("doc_id")[first:last],
                        pa.array(lengths, pa.int64()),
                        pa.array([data[a:b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                        pa.array(np.add.reduceat(base, starts)),
                        pa.array(np.add.reduceat(inner, starts)),
                        pa.array(np.add.reduceat(known, starts)),
                        pa.array([others[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.binary())),
                    ],
                    names=["row_id", "doc_id", "n_tokens", "codes", "base", "inner", "known", "others"],
                )

    return docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "row_id long, doc_id long, n_tokens long, codes binary, base double, inner double, known long, others array<binary>"
    )


def sequences_of(column: pa.Array, size: int = 500_000):
    """The stored class sequences, about ``size`` classes at a time."""
    held, n = [], 0
    for data in column.to_pylist():
        held.append(np.frombuffer(data, np.uint16))
        n += len(held[-1])
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def baum_welch_step(encoded: DataFrame, model: HiddenMarkov, class_share: np.ndarray) -> HiddenMarkov:
    """One round of training: tasks count, Spark sums, and the driver gets one row for each class."""
    states, filler = len(model.start), len(class_share)

    def count(batches):
        start, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((states, filler))
        for batch in batches:
            for sequences in sequences_of(batch.column(0)):
                for total, own in zip((start, moves, emits), expected_counts(model, sequences)):
                    total += own
        rows = np.vstack([emits.T, moves, start])
        used = np.flatnonzero(rows.sum(1))
        yield pa.record_batch([pa.array(used), *(pa.array(rows[used, k]) for k in range(states))], names=["at", *(f"s{k}" for k in range(states))])

    columns = [f"s{k}" for k in range(states)]
    summed = encoded.select("codes").mapInArrow(count, "at long, " + ", ".join(f"{c} double" for c in columns)).groupBy("at").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    rows = np.zeros((filler + states + 1, states))
    rows[summed["at"].to_numpy()] = np.stack([summed[c].to_numpy() for c in columns], 1)
    return HiddenMarkov.from_counts(rows[-1], rows[filler:-1], rows[:filler].T, class_share)


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = 6, rounds: int = 10) -> HiddenMarkov:
    """Baum-Welch: every round counts all of ``encoded``."""
    share = vocabulary.class_share()
    model = HiddenMarkov.initial(states, share)
    for _ in range(rounds):
        model = baum_welch_step(encoded, model, share)
    return model


def score(encoded: DataFrame, model: HiddenMarkov, vocabulary: Vocabulary) -> DataFrame:
    """The encoded rows with n_known, base_score and score, both as log10 probabilities."""

    def forward(batches):
        for batch in batches:
            done = 0
            for sequences in sequences_of(batch.column("codes")):
                n = len(sequences)
                logs = log_likelihoods(model, sequences) / np.log(10)
                yield pa.record_batch([batch.column("row_id")[done : done + n], pa.array(logs)], names=["row_id", "forward"])
                done += n

    spread = F.array(*(F.lit(float(x)) for x in vocabulary.ending_total + ADDED * (vocabulary.ending_distinct + 1)))
    others = encoded.select("row_id", F.explode("others").alias("word")).join(vocabulary.counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    added = others.groupBy("row_id").agg(
        F.sum(F.log10((n + ADDED) / vocabulary.base_floor())).alias("more_base"),
        F.sum(F.log10((n + ADDED) / F.get(spread, ending_class(F.col("word"))))).alias("more_inner"),
        F.sum((n > 0).cast("long")).alias("more_known"),
    )
    more = lambda column: F.coalesce(column, F.lit(0))
    return (
        encoded.select("row_id", "doc_id", "n_tokens", "base", "inner", "known")
        .join(encoded.select("row_id", "codes").mapInArrow(forward, "row_id long, forward double"), "row_id")
        .join(added, "row_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known") + more("more_known")).alias("n_known"),
            (F.col("base") + more("more_base")).alias("base_score"),
            (F.col("forward") + F.col("inner") + more("more_inner")).alias("score"),
        )
    )


def score_documents(docs: DataFrame, held_out: Column, states: int = 6, rounds: int = 10) -> DataFrame:
    """Scores of all rows of ``docs`` (doc_id, text) by a model of the rows that aren't ``held_out``.

    ``held_out`` may use doc_id alone. Returns doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (smoothed word counts alone) and score (the model).
    """
    docs = docs.select("doc_id", "text")
    vocabulary = build_vocabulary(docs.where(~held_out).select("text"))
    encoded = stored(encode(docs, vocabulary), "lm-classes")
    model = train(encoded.where(~held_out), vocabulary, states, rounds)
    return score(encoded, model, vocabulary).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them, chosen by id."""
    return score_documents(read_table(spark, source_dir, "documents"), fold_of("doc_id", 10) == 0)
