"""Language identification by piece unigrams, summed over every way to cut a word into pieces.

The pieces are those of a fixed public vocabulary; each language has a probability for
each piece, learned by expectation maximisation. A word's probability in a language is the
sum over all its segmentations of the product of their pieces' probabilities, computed by
a forward recursion; a text's is the product over its words, so whole texts are scored, and
words of any length whole.

The model is fitted on a sample of whole labelled texts, about ``SAMPLE`` distinct ones for each
language. Every labelled language is learned; training and scoring take ``LANGUAGE_BLOCK``
languages at a time, which bounds the working memory and changes no result. Prediction sees nothing but the text. NULL texts and texts without a letter get the language ``und``
with score 0; with no labelled text at all, so does every row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.pieces import PieceTable, by_length, default_model_path, load_pieces, span_keys
from starloom.llm.text import fold_of, read_table

SAMPLE = 1_000
LANGUAGE_BLOCK = 50
LETTERS = 50_000
STEP = 16
FLOOR = 1e-9
UNDETERMINED = "und"
MARK = "▁"


@dataclass
class LanguageModel:
    """languages, pieces, their probabilities (piece, language; the last row is for an unknown letter) and log priors."""

    languages: list[str]
    pieces: list[str]
    share: np.ndarray
    prior: np.ndarray


def words_of(text: str) -> list[str]:
    return text.lower().split()


def marked_words(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, letters) of words of one length with their leading mark, about LETTERS letters at a time."""
    for own, letters in by_length([MARK + word for word in words]):
        many = max(1, LETTERS // letters.shape[1])
        for first in range(0, len(own), many):
            yield own[first : first + many], letters[first : first + many]


def lattice(table: PieceTable, letters: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(from, to, pieces) for each span in which some word has a piece, by its start; a single letter without one gets the unknown piece."""
    length, key, edges = letters.shape[1], None, []
    for many in range(1, min(length, table.longest) + 1):
        key = span_keys(letters[:, many - 1 :], None if key is None else key[:, :-1])
        found = table.find(key.ravel()).reshape(key.shape)
        begins = range(length) if many == 1 else np.flatnonzero(found.max(0) >= 0).tolist()
        edges += [(begin, begin + many, found[:, begin]) for begin in begins]
    return sorted(edges, key=lambda edge: edge[:2])


def forward(spans: np.ndarray, edges: list, n: int, length: int, step: int, keep: bool = False) -> tuple[np.ndarray, list, dict]:
    """Log-probability of each word and language, prefix probabilities by position, and what they were divided by.

    Every ``step`` letters the probabilities so far are divided by the prefix's own, so that a
    word of any length stays within the range of numbers. ``keep`` holds on to all positions, as training needs.
    """
    alpha, logs, scales = [None] * (length + 1), np.zeros((n, spans.shape[1])), {}
    alpha[0] = np.ones_like(logs)
    last = 0
    for begin, end, found in edges:
        if begin != last:
            if not keep:
                alpha[last] = None
            last = begin
            if begin % step == 0:
                scales[begin] = alpha[begin]
                logs += np.log(alpha[begin])
                for at in range(begin + 1, min(length, begin + step) + 1):
                    if alpha[at] is not None:
                        alpha[at] = alpha[at] / scales[begin]
                alpha[begin] = np.ones_like(logs)
        through = alpha[begin] * weights(spans, begin, end, found)
        alpha[end] = through if alpha[end] is None else alpha[end] + through
    return logs + np.log(alpha[length]), alpha, scales


def weights(spans: np.ndarray, begin: int, end: int, found: np.ndarray) -> np.ndarray:
    """Piece probabilities; ``spans`` ends with those of the unknown letter and of no piece."""
    return spans[found - (end == begin + 1) * (found < 0)]


def span_shares(share: np.ndarray) -> np.ndarray:
    return np.vstack([share, np.zeros(share.shape[1])])


def word_scores(table: PieceTable, share: np.ndarray, words: list[str]) -> np.ndarray:
    """Log-probability of each word in each language."""
    out, spans = np.zeros((len(words), share.shape[1])), span_shares(share)
    for own, letters in marked_words(words):
        out[own] = forward(spans, lattice(table, letters), *letters.shape, max(STEP, table.longest))[0]
    return out


def expected_pieces(table: PieceTable, share: np.ndarray, words: list[str], times: np.ndarray) -> np.ndarray:
    """Expected number of uses of each piece in each language, ``times`` (word, language) being the words' counts."""
    out, spans, step = np.zeros_like(share), span_shares(share), max(STEP, table.longest)
    for own, letters in marked_words(words):
        edges = lattice(table, letters)
        _, alpha, scales = forward(spans, edges, *letters.shape, step, keep=True)
        beta = [0.0] * len(alpha)
        beta[-1] = times[own] / alpha[-1]
        for begin, end, found in reversed(edges):
            divided = end // step * step  # the prefix, if any, between the two ends' scales
            through = weights(spans, begin, end, found) * beta[end] / (scales[divided] if divided > begin and divided in scales else 1)
            used, at = alpha[begin] * through, np.where(found < 0, len(out) - 1, found)
            for k in range(out.shape[1]):
                out[:, k] += np.bincount(at, used[:, k], len(out))
            beta[begin] = beta[begin] + through
    return out


def fit(labelled: DataFrame, vocabulary: list[str], sample: int = SAMPLE, rounds: int = 4) -> LanguageModel:
    """Learn from ``labelled`` (text, lang). Tasks count words and expected pieces; the driver gets sums for each piece."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counted = known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("texts")).collect()
    sizes, texts = {r["lang"]: r["n"] for r in counted}, {r["lang"]: r["texts"] for r in counted}
    languages, pieces = sorted(sizes), sorted(set(vocabulary))
    if not languages:
        return LanguageModel([], pieces, np.full((len(pieces) + 1, 1), 1 / (len(pieces) + 1)), np.zeros(1))
    spark = labelled.sparkSession
    rates = spark.createDataFrame([(x, i, min(1.0, sample / max(1, texts[x]))) for i, x in enumerate(languages)], "lang string, at int, rate double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("rate") * 1_000_000

    def count_words(batches):
        counts = Counter()
        for batch in batches:
            for at, text in zip(batch.column("at").to_pylist(), batch.column("text").to_pylist()):
                counts.update((at, word) for word in words_of(text))
        yield pa.record_batch([pa.array([k[0] for k in counts], pa.int32()), pa.array([k[1] for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], names=["at", "word", "n"])

    words = (
        known.join(F.broadcast(rates), "lang").where(drawn).select("at", "text").distinct()
        .mapInArrow(count_words, "at int, word string, n long").groupBy("at", "word").agg(F.sum("n").alias("n")).cache()
    )

    def learn(first: int, many: int) -> np.ndarray:
        """Piece probabilities of ``many`` languages from the ``first``; each language depends on its own words only."""
        own = words.where(F.col("at").between(first, first + many - 1)).withColumn("at", F.col("at") - first)
        share = np.full((len(pieces) + 1, many), 1 / (len(pieces) + 1))
        for _ in range(rounds):

            def count_pieces(batches, share=share):
                table, total = PieceTable(pieces), np.zeros_like(share)
                for batch in batches:
                    times = np.zeros((batch.num_rows, many))
                    times[np.arange(batch.num_rows), batch.column("at").to_numpy()] = batch.column("n").to_numpy()
                    total += expected_pieces(table, share, batch.column("word").to_pylist(), times)
                piece, at = np.nonzero(total)
                yield pa.record_batch([pa.array(piece), pa.array(at), pa.array(total[piece, at])], names=["piece", "at", "n"])

            summed = own.mapInArrow(count_pieces, "piece long, at long, n double").groupBy("piece", "at").agg(F.sum("n").alias("n")).toArrow()
            total = np.zeros_like(share)
            total[summed["piece"].to_numpy(), summed["at"].to_numpy()] = summed["n"].to_numpy()
            share = (total + 0.01) / (total + 0.01).sum(0)
        return share

    share = np.hstack([learn(at, min(LANGUAGE_BLOCK, len(languages) - at)) for at in range(0, len(languages), LANGUAGE_BLOCK)])
    words.unpersist()
    prior = np.log(np.array([sizes[x] for x in languages]) / sum(sizes.values()))
    return LanguageModel(languages, pieces, np.maximum(share, FLOOR), prior)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, place: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    ``keep`` names the input columns to return (default: all). An input column named
    lang_pred or score is replaced by the result. ``place`` is the path to the text, which
    may lie in a struct; a text that is kept goes to the tasks once.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    held = place[0] in keep
    apart = [] if held else [F.col(".".join(f"`{name}`" for name in place)).cast("string").alias("text")]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), *apart)
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.share, model.prior))

    def run(batches):
        languages, pieces, share, prior = sent.value
        table, many = PieceTable(pieces), len(languages)
        for batch in batches:
            column = reduce(lambda column, name: column.field(name), place, batch.column("row")) if held else batch.column("text")
            texts = column.cast("string").to_pylist()
            first, position, codes = 0, {}, []
            for i, text in enumerate(texts, 1):
                words = words_of(text) if many and text and any(map(str.isalpha, text)) else []
                codes.append(np.fromiter((position.setdefault(w, len(position)) for w in words), np.int64, len(words)))
                if len(position) < 100_000 and i < len(texts):
                    continue
                total = np.tile(prior, (len(codes), 1))
                for at in range(0, many if position else 0, LANGUAGE_BLOCK):
                    block = slice(at, at + LANGUAGE_BLOCK)
                    scores = word_scores(table, share[:, block], list(position))
                    total[:, block] += np.stack([scores[c].sum(0) for c in codes])
                best = total.argmax(1)
                sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                some = np.array([len(c) > 0 for c in codes])
                yield pa.record_batch(
                    [
                        batch.column("row")[first:i],
                        pa.array([languages[b] if s else UNDETERMINED for b, s in zip(best, some)]),
                        pa.array(np.where(some, sure, 0.0)),
                    ],
                    names=["row", "lang_pred", "score"],
                )
                first, position, codes = i, {}, []

    schema = T.StructType([packed.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return packed.mapInArrow(run, schema).select("row.*", "lang_pred", "score")


def identify_documents(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones, chosen by id."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    vocabulary = [piece for piece, _, _ in load_pieces(model_path or default_model_path())]
    model = fit(docs.where(~held_out), vocabulary)
    return identify(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
