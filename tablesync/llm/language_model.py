"""Log-likelihood of every document under a recurrent language model of the corpus.

1. Words are counted over all training documents.
2. The recurrent model knows the most frequent words; all others are one class, shared out
   by their counts, so that every text has a probability.
3. The model learns on all tasks at once: each goes through its part of the training
   documents, and the weights are averaged.  Every training document is a lesson.
4. Every whole document is scored.  Counts of frequent words go to every task; the rest of a
   document's words look theirs up in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from .recurrent_model import RecurrentModel

#: Words that the recurrent model tells apart, and words whose counts every task holds.
MODEL_WORDS, HELD_WORDS = 4096, 1 << 17
#: Texts cut into words at once, to find their places and to count them; words take far more memory than their places in the vocabulary.
SPLIT_TEXTS, COUNTED_TEXTS = 1000, 4000
#: Longer words are never held by every task.
HELD_LENGTH = 64
#: How often the weights of all tasks are averaged, and values sent in one row.
ROUNDS, PIECE = 4, 1 << 14
#: The word that ends every document.
END = ""


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts one after another, A-Z as a-z, and how many each text has; null is an empty text."""
    if texts.offset:
        # lower-casing reads the wrong bytes of an array that starts inside another one
        texts = texts.take(pa.array(np.arange(len(texts))))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    words, ends = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy())
    real = pc.not_equal(words, "")
    seen = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), np.diff(seen[np.concatenate([[0], ends])])


def _slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of ``size`` texts at most, one at least."""
    return (texts.slice(start, size) for start in range(0, max(1, len(texts)), size))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in _slices(batch.column(0), COUNTED_TEXTS):
            counted = split_words(texts)[0].value_counts()
            words, counts = counted.field(0).cast(pa.string()), counted.field(1)
            yield pa.RecordBatch.from_arrays([words, counts], ["word", "count"])
        yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([batch.num_rows], pa.int64())], ["word", "count"])


class Vocabulary:
    """Counts of the most frequent training words, and what all words together add up to."""

    def __init__(self, words: list[str], counts: list[int], tokens: int, distinct: int):
        self.words, self.counts = pa.array(words, pa.large_string()), np.array(counts, dtype=np.float64)
        self.tokens, self.distinct = tokens, distinct
        self.known = min(len(words), MODEL_WORDS - 1)
        # one is added to every count, and one stands for all words never seen
        self.other = max(1.0, tokens + distinct + 1 - (self.counts[: self.known] + 1).sum())

    def new_model(self) -> RecurrentModel:
        return RecurrentModel.from_counts(np.append(self.counts[: self.known], self.other))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Place of every word in the vocabulary (-1: not held), each text's length, and the words not held.

        The end of each text counts as a word.
        """
        places, lengths, rest = zip(*self.encode_parts(texts), strict=True)
        return np.concatenate(places), np.concatenate(lengths), pa.concat_arrays(rest)

    def encode_parts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """The same for ``SPLIT_TEXTS`` texts after another."""
        for part in _slices(texts, SPLIT_TEXTS):
            words, lengths = split_words(part)
            found = pc.index_in(words, value_set=self.words)
            places = np.insert(found.fill_null(-1).to_numpy(), np.cumsum(lengths), 0)
            yield places, lengths + 1, words.filter(pc.is_null(found))

    def model_words(self, places: np.ndarray) -> np.ndarray:
        return np.where((places < 0) | (places >= self.known), self.known, places).astype(np.int32)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # the end of a document comes first, whatever its count
    short = counts.where((F.length("word") <= HELD_LENGTH) & (F.col("word") != END))
    # counts within a few per cent of each other are one step; only whole steps are held
    step = F.floor(F.log("count") * 20)
    steps, held, least = short.groupBy(step.alias("step")).count().collect(), 0, float("inf")
    for number, size in sorted(steps, reverse=True):
        held += size
        if held > HELD_WORDS:
            break
        least = number
    found = sorted(short.where(step >= least).collect(), key=lambda r: (-r["count"], r["word"]))
    ends = counts.where(F.col("word") == END).collect()
    words = [(END, ends[0]["count"] if ends else 0)] + [(r["word"], r["count"]) for r in found]
    return Vocabulary([w for w, _ in words], [c for _, c in words], tokens, distinct)


def _learn(borders: np.ndarray, weights: np.ndarray) -> Callable:
    """One task's pass over its lessons: its weights in pieces, and how many words they rest on."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, read = RecurrentModel(borders, weights.copy()), 0
        for batch in batches:
            lessons = batch.column(0)
            words = lessons.flatten().to_numpy()
            model.learn(words, lessons.value_lengths().to_numpy().astype(np.int64))
            read += len(words)
        if read:
            pieces = [model.flat[k : k + PIECE].astype(np.float64) for k in range(0, len(model.flat), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([float(read)] * len(pieces)), pa.array(pieces)],
                ["piece", "words", "weights"],
            )

    return learn


def fit(spark: SparkSession, training: DataFrame, vocabulary: Vocabulary, folder: str) -> RecurrentModel:
    """A model that has learned from all texts of ``training`` (text, luck: a random number that picks the round)."""
    model = vocabulary.new_model()

    def encode(batches):
        for batch in batches:
            parts = [(vocabulary.model_words(places), lengths) for places, lengths, _ in vocabulary.encode_parts(batch.column(0))]
            words, lengths = map(np.concatenate, zip(*parts, strict=True))
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), words)
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["lesson", "round"])

    dealt = training.select("text", F.pmod(F.shiftright("luck", 40), F.lit(ROUNDS)).cast("int").alias("round"))
    dealt.mapInArrow(encode, "lesson array<int>, round int").write.partitionBy("round").parquet(f"{folder}/lessons")
    lessons = spark.read.schema("lesson array<int>, round int").parquet(f"{folder}/lessons")
    for turn in range(ROUNDS):
        learned = lessons.where(F.col("round") == turn).select("lesson").mapInArrow(
            _learn(model.borders, model.flat), "piece int, words double, weights array<double>"
        )
        mean = learned.groupBy("piece").agg(Summarizer.mean(array_to_vector("weights"), F.col("words")).alias("weights"))
        pieces = sorted(mean.collect())
        if pieces:
            model = RecurrentModel(model.borders, np.concatenate([p["weights"].toArray() for p in pieces]).astype(np.float32))
    return model


def score_documents(
    spark: SparkSession, docs: DataFrame, held_out: Column, columns: list[str], key: Column, text: str = "text"
) -> DataFrame:
    """``columns`` of every row with its log10 likelihood, learned from the rows that are not ``held_out``.

    Adds n_tokens (words and one end), n_known (those met in training), train_tokens (all
    tokens of the training texts), base_score (log10 likelihood by word counts alone, one
    added to each) and score (by the recurrent model).  Null texts are empty.  With no
    training text every word is unknown.
    """
    folder = new_work_dir(spark, "language-model")
    training = docs.where(~held_out).select(F.col(text).alias("text"), F.xxhash64(key, F.lit("lesson")).alias("luck"))
    training.select("text").mapInArrow(_counts, "word string, count long").groupBy("word").agg(
        F.sum("count").alias("count")
    ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = _vocabulary(counts)
    model = fit(spark, training, vocabulary, folder)
    evidence = np.append(np.log10(vocabulary.counts + 1), 0.0)
    met = np.append(vocabulary.counts > 0, False).astype(np.int64)
    total, other = np.log10(vocabulary.tokens + vocabulary.distinct + 1), np.log10(vocabulary.other)

    def describe(places: np.ndarray, lengths: np.ndarray, rest: pa.Array) -> tuple:
        """Words for the model, and of each text its length, known words, evidence, evidence beyond the model, and words not held."""
        starts = np.cumsum(lengths) - lengths
        base = evidence[places]
        outside = (places < 0) | (places >= vocabulary.known)
        unheld = np.add.reduceat((places < 0).astype(np.int64), starts)
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(unheld)]), rest).cast(pa.list_(pa.string()))
        known, base_sums, beyond = (np.add.reduceat(v, starts) for v in (met[places], base, np.where(outside, base - other, 0.0)))
        return vocabulary.model_words(places), lengths, known, base_sums, beyond, lists

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            parts = [describe(*part) for part in vocabulary.encode_parts(batch.column("scored_text"))]
            words, lengths, known, base, outside, lists = zip(*parts, strict=True)
            lengths, known, base, outside = map(np.concatenate, (lengths, known, base, outside))
            found = model.score(np.concatenate(words), lengths) / np.log(10) + outside
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.arange(row, row + len(lengths))), pa.array(lengths), pa.array(known),
                 pa.array(base - lengths * total), pa.array(found), pa.concat_arrays(lists)],
                [*names, "scored_row", "n_tokens", "held_known", "held_base", "held_score", "rest"],
            )
            row += len(lengths)

    names = [f"kept_{k}" for k in range(len(columns))]
    rows = docs.select(*(F.col(c).alias(n) for c, n in zip(columns, names, strict=True)), F.col(text).alias("scored_text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    numbers = "scored_row long, n_tokens long, held_known long, held_base double, held_score double, rest array<string>"
    rows.mapInArrow(score, f"{kept}, {numbers}" if kept else numbers).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    rest = scored.select("scored_row", F.explode("rest").alias("word")).groupBy("scored_row", "word").agg(F.count("*").alias("n"))
    looked_up = rest.join(counts.withColumnRenamed("count", "seen"), "word").groupBy("scored_row").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.log10(F.col("seen") + 1)).alias("evidence")
    )
    extra = F.coalesce("evidence", F.lit(0.0))
    return scored.join(looked_up, "scored_row", "left").select(
        *(F.col(n).alias(c) for c, n in zip(columns, names, strict=True)),
        "n_tokens", (F.col("held_known") + F.coalesce("n", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("held_base") + extra).alias("base_score"), (F.col("held_score") + extra).alias("score"),
    )
