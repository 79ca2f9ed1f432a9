"""Text probability under a unigram model of subwords.

A word can be cut into pieces of a fixed vocabulary in many ways. The model
gives each piece a probability, and a word the sum over all its cuts, found
by a forward recursion in log space. No piece reaches over the end of a word,
so a text's probability is the product over its words and an end mark.

Piece probabilities come from the words of the training texts. Each distinct
word is scored once, however often it occurs.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaosledger.llm.bpe import default_tokenizer, load_encoding, read_definition
from chaosledger.llm.learning import fold
from chaosledger.llm.tables import per_text, read, saved
from chaosledger.llm.words import words

# Words with at least this share of all words go to every task: there are at
# most 1 / FREQUENT of them. All others are joined by a shuffle.
FREQUENT = 2e-6
# Distinct words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 300_000
# Where a node of the prefix tree keeps its piece's score; no byte is below 0.
SCORE = -1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, trained, seen): how often each word stands in the texts with
    `training` true, and in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, training in zip(batch.column("text"), batch.column("training").to_pylist(), strict=True):
                counts[training].update(words(text.as_py()))
                if len(counts[training]) > COUNTED_AT_ONCE:
                    yield table(training, counts[training])
                    counts[training].clear()
        for training, counted in counts.items():
            yield table(training, counted)

    def table(training: bool, counted: Counter) -> pa.RecordBatch:
        seen = pa.array(counted.values(), pa.int64())
        trained = seen if training else pa.array(np.zeros(len(seen), np.int64))
        return pa.RecordBatch.from_arrays([pa.array(counted.keys(), pa.string()), trained, seen],
                                          ["word", "trained", "seen"])

    return (docs.select("text", "training").mapInArrow(run, "word string, trained bigint, seen bigint")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))


def piece_scores(counted: DataFrame, definition: str, ends: int) -> tuple[dict[bytes, float], float]:
    """Each vocabulary piece's log probability, and the end mark's.

    A piece counts as often as the tokenizer cuts it from training words, and
    once more. The driver receives one number for each piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, totals = load_encoding(definition), Counter()
        for batch in batches:
            texts, times = batch.column("word").to_pylist(), batch.column("trained").to_pylist()
            for word, n in zip(texts, times, strict=True):
                for piece in encoding.encode_ordinary(" " + word):
                    totals[piece] += n
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(totals.values(), pa.int64())],
                                         ["piece", "n"])

    found = (counted.filter("trained > 0").select("word", "trained").mapInArrow(run, "piece bigint, n bigint")
             .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    counts = {r["piece"]: r["n"] for r in found}
    encoding = load_encoding(definition)
    pieces = {encoding.decode_single_token_bytes(i): counts.get(i, 0) + 1
              for i in range(encoding.n_vocab) if i not in encoding._special_tokens.values()}
    total = sum(pieces.values()) + ends + 1
    return {p: math.log(n / total) for p, n in pieces.items()}, math.log((ends + 1) / total)


def prefix_tree(pieces: dict[bytes, float]) -> dict:
    """The pieces byte by byte; a piece's score stands under SCORE where it ends."""
    root: dict = {}
    for piece, score in pieces.items():
        node = root
        for byte in piece:
            node = node.setdefault(byte, {})
        node[SCORE] = score
    return root


def log_sum(ways: list[float]) -> float:
    """The logarithm of a sum of numbers given as logarithms."""
    top = max(ways)
    return top + math.log(sum([math.exp(w - top) for w in ways])) if len(ways) > 1 else top


def log_marginal(word: bytes, tree: dict) -> float:
    """Log of the summed probability of all ways to cut word into pieces.

    From each place the tree leads to the ends of all pieces that begin there.
    Only ends ahead are kept, so long words need little memory. Every single
    byte must be a piece.
    """
    ahead = {0: [0.0]}
    for start in range(len(word)):
        here, node = log_sum(ahead.pop(start)), tree
        for end in range(start, len(word)):
            node = node.get(word[end])
            if node is None:
                break
            if SCORE in node:
                ahead.setdefault(end + 1, []).append(here + node[SCORE])
    return log_sum(ahead[len(word)])


def score(docs: DataFrame, training: Column, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row.

    Learns from the rows for which `training` is true. Null texts are empty.
    base_score is the log10 probability under word counts plus one; score is
    that of the subword model. Every byte is a piece, so no text is impossible.
    """
    definition = read_definition(tokenizer)
    docs = docs.select("doc_id", "text", training.alias("training"))
    counted = saved(count_words(docs), "word-counts")
    ends = docs.filter("training").count()
    n_words, n_distinct, seen = counted.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count(F.when(F.col("trained") > 0, 1)),
        F.coalesce(F.sum("seen"), F.lit(0))).first()
    n_all, n_distinct = n_words + ends, n_distinct + (ends > 0)
    below = n_all + n_distinct + 1
    pieces, end_score = piece_scores(counted, definition, ends)

    def marginal() -> Callable:
        tree = prefix_tree(pieces)
        return lambda word: (log_marginal(b" " + word.encode(), tree) / math.log(10),)

    scored = saved(per_text(counted, "word", "score double", marginal).select(
        "word", "seen", (F.col("trained") > 0).cast("int").alias("known"),
        F.log10((F.col("trained") + 1) / F.lit(float(below))).alias("base"), "score"), "word-scores")
    often = F.col("seen") >= max(2.0, FREQUENT * seen)
    table = scored.filter(often).toArrow()
    frequent = dict(zip(table.column("word").to_pylist(), zip(
        *(table.column(c).to_pylist() for c in ("known", "base", "score"))), strict=True))
    end = (int(ends > 0), math.log10((ends + 1) / below), end_score / math.log(10))

    def first_sum() -> Callable:
        def add(text: str | None) -> tuple:
            found = words(text)
            (known, base, own), rest = end, []
            for word, n in Counter(found).items():
                if values := frequent.get(word):
                    known, base, own = known + n * values[0], base + n * values[1], own + n * values[2]
                else:
                    rest.append({"word": word, "n": n})
            return len(found) + 1, known, base, own, rest

        return add

    sums = saved(per_text(docs.select("doc_id", "text"), "text",
                          "n_tokens bigint, known bigint, base double, own double, rest array<struct<word:string,n:bigint>>",
                          first_sum).drop("text").withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rare = (sums.select("row", F.explode("rest").alias("r")).select("row", "r.*")
            .join(scored.filter(~often), "word").groupBy("row")
            .agg(*[F.sum(F.col("n") * F.col(c)).alias(f"more_{c}") for c in ("known", "base", "score")]))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return sums.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", plus("known", "more_known").alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("own", "more_score").alias("score"))


def score_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's log10 probability; fold 2 of 7 is held out from learning."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    scored = score(read(spark, folder, "documents"), ~held_out, tokenizer or default_tokenizer())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
