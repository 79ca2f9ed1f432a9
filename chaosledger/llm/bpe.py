"""Byte-pair encoding and decoding of whole texts, long ones in parallel.

A long text is halved until its pieces are short. The pieces are encoded as
rows of their own and then joined as a tree: around each join a growing
window of tokens is encoded again until it begins and ends with the tokens
that both sides already have. Each token pair of the result then stands next
to each other in an encoding of its own, which makes the whole the encoding
of the undivided text.
"""

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chaosledger.llm.tables import partitions, per_text, read

# Texts with more characters are encoded in pieces of at most this length.
PIECE_CHARS = 32_768
# Tokens of each side in the first window around a join. They must cover more
# characters than the longest special token has.
FIRST_WINDOW = 32
# How a byte-level vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def check_supported(parts: dict) -> None:
    """Raise ValueError unless a tokenizer's definition splits text by SPLIT,
    changes nothing else in it, and numbers tokens in the order of merges."""
    split, model = parts["pre_tokenizer"] or {}, parts["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
    faults = {
        "its model isn't BPE": model["type"] != "BPE",
        "it changes text before splitting it": parts["normalizer"],
        "it splits text in another way": split.get("type") != "ByteLevel" or not split.get("use_regex", True),
        "it adds a space": split.get("add_prefix_space"),
        "it marks parts of words, or merges at random": any(
            model.get(c) for c in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")),
        "special tokens take in what is around them": any(
            t.get(c) for t in parts["added_tokens"] for c in ("single_word", "lstrip", "rstrip")),
        "its ids don't follow the order of merges": merged != sorted(merged),
    }
    if found := [fault for fault, there in faults.items() if there]:
        raise ValueError(f"this tokenizer isn't supported: {', '.join(found)}")


@cache
def load_encoding(definition: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE tokenizer's JSON text defines."""
    parts = json.loads(definition)
    check_supported(parts)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    letters = _byte_alphabet()
    ranks = {bytes(letters[c] for c in token): i
             for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of text; a special token's string gives its id. None for null."""
    return encoding.encode(text, allowed_special="all") if text else []


def join_encoded(encoding: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    """The encoding of two texts' concatenation, from their own encodings."""
    size = FIRST_WINDOW
    while left and right:
        a, b = left[-size:], right[:size]
        try:
            window = encode_text(encoding, encoding.decode_bytes(a + b).decode("utf-8"))
        except UnicodeDecodeError:  # the window cuts a character
            window = []
        whole_left, whole_right = size >= len(left), size >= len(right)
        if window and (whole_left or window[0] == a[0]) and (whole_right or window[-1] == b[-1]):
            return left[:-size] + window + right[size:]
        if whole_left and whole_right:
            raise ValueError("the pieces aren't encodings of valid text")
        size = size + 1 if not window and size < 2 * FIRST_WINDOW else 2 * size
    return left or right


def join_tree(encoding: tiktoken.Encoding, pieces: list[list[int]]) -> list[int]:
    """The encoding of all pieces' concatenation, joined pair by pair."""
    while len(pieces) > 1:
        pairs = [join_encoded(encoding, a, b) for a, b in zip(pieces[::2], pieces[1::2])]
        pieces = pairs + pieces[2 * len(pairs):]
    return pieces[0] if pieces else []


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encoder(definition: str) -> Callable[[], Callable]:
    def start() -> Callable:
        encoding = load_encoding(definition)
        return lambda text: (encode_text(encoding, text),)

    return start


def encode(docs: DataFrame, tokenizer: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(doc_id, ids) for each row of docs, ids being its text's token ids.

    tokenizer is the path of a byte-level BPE tokenizer's JSON file, which
    only the driver reads. Null and empty texts have no ids. Rows may repeat.
    """
    definition = read_definition(tokenizer)
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    short = per_text(docs.filter(~is_long), "text", "ids array<int>", _encoder(definition)).drop("text")

    halvings = F.ceil(F.log2(F.length("text") / piece_chars))
    count = F.pow(F.lit(2), halvings).cast("int")
    size = F.ceil(F.length("text") / F.col("count")).cast("int")
    pieces = (docs.filter(is_long).withColumn("row", F.monotonically_increasing_id())
              .withColumn("count", count).withColumn("size", size)
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
              .select("row", "doc_id", "piece",
                      F.substring("text", F.col("piece") * F.col("size") + 1, F.col("size")).alias("text"))
              .repartition(partitions(docs.sparkSession)))
    encoded = per_text(pieces, "text", "ids array<int>", _encoder(definition)).drop("text")
    whole = (encoded.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
        .select("doc_id", F.col("pieces.ids").alias("pieces")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(definition)
        for batch in batches:
            ids = [join_tree(encoding, x.as_py()) for x in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return short.unionByName(whole.mapInArrow(join, T.StructType(
        [docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """encoded with `text`, the text that its column `ids` stands for."""
    definition = read_definition(tokenizer)

    def start() -> Callable:
        encoding = load_encoding(definition)
        return lambda ids: (encoding.decode(ids or []),)

    return per_text(encoded, "ids", "text string", start)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens and digests of its ids and of the
    text decoded from them."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = decode(encode(read(spark, folder, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
