"""BPE encoding and decoding through a table of distinct words.

White space never joins two words into one token, so a text's ids are those of its words in
order.  Words are split and counted in Spark; each word of the table is encoded once, and its
ids are joined back at every position where it stands.  The table is broadcast, so it is bounded: it
holds the most frequent words.  A word beyond it is encoded by the task that meets it, once
for all its positions there.  Decoding joins each id with its piece of the vocabulary.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm.staging import staged
from tessera.sources.tables import read_table

# Words in the broadcast table.
TABLE_WORDS = 200_000
# Words that a task keeps besides the table before it starts afresh.
TASK_WORDS = 100_000
# Texts that are encoded at a time; ids and decoded texts take several times their memory.
TEXTS = 100
ENCODED = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ]
)


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer from its JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a text; A-Z are lower-cased unless that could make a special token."""
    text = text or b""
    return (text if b"<|" in text else text.lower()).split()


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
            names=["word", "n"],
        )

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            for text in _texts(batch.column("text").slice(at, TEXTS)):
                counts.update(split_words(text))
            if len(counts) >= TASK_WORDS:
                yield rows()
                counts = Counter()
    yield rows()


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` (``n``) above the smallest count that leaves at most ``limit``."""
    least, total = 1, 0
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows"))
    for row in sizes.orderBy(F.desc("n")).toLocalIterator():
        total += row["rows"]
        if total > limit:
            least = row["n"] + 1
            break
    return counts.where(F.col("n") >= least)


def word_table(texts: DataFrame, definition: str, limit: int = TABLE_WORDS) -> DataFrame:
    """``word`` and ``ids`` of the most frequent words in ``texts`` (column ``text``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(definition)
        for batch in batches:
            words = [word.decode() for word in batch.column("word").to_pylist()]
            found = tokenizer.encode_batch(words, add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array([e.ids for e in found], pa.list_(pa.int32()))],
                names=["word", "ids"],
            )

    counts = staged(
        texts.select("text")
        .mapInArrow(_count_words, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        "bpe",
    )
    return most_frequent(counts, limit).mapInArrow(encode, "word binary, ids array<int>")


class Encoder(dict):
    """Words with their places in a flat array of ids; new words are encoded once a batch."""

    def __init__(self, tokenizer: Tokenizer, words: list[bytes], ids: pa.ListArray) -> None:
        super().__init__(zip(words, range(len(words)), strict=True))
        self.tokenizer = tokenizer
        self.new: list[bytes] = []
        self.ids = [ids.flatten().to_numpy()]
        self.sizes = [np.diff(ids.offsets.to_numpy())]

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place

    def encode(self, texts: list[bytes | None]) -> pa.ListArray:
        words = [split_words(text) for text in texts]
        places = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        if self.new:
            found = self.tokenizer.encode_batch(
                [word.decode() for word in self.new], add_special_tokens=False
            )
            self.ids.append(np.fromiter(chain.from_iterable(e.ids for e in found), np.int32))
            self.sizes.append(np.array([len(e.ids) for e in found], np.int64))
            self.new = []
        ids, sizes = np.concatenate(self.ids), np.concatenate(self.sizes).astype(np.int64)
        self.ids, self.sizes = [ids], [sizes]
        starts, own = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.concatenate([[0], np.cumsum(own)])
        flat = ids[np.repeat(starts - ends[:-1], own) + np.arange(ends[-1])]
        bounds = np.cumsum([0] + [len(w) for w in words])
        return pa.ListArray.from_arrays(ends[bounds].astype(np.int32), flat.astype(np.int32))


def _pieces(tokenizer: Tokenizer) -> np.ndarray:
    """The vocabulary's piece for each id."""
    if tokenizer.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values(), default=-1) + 1, "", object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    return pieces


def _join_pieces(ids: pa.ListArray, pieces: np.ndarray) -> list[str]:
    found = pieces[ids.flatten().to_numpy()]
    bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return [" ".join(found[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def encode(text: Column, table: DataFrame, definition: str) -> Column:
    """``ids`` and ``decoded`` of a text column, without added special tokens.

    ``decoded`` is what the ids stand for, special tokens included.  Null is an empty text.
    ``table`` comes from ``word_table``; it speeds up the encoding and never changes it.  Both
    directions share a task's worker, which keeps its memory small.
    """
    found = table.toArrow()
    words = table.sparkSession.sparkContext.broadcast(
        (found.column("word").to_pylist(), found.column("ids").combine_chunks(), definition)
    )

    @F.arrow_udf(ENCODED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, ids, source = words.value
        tokenizer = _load(source)
        pieces = _pieces(tokenizer)
        encoder = Encoder(tokenizer, known, ids)
        for texts in batches:
            # Passed on in small parts, as ids and decoded texts take several times a text's memory.
            for at in range(0, len(texts), TEXTS):
                if len(encoder) > len(known) + TASK_WORDS:
                    encoder = Encoder(tokenizer, known, ids)
                found = encoder.encode(_texts(texts.slice(at, TEXTS)))
                decoded = pa.array(_join_pieces(found, pieces), pa.string())
                yield pa.StructArray.from_arrays([found, decoded], names=["ids", "decoded"])

    return run(text)


def decode(ids: Column, definition: str) -> Column:
    """The text that a column of token ids stands for, special tokens included.

    Follows the tokenizer's own rule for a vocabulary without a decoder: its pieces joined by
    one space.
    """

    @F.arrow_udf(T.StringType())
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(_load(definition))
        for column in batches:
            yield pa.array(_join_pieces(column, pieces), pa.string())

    return run(ids)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``ids``, the token ids of ``text``, and ``decoded``, what they stand for.

    ``path`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.  Columns of these two names are replaced and all others kept.  An
    empty table gives an empty one.
    """
    definition = read_tokenizer(path or default_tokenizer())
    table = staged(word_table(documents, definition), "bpe")
    kept = documents.drop("ids", "decoded")
    found = kept.select(
        F.struct("*").alias("document"), encode(F.col("text"), table, definition).alias("encoded")
    )
    return found.select("document.*", "encoded.ids", "encoded.decoded")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its number of tokens and digests of its ids and decoded text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(documents).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
