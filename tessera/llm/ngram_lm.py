"""Language-model scores from an n-gram trie that grows with its texts.

Tokens are counted over all training texts, and so is every pair and triple of them: none is
left out for being rare.  The contexts of n-grams are split into ranges, about as many as the
texts need, and each range becomes a trie in a file of its own in the shared folder.  To score
texts, their positions are sent to the range of their context, looked up there, and the sums
are sent back to the texts.  No task and no machine holds more than the ranges it works on.

A frequent token would make its range too large, so its successors are counted in parts, told
apart by a hash of the token before it.  Each part is a context of its own with many
occurrences.  Where a whole range of positions is still far above the usual, as for a pair of
tokens that fills many texts, the positions to score are spread over several tasks.

A token that follows none of its contexts has the smoothed frequency of the token.  The most
frequent tokens have their own; all others share one, their mean.  ``base_score`` uses the
exact count of every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.bpe import most_frequent
from tessera.llm.ngram_trie import Trie, quantise
from tessera.llm.staging import staged
from tessera.llm.words import hashed_texts, mix, text_bytes
from tessera.session import work_dir
from tessera.sources.tables import read_table

# Tokens whose counts are at hand in every task; the counts of others are joined.
TABLE_TOKENS = 500_000
# Training tokens for each range of contexts, and occurrences of a context before it is split.
RANGE_TOKENS = 2_000_000
PART_TOKENS = 500_000
END = np.uint64(0x454E44)
BEGIN = np.uint64(0x424547)
_NO_TOKEN = np.uint32(2**32 - 1)
_HELD = 2_000_000
_CONTEXT_BITS = np.uint64(48)
_HALF = np.uint64(32)


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece of ``texts``, the tokens of each text and all tokens, each text's end included."""
    for counts, words in hashed_texts(text_bytes(texts)):
        yield counts + 1, np.insert(words, np.cumsum(counts), END)


@dataclass
class Model:
    """Token counts, and where the tries of all ranges of contexts are.

    ``spread`` names the ranges with far more positions than usual, and over how many tasks
    to spread those to score.
    """

    total: int
    distinct: int
    hashes: np.ndarray
    counts: np.ndarray
    folder: str = ""
    spread: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rest = self.distinct - len(self.hashes)
        left = self.total - int(self.counts.sum())
        # All tokens outside the table, one that was never seen among them, have the same share.
        mean = (left + 0.5 * rest + 0.5) / (rest + 1) - 0.5
        order = np.argsort(-self.counts, kind="stable")
        self.ranks = np.empty(len(order), np.uint32)
        self.ranks[order] = np.arange(len(order), dtype=np.uint32)
        codes, book = quantise(self.frequency(np.append(self.counts[order], mean)))
        self.by_rank = book[codes]

    @property
    def ranges(self) -> int:
        return 1 + self.total // RANGE_TOKENS

    def frequency(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed frequency of tokens with these counts."""
        return np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def places(self, found: np.ndarray) -> np.ndarray:
        """The place of each token in the table, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, found), max(len(self.hashes) - 1, 0))
        return np.where(self.hashes[at] == found, at, -1) if len(self.hashes) else at - 1

    def ids(self, found: np.ndarray, places: np.ndarray) -> np.ndarray:
        """32 bits for each token: its rank by frequency, or past the ranks, part of its hash."""
        size = len(self.ranks)
        other = (found >> _HALF) % np.uint64(2**32 - size) + np.uint64(size)
        own = other.astype(np.uint32)
        known = np.flatnonzero(places >= 0)
        own[known] = self.ranks[places[known]]
        return own

    def own_scores(self, ids: np.ndarray) -> np.ndarray:
        """log10 of the probability of tokens without a known context, rounded down."""
        return self.by_rank[np.minimum(ids, len(self.ranks))]

    def positions(self, sizes: np.ndarray, found: np.ndarray, places: np.ndarray) -> Positions:
        """The positions of texts with ``sizes`` tokens, but for the first of each text."""
        first = np.cumsum(sizes) - sizes
        before = np.append(BEGIN, found[:-1])
        earlier = np.append(BEGIN, before[:-1])
        earlier[first[sizes > 1] + 1] = BEGIN
        place = np.append(-1, places[:-1])
        parts = np.where(place >= 0, self.counts[place] if len(self.counts) else 0, 0) // PART_TOKENS
        split = np.flatnonzero(parts)
        part = mix(earlier[split]) % (parts[split] + 1).astype(np.uint64)
        before[split] = mix(before[split] + part)
        ids = self.ids(found, places)
        ids_before = np.append(_NO_TOKEN, np.append(_NO_TOKEN, ids)[:-2])
        ids_before[first[sizes > 1] + 1] = _NO_TOKEN
        keep = np.ones(len(found), bool)
        keep[first] = False
        return Positions(
            before[keep] >> (np.uint64(64) - _CONTEXT_BITS),
            ids_before[keep],
            ids[keep],
            np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes - 1),
        )


@dataclass
class Positions:
    """Columns of positions: context, token before it, token, and a number.

    The number is that of the position's text, or how often the position occurs.  Contexts are
    told apart by 48 bits of their hashes, and rare tokens after the same context by 32 bits.
    """

    context: np.ndarray
    earlier: np.ndarray
    token: np.ndarray
    number: np.ndarray

    KINDS = (np.uint64, np.uint32, np.uint32, np.uint32)

    def columns(self) -> list[np.ndarray]:
        return [self.context, self.earlier, self.token, self.number]

    def take(self, at: np.ndarray | slice) -> Positions:
        return Positions(*[column[at] for column in self.columns()])

    @classmethod
    def joined(cls, parts: list[Positions]) -> Positions:
        empty = [np.zeros(0, kind) for kind in cls.KINDS]
        return cls(*map(np.concatenate, zip(empty, *[p.columns() for p in parts], strict=True)))

    def packed(self) -> bytes:
        """Compressed bytes.  Contexts and numbers rise slowly, so their steps are kept instead.

        The first bytes of all values come first, then the second ones: most of the later
        bytes are 0, as frequent tokens have low ranks.
        """
        steps = [np.diff(column, prepend=column.dtype.type(0)) for column in (self.context, self.number)]
        planes = [
            column.view(np.uint8).reshape(len(column), -1).T.tobytes()
            for column in (steps[0], self.earlier, self.token, steps[1])
        ]
        return zstandard.compress(b"".join(planes), 1)

    @classmethod
    def unpacked(cls, data: bytes) -> Positions:
        planes = np.frombuffer(zstandard.decompress(data) if len(data) else b"", np.uint8)
        sizes = [np.dtype(kind).itemsize for kind in cls.KINDS]
        count, at, columns = len(planes) // sum(sizes), 0, []
        for kind, size in zip(cls.KINDS, sizes, strict=True):
            plane = planes[at : at + size * count].reshape(size, count)
            columns.append(np.ascontiguousarray(plane.T).reshape(-1).view(kind))
            at += size * count
        context, earlier, token, number = columns
        return cls(np.cumsum(context, dtype=np.uint64), earlier, token, np.cumsum(number, dtype=np.uint32))

    def counted(self) -> Positions:
        """Equal positions as one, with their count as its number."""
        gram = self.earlier.astype(np.uint64) << _HALF | self.token.astype(np.uint64)
        order = np.argsort(gram)
        order = order[np.argsort(self.context[order], kind="stable")]
        found, gram = self.take(order), gram[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (found.context[1:] != found.context[:-1])
        starts = np.flatnonzero(new)
        found = found.take(starts)
        found.number = np.diff(starts, append=len(gram)).astype(np.uint32)
        return found

    def by_range(self, ranges: int) -> Iterator[tuple[int, bytes]]:
        """The positions of each range of contexts, packed column by column."""
        ordered = self.take(np.argsort(self.context, kind="stable"))
        of = (ordered.context >> np.uint64(16)) * np.uint64(ranges) >> _HALF
        found, starts = np.unique(of, return_index=True)
        ends = np.append(starts, len(of))[1:]
        for own, start, end in zip(found, starts, ends, strict=True):
            yield int(own), ordered.take(slice(start, end)).packed()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of equal tokens, summed over as many as a task holds at once."""
    held, size = [np.zeros(0, np.uint64)], 0

    def rows() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(counts)], names=["key", "n"]
        )

    for batch in batches:
        for _, found in tokens(batch.column("text")):
            held.append(found)
            size += len(found)
            if size >= 2 * _HELD:
                yield rows()
                held, size = held[:1], 0
    yield rows()


def _trie_path(folder: str, number: int) -> str:
    return f"{folder}/{number}.trie"


def train(texts: DataFrame) -> tuple[Model, DataFrame]:
    """A model of ``texts`` (column ``text``), and the count ``n`` of every token ``key``.

    Null is an empty text.  Repeated rows count each time.  A model of no texts gives every
    token the same probability.
    """
    spark = texts.sparkSession
    counted = texts.select("text").mapInArrow(_count_tokens, "key long, n long")
    counts = staged(counted.groupBy("key").agg(F.sum("n").alias("n")), "ngram-lm")
    sums = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    table = most_frequent(counts, TABLE_TOKENS).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    folder = work_dir(spark, "ngram-lm")
    model = Model(
        sums["total"] or 0, sums["distinct"], keys[order], table.column("n").to_numpy()[order], folder
    )
    shared = spark.sparkContext.broadcast(model)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = shared.value, [], 0

        def rows() -> pa.RecordBatch:
            parts = list(Positions.joined(held).counted().by_range(known.ranges))
            numbers, data = zip(*parts, strict=True) if parts else ((), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int32()), pa.array(data, pa.binary())], names=["range", "data"]
            )

        for batch in batches:
            for sizes, found in tokens(batch.column("text")):
                held.append(known.positions(sizes, found, known.places(found)))
                size += len(found)
                if size >= _HELD:
                    yield rows()
                    held, size = [], 0
        yield rows()

    def build(group: pa.Table) -> pa.Table:
        number = group.column("range")[0].as_py()
        found = Positions.joined([Positions.unpacked(d) for d in group.column("data").to_pylist()])
        frequency = shared.value.own_scores(found.token)
        trie = Trie.build(found.context, found.earlier, found.token, frequency, found.number)
        trie.save(_trie_path(folder, number))
        return pa.table({"range": pa.array([number], pa.int32()), "n": [int(found.number.sum())]})

    # Every range has a trie, if only an empty one, so a missing file is an error.
    every = spark.range(model.ranges).select(F.col("id").cast("int").alias("range"), F.lit(b"").alias("data"))
    parts = texts.select("text").mapInArrow(grams, "range int, data binary").unionByName(every)
    built = staged(parts.groupBy("range").applyInArrow(build, "range int, n long"), "ngram-lm")
    large = built.where(F.col("n") > 4 * RANGE_TOKENS).collect()
    model.spread = {row["range"]: 1 + row["n"] // RANGE_TOKENS for row in large}
    return model, counts


_RESULT = ["n_tokens", "n_known", "base_score", "score"]
_SCORED = "n_tokens long, n_known long, base double, score double, rare array<long>"
_MOVED = ["block", "range", "task", "data", "place", "own"]


def _scored_texts(texts: DataFrame, model: Model) -> DataFrame:
    """``texts`` without the text, and the columns of ``_SCORED``.

    Texts travel in blocks.  A block sends its positions to their ranges and a row for each
    text past them; the rows and the sums found for the block meet again at the end.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    others = [name for name in texts.columns if name != "text"]
    fields = StructType([*(f for f in texts.schema if f.name != "text"), *StructType.fromDDL(_SCORED)])
    names = fields.names
    moved = StructType.fromDDL("block long, range int, task int, data binary, place int").add("own", fields)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        base_of = np.append(known.frequency(known.counts), 0.0)
        block, held, size, done, own = TaskContext.get().partitionId() << 32, [], 0, 0, None

        def rows() -> pa.RecordBatch:
            parts = list(Positions.joined(held).by_range(known.ranges))
            count = len(parts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block] * count, pa.int64()),
                    pa.array([number for number, _ in parts], pa.int32()),
                    pa.array([block % known.spread.get(number, 1) for number, _ in parts], pa.int32()),
                    pa.array([data for _, data in parts], pa.binary()),
                    pa.nulls(count, pa.int32()),
                    pa.nulls(count, own.type),
                ],
                names=_MOVED,
            )

        for batch in batches:
            at = 0
            for sizes, found in tokens(batch.column("text")):
                first = np.cumsum(sizes) - sizes
                places = known.places(found)
                seen = places >= 0
                ends = np.cumsum(np.add.reduceat(~seen, first, dtype=np.int32), dtype=np.int32)
                columns = [
                    *batch.slice(at, len(sizes)).select(others).columns,
                    pa.array(sizes, pa.int64()),
                    pa.array(np.add.reduceat(seen, first, dtype=np.int64)),
                    pa.array(np.add.reduceat(base_of[places], first)),
                    pa.array(known.own_scores(known.ids(found[first], places[first]))),
                    pa.ListArray.from_arrays(np.append(np.int32(0), ends), found[~seen].view(np.int64)),
                ]
                own = pa.StructArray.from_arrays(columns, names)
                count = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, block)),
                        pa.array(np.full(count, -1, np.int32)),
                        pa.array(np.full(count, block % 2**31 ^ block >> 32, np.int32)),
                        pa.nulls(count, pa.binary()),
                        pa.array(np.arange(done, done + count, dtype=np.int32)),
                        own,
                    ],
                    names=_MOVED,
                )
                part = known.positions(sizes, found, places)
                part.number += np.uint32(done)
                held.append(part)
                at, done, size = at + count, done + count, size + len(found)
                if size >= _HELD:
                    yield rows()
                    block, held, size, done = block + 1, [], 0, 0
        if held:
            yield rows()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        trie = lru_cache(8)(lambda number: Trie.load(_trie_path(known.folder, number)))
        for batch in batches:
            data = []
            for number, packed in zip(batch.column("range").to_pylist(), batch.column("data"), strict=True):
                if number < 0:
                    data.append(None)
                    continue
                found = Positions.unpacked(packed.as_py())
                score = trie(number).scores(
                    found.context, found.earlier, found.token, known.own_scores(found.token)
                )
                texts, nth = np.unique(found.number, return_inverse=True)
                sums = np.bincount(nth, score, len(texts)).astype(np.float32)
                steps = np.diff(texts, prepend=np.uint32(0))
                data.append(zstandard.compress(steps.tobytes() + sums.tobytes(), 1))
            yield batch.set_column(3, "data", pa.array(data, pa.binary()))

    def meet(group: pa.Table) -> pa.Table:
        rows = group.filter(group.column("place").is_valid())
        place = rows.column("place").to_numpy()
        sums = np.zeros(int(place.max()) + 1)
        for packed in group.column("data").drop_null().to_pylist():
            steps, found = np.frombuffer(zstandard.decompress(packed), np.uint32).reshape(2, -1)
            sums[np.cumsum(steps)] += found.view(np.float32)
        found = pa.Table.from_struct_array(rows.column("own"))
        score = found.column("score").to_numpy() + sums[place]
        return found.set_column(found.column_names.index("score"), "score", pa.array(score))

    sent = texts.mapInArrow(send, moved).repartition(model.ranges, "range", "task")
    return sent.mapInArrow(look_up, moved).groupBy("block").applyInArrow(meet, fields)


def score_texts(texts: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to ``texts``.

    ``texts`` has ``text`` and further columns, which stay, without the text itself; columns of
    the four names are replaced.  Null is an empty text, which has one token, its end.  An
    empty table gives an empty one, and a model of no texts gives every token the same score.
    Rows must come in the same order when a lost task reads them again, as they do from files.
    """
    given = texts.drop("text", *_RESULT).columns
    others = [f"given_{n}" for n in range(len(given))]
    texts = texts.select(
        "text", *[F.col(f"`{name}`").alias(own) for name, own in zip(given, others, strict=True)]
    )
    scored = staged(
        _scored_texts(texts, model).withColumn("_row", F.monotonically_increasing_id()), "ngram-lm"
    )
    n = F.coalesce("n", F.lit(0))
    frequency = F.log10((n + 0.5) / F.lit(model.total + 0.5 * (model.distinct + 1)))
    rare = (
        scored.select("_row", F.explode("rare").alias("key"))
        .join(counts, "key", "left")
        .groupBy("_row")
        .agg(F.sum(frequency).alias("_rest"), F.count("n").alias("_known"))
    )
    return scored.join(rare, "_row", "left").select(
        *[F.col(own).alias(name) for name, own in zip(given, others, strict=True)],
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("_rest", F.lit(0.0))).alias("base_score"),
        "score",
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: crc32 of its id modulo 5 is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of those not held out."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), "text"
    )
    model, counts = train(documents.where("NOT held_out"))
    return score_texts(documents, model, counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
