"""Exact deduplication with a cuckoo-filter index of live digests.

Two texts are equal when they are identical after lower-casing A-Z.  Each task keeps an index
of the digests it has seen: a cuckoo filter says at once that a digest is new, and a possible
hit is verified against the stored digests of its bucket.  A row that supersedes a live one
deletes the old digest and inserts its own.  The tasks' indexes are merged by digest in a
second step, so a text with very many copies arrives there as one entry a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.key_filter import drop_keys, split_by_keys
from tessera.llm.staging import staged
from tessera.llm.words import text_bytes
from tessera.sources.tables import read_table

SLOTS = 4
MAX_KICKS = 200
# Live digests that one task keeps before it passes them on.
MAX_LIVE = 200_000


class CuckooFilter:
    """16-bit fingerprints of digests in buckets of four slots, with deletion."""

    def __init__(self, buckets: int) -> None:
        """``buckets`` is a power of two."""
        self.mask = buckets - 1
        self.table: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return mark in self.table[first] or mark in self.table[second]

    def insert(self, digest: bytes) -> bool:
        """False when no slot was found; the filter then has to be built anew, larger."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            if len(self.table[bucket]) < SLOTS:
                self.table[bucket].append(mark)
                return True
        bucket = second
        for kick in range(MAX_KICKS):
            slots = self.table[bucket]
            slots[kick % SLOTS], mark = mark, slots[kick % SLOTS]
            bucket = self._other(bucket, mark)
            if len(self.table[bucket]) < SLOTS:
                self.table[bucket].append(mark)
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Removes the fingerprint of a digest that was inserted before."""
        mark, first, second = self._places(digest)
        self.table[first if mark in self.table[first] else second].remove(mark)


class DigestIndex:
    """Live digests with the row that stands for each.

    The digests themselves are stored in buckets beside the filter; they decide on every
    possible hit and are what a larger filter is built from after an overflow.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self.size = 0
        self._build(buckets, [])

    def _build(self, buckets: int, entries: list[tuple]) -> None:
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(entry[0]) for entry in entries):
                break
            buckets *= 2
        self.stored: list[list[tuple]] = [[] for _ in range(buckets)]
        for entry in entries:
            self._bucket(entry[0]).append(entry)

    def _bucket(self, digest: bytes) -> list[tuple]:
        return self.stored[int.from_bytes(digest[8:16], "little") % len(self.stored)]

    def find(self, digest: bytes) -> tuple | None:
        if digest not in self.filter:
            return None
        return next((entry for entry in self._bucket(digest) if entry[0] == digest), None)

    def insert(self, entry: tuple) -> None:
        """Adds an entry whose first field is a digest that is not live."""
        self.size += 1
        fits = self.filter.insert(entry[0])
        self._bucket(entry[0]).append(entry)
        if not fits:
            self._build(2 * len(self.stored), list(self))

    def delete(self, entry: tuple) -> None:
        self.size -= 1
        self.filter.delete(entry[0])
        self._bucket(entry[0]).remove(entry)

    def __iter__(self) -> Iterator[tuple]:
        return (entry for bucket in self.stored for entry in bucket)


ENTRY = pa.schema(
    [("digest", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64()), ("ties", pa.int64())]
)


def _later(a: int | None, b: int | None) -> bool:
    return a is not None and (b is None or a > b)


def _merge(index: DigestIndex, new: tuple) -> None:
    """Adds the rows behind ``new`` to the index; the largest id stands for them all."""
    live = index.find(new[0])
    if live is None:
        index.insert(new)
        return
    index.delete(live)
    digest, copies = new[0], live[2] + new[2]
    if live[1] == new[1]:
        index.insert((digest, live[1], copies, live[3] + new[3]))
    else:
        best = new if _later(new[1], live[1]) else live
        index.insert((digest, best[1], copies, best[3]))


def _emit(index: DigestIndex) -> Iterator[pa.RecordBatch]:
    if index.size:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*index, strict=True), ENTRY.types, strict=True)],
            schema=ENTRY,
        )


def _index_batches(max_live: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                _merge(index, entry)
                if max_live and index.size >= max_live:
                    yield from _emit(index)
                    index = DigestIndex()
        yield from _emit(index)

    return run


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text's UTF-8 bytes after lower-casing A-Z; null counts as empty."""
    return pa.array([hashlib.sha256(t or b"").digest() for t in text_bytes(texts)], pa.binary())


def live_digests(rows: DataFrame) -> DataFrame:
    """One row per distinct ``digest`` of ``rows`` (``doc_id``, ``digest``).

    ``keep_id`` is the largest ``doc_id`` (null only if all are), ``copies`` the number of
    rows, and ``ties`` how many of them carry ``keep_id``.
    """
    schema = "digest binary, keep_id long, copies long, ties long"
    one = F.lit(1).cast("long")
    seen = staged(
        rows.select(
            "digest", F.col("doc_id").cast("long"), one.alias("copies"), one.alias("ties")
        ).mapInArrow(_index_batches(MAX_LIVE), schema),
        "exact-dedup",
    )
    shuffles = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffles, seen.count() // MAX_LIVE + 1)
    return seen.repartition(parts, "digest").mapInArrow(_index_batches(None), schema)


def mark_copies(rows: DataFrame) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to ``rows`` (``doc_id``, ``digest``, ...).

    Of equal texts the row with the largest ``doc_id`` stays.  Rows that repeat this id with
    the same text are equal in every respect that counts and are all marked as kept.  A group
    without any id keeps all its rows.
    """
    groups = staged(live_digests(rows).where("copies > 1"), "exact-dedup").select(
        "digest", F.col("keep_id").alias("_keep"), "copies"
    )
    alone = F.col("copies").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("_keep"))
    return rows.join(groups, "digest", "left").select(
        rows["*"],
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, that with the largest id."""
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    digests = staged(
        documents.select("doc_id", row_key, text_digest("text").alias("digest")), "exact-dedup"
    )
    groups = staged(live_digests(digests).where("copies > 1"), "exact-dedup")
    members = staged(
        digests.join(groups, "digest").select(
            "digest", "row_key", "ties", F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept")
        ),
        "exact-dedup",
    )
    # Rows with the largest id can differ in case, which their keys tell apart.
    stays = members.where("kept").groupBy("digest").agg(F.min("row_key").alias("stays"))
    dropped = staged(
        members.join(stays, "digest").where("row_key <> stays").select("row_key").distinct(),
        "exact-dedup",
    )
    rows = drop_keys(documents.select(F.struct("*").alias("document"), row_key), dropped)
    tied = members.where("kept AND ties > 1").select("row_key").distinct()
    if not tied.isEmpty():
        repeated, others = split_by_keys(rows, tied)
        rows = others.unionByName(repeated.dropDuplicates(["row_key"]))
    return rows.select("document.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays of those with an equal text."""
    documents = read_table(spark, tables_dir, "documents")
    digests = staged(
        documents.select("doc_id", text_digest("text").alias("digest")), "exact-dedup"
    )
    return mark_copies(digests).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
