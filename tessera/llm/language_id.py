"""Language identification with spans for mixed-language text.

Every word gets a score for each language from byte trigrams.  The word's script leaves only
the languages written in it.  A Viterbi pass over the words, with a penalty for each switch,
labels the spans; the language that covers most of the text names the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.staging import staged
from tessera.llm.words import pieces, text_bytes
from tessera.sources.tables import read_table

# Training documents for each language; the expected number of a hash-random sample.
SAMPLE_DOCUMENTS = 2_000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"

_FEATURES = 1 << 16
# Scripts by the first byte of a letter in UTF-8: Latin, Greek, Cyrillic, Armenian and Hebrew,
# Arabic, Indic and South-East Asian, general symbols, kana, Han, Hangul, and all others.
_SCRIPT_STARTS = [
    (0x00, 0), (0xCD, 1), (0xD0, 2), (0xD4, 3), (0xD8, 4), (0xE0, 5), (0xE2, 6), (0xE3, 7),
    (0xE4, 8), (0xEA, 9), (0xEE, 10),
]
_SCRIPTS = 11
_SCRIPT = np.zeros(256, np.int8)
for _start, _script in _SCRIPT_STARTS:
    _SCRIPT[_start:] = _script
_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_LETTERS[0x80:] = True


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters' byte offsets, their trigram features, and the starts and ends of words."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _LETTERS[raw]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    letters = np.zeros(len(raw) + 3, np.uint32)
    letters[2:-1] = np.where(inside[1:-1], raw, 32)
    # One feature for each byte of a word and one for its end.
    codes = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
    codes = (codes + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return codes[: len(raw) + 1], inside[1:-1], starts, ends


@dataclass
class Model:
    """Languages, log probabilities of features, and which scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (words by languages), starts and ends of the words in ``data``."""
        codes, _, starts, ends = _words(data)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), starts, ends
        bounds = np.stack([starts, ends + 1], 1).ravel()
        scores = np.stack(
            [
                np.add.reduceat(np.append(weights[codes], np.float32(0)), bounds)[::2]
                for weights in self.weights
            ],
            1,
        )
        allowed = self.scripts[_SCRIPT[np.frombuffer(data, np.uint8)[starts]]]
        allowed |= ~allowed.any(1, keepdims=True)
        return np.where(allowed, scores, scores - 1000).astype(np.float32), starts, ends


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Model:
    """A model from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Null texts and languages are left out.  Of each language about ``sample_documents`` whole
    documents are used, chosen by a hash of their ids, or all if there are fewer.  An empty
    table gives a model without languages.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    # Stored, so that the few counts are known to be small and no text moves before the sampling.
    counts = staged(
        labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_documents")), "language-id"
    )
    chance = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (
        labelled.join(counts, "lang")
        .where(chance * F.col("_documents") < sample_documents)
        .select("lang", "text")
    )

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = np.zeros(_FEATURES, np.int64)
        scripts = np.zeros(_SCRIPTS, np.int64)
        for batch in batches:
            for piece in pieces(text_bytes(batch.column("text"))):
                data = b"\n".join(piece)
                codes, inside, starts, ends = _words(data)
                features += np.bincount(codes[:-1][inside == 1], minlength=_FEATURES)
                features += np.bincount(codes[ends], minlength=_FEATURES)
                first = _SCRIPT[np.frombuffer(data, np.uint8)[starts]]
                scripts += np.bincount(first, minlength=_SCRIPTS)
        yield pa.RecordBatch.from_pylist(
            [{"lang": key[0].as_py(), "features": features.tobytes(), "scripts": scripts.tobytes()}]
        )

    rows = (
        sample.groupBy("lang")
        .applyInArrow(count, "lang string, features binary, scripts binary")
        .collect()
    )
    rows.sort(key=lambda row: row["lang"])
    if not rows:
        return Model([], np.zeros((0, _FEATURES), np.float32), np.zeros((_SCRIPTS, 0), bool))
    features = np.stack([np.frombuffer(row["features"], np.int64) for row in rows]) + 0.5
    scripts = np.stack([np.frombuffer(row["scripts"], np.int64) for row in rows], 1)
    return Model(
        [row["lang"] for row in rows],
        np.log(features / features.sum(1, keepdims=True)).astype(np.float32),
        scripts > 0.01 * scripts.sum(0),
    )


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The language index of each word on the best path of each text.

    ``scores`` has the words of all texts, one text after the other, and ``counts`` the words
    of each.  The texts advance together, word by word, longest first.
    """
    order = np.argsort(-counts, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    lengths = counts[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    stay = np.ones(scores.shape, bool)
    best = np.zeros(len(scores), np.int16)
    value = np.zeros((len(counts), scores.shape[1]), np.float64)
    for step in range(steps):
        n = active[step]
        at, now = begins[:n] + step, value[:n]
        if step:
            top = now.argmax(1)
            switched = now[np.arange(n), top][:, None] - penalty
            best[at], stay[at] = top, now >= switched
            now = np.maximum(now, switched)
        value[:n] = now + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = value.argmax(1) if scores.shape[1] else np.zeros(len(counts), np.int64)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        path[at] = state[:n]
        if step:
            state[:n] = np.where(stay[at, state[:n]], state[:n], best[at])
    return path


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("lang", T.StringType()),
        ]
    )
)
RESULT = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("spans", SPANS),
    ]
)


def _has_letter(text: bytes) -> bool:
    return text.translate(None, b"abcdefghijklmnopqrstuvwxyz") != text or (
        not text.isascii() and any(c.isalpha() for c in text.decode("utf-8", "replace"))
    )


def _label(model: Model, texts: list[bytes | None], penalty: float) -> list[dict]:
    unknown = {"lang": UNKNOWN, "score": 0.0, "spans": []}
    if not model.languages:
        return [unknown] * len(texts)
    found = []
    for piece in pieces(texts):
        found.append((piece, *model.word_scores(b"\n".join(piece))))
    counts, starts, ends, offsets, at = [], [], [], [], 0
    for piece, _, begin, end in found:
        bounds = np.cumsum([0] + [len(t) + 1 for t in piece])
        counts.append(np.diff(np.searchsorted(begin, bounds)))
        starts.append(begin + at)
        ends.append(end + at)
        offsets.append(bounds[:-1] + at)
        at += bounds[-1]
    if not found:
        return []
    counts, starts, ends, offsets = map(np.concatenate, (counts, starts, ends, offsets))
    path = best_path(np.concatenate([f[1] for f in found]), counts, penalty)
    weights = (ends - starts).astype(np.float64)
    stops = np.cumsum(counts)
    rows = []
    for text, stop, count, offset in zip(texts, stops, counts, offsets, strict=True):
        if not count or not _has_letter(text or b""):
            rows.append(unknown)
            continue
        own = slice(stop - count, stop)
        labels = path[own]
        cover = np.bincount(labels, weights[own], len(model.languages))
        changes = np.flatnonzero(np.diff(labels)) + 1
        firsts = np.concatenate([[0], changes]) + own.start
        lasts = np.concatenate([changes, [count]]) + own.start - 1
        rows.append(
            {
                "lang": model.languages[int(cover.argmax())],
                "score": float(cover.max() / cover.sum()),
                "spans": [
                    {
                        "start": int(starts[a] - offset),
                        "end": int(ends[b] - offset),
                        "lang": model.languages[path[a]],
                    }
                    for a, b in zip(firsts, lasts, strict=True)
                ],
            }
        )
    return rows


def identify(text: Column, model: Model, penalty: float = SWITCH_PENALTY) -> Column:
    """``lang``, ``score`` and ``spans`` of a text column.

    ``score`` is the share of the text's letters that ``lang`` covers.  ``spans`` are ranges
    of UTF-8 bytes, each with its language.  A null text, or one without letters, is ``und``
    with score 0 and no spans.
    """

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
        rows = []
        for at in range(0, len(texts), 2_000):
            rows += _label(model, text_bytes(texts.slice(at, 2_000)), penalty)
        return pa.array(rows, kind)

    # Marked so that a filter on the result does not make Spark run the function twice.
    return run.asNondeterministic()(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: crc32 of its id modulo 3 is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents.where(~held_out()).select("doc_id", "text", "lang"))
    return documents.select(
        "doc_id", held_out().alias("held_out"), identify(F.col("text"), model).alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.size("found.spans").alias("n_spans"),
    )
