"""SentencePiece encoding that knows which bytes of the text every piece stands for.

The text is normalised first: at each place the longest prefix that the model's compiled
character map knows is replaced, and each normalised byte remembers the byte it came from.
White space becomes a visible mark.  Pieces are found in the normalised text, so their lengths
add up to places in it, and these lead back to byte spans of the original.

No piece joins a word to the white space behind it.  Each distinct word is therefore segmented
once by a task and found again in a table afterwards.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from tessera.sources.tables import read_table

MARK = "▁"
# Words that a task keeps before it starts afresh.
TASK_WORDS = 500_000
# Texts encoded together: fewer if they are long, so that a part has about this many bytes.
TEXTS = 500
PART_BYTES = 4 << 20
BYTE_PIECE = 6
ENCODED = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("begins", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("decoded", T.StringType()),
    ]
)


class CharacterMap:
    """A compiled map of character sequences to their normal forms.

    It has the size of a double-array trie, the trie, and the normal forms, each ended by a
    zero byte.  An empty map changes nothing.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.forms = compiled[4 + size :]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, int] | None:
        """Length and form of the longest known sequence that starts at ``at``, if any."""
        found = None
        node = self._children(0, self.units[0])
        for place in range(at, len(text)):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                found = place + 1 - at, self.units[node] & 0x7FFFFFFF
        return found

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text in normal form, and the original place of each of its bytes and its end."""
        if not self.units:
            return text, np.arange(len(text) + 1)
        parts, places, at = [], [], 0
        while at < len(text):
            found = self.longest_prefix(text, at)
            if found:
                length, form = found
                part = self.forms[form : self.forms.index(0, form)]
                places += [at] * len(part)
            else:
                length = 1
                while at + length < len(text) and text[at + length] & 0xC0 == 0x80:
                    length += 1
                part = text[at : at + length]
                places += range(at, at + length)
            parts.append(part)
            at += length
        return b"".join(parts), np.array([*places, len(text)])


class Normalizer:
    """Character map and white-space rules of a model."""

    def __init__(self, rules: NormalizerSpec) -> None:
        self.rules = rules
        self.characters = CharacterMap(rules.precompiled_charsmap)

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the original byte of each of its bytes and of its end."""
        found, origin = self.characters.apply(text.encode())
        if self.rules.remove_extra_whitespaces:
            raw = np.frombuffer(b" " + found, np.uint8) == 32
            keep = ~(raw[1:] & raw[:-1])
            last = len(found.rstrip(b" "))
            keep[last:] = False
            origin = np.append(origin[:-1][keep], origin[last])
            found = np.frombuffer(found, np.uint8)[keep].tobytes()
        if not found:
            return "", np.zeros(1, np.int64)
        widths = np.ones(len(origin), np.int64)
        if self.rules.escape_whitespaces:
            widths[:-1][np.frombuffer(found, np.uint8) == 32] = len(MARK.encode())
        space = MARK if self.rules.escape_whitespaces else " "
        if self.rules.add_dummy_prefix:
            widths[0] += len(space.encode())
        shown = found.decode().replace(" ", space)
        return space * self.rules.add_dummy_prefix + shown, np.repeat(origin, widths)


class Encoder(dict):
    """Distinct words with their places in a flat array of ids; new ones are segmented once."""

    def __init__(self, source: bytes) -> None:
        super().__init__()
        model = ModelProto.FromString(source)
        texts = [p.piece for p in model.pieces if p.type == 1]
        if (
            not (model.trainer_spec.byte_fallback and model.normalizer_spec.add_dummy_prefix)
            or any(p.type == 4 for p in model.pieces)
            or any(MARK in text.lstrip(MARK) for text in texts)
        ):
            raise ValueError(
                "a model needs byte pieces, a mark before the text, no symbols of the user's own "
                "and no pieces of several words"
            )
        self.normalizer = Normalizer(model.normalizer_spec)
        self.widths = np.array(
            [1 if p.type == BYTE_PIECE else len(p.piece.encode()) for p in model.pieces], np.int64
        )
        spoken = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE_PIECE else p.piece.replace(MARK, " ").encode()
            for p in model.pieces
        ]
        self.spoken = np.frombuffer(b"".join(spoken), np.uint8)
        self.spoken_sizes = np.fromiter(map(len, spoken), np.int64)
        # A line feed without a piece of its own joins nothing, so that a word can begin there.
        self.line = "" if any("\n" in text for text in texts) else "\n"
        self.words = re.compile(f"{self.line or '(?!)'}[^{MARK}\n]*|{MARK}*[^{MARK}{self.line}]+|{MARK}+")
        # Texts reach the segmenter in normal form, so its own model has no rules.
        bare = ModelProto.FromString(source)
        bare.normalizer_spec.CopyFrom(
            NormalizerSpec(
                name="identity",
                add_dummy_prefix=False,
                remove_extra_whitespaces=False,
                escape_whitespaces=False,
            )
        )
        self.segmenter = SentencePieceProcessor(model_proto=bare.SerializeToString())
        self.start()

    def start(self) -> None:
        """Forgets all words."""
        self.clear()
        self.new: list[str] = []
        self.ids = [np.zeros(0, np.int32)]
        self.sizes = [np.zeros(0, np.int64)]

    def __missing__(self, word: str) -> int:
        bare = word[:1] == MARK or (self.line and word[:1] == self.line)
        self.new.append(word if bare else MARK + word)
        self[word] = place = len(self)
        return place

    def split(self, text: str) -> list[str]:
        """The words of a normalised text.

        A word has lost the mark before it, unless it has several.  One that begins with a line
        feed has no mark.
        """
        if MARK * 2 in text:
            found = self.words.findall(text)
            return [word[1:] if word[0] == MARK != word[1:2] else word for word in found]
        if self.line:
            text = text.replace(self.line, MARK + self.line)
        return text.split(MARK)[1:]

    def encode(self, texts: list[str | None]) -> pa.StructArray:
        if len(self) > TASK_WORDS:
            self.start()
        normal = [self.normalizer.normalize(text or "") for text in texts]
        words = [self.split(text) for text, _ in normal]
        places = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        if self.new:
            found = self.segmenter.encode(self.new, num_threads=1)
            self.ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            self.sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            self.new = []
        ids, sizes = np.concatenate(self.ids), np.concatenate(self.sizes)
        self.ids, self.sizes = [ids], [sizes]
        own = sizes[places]
        stops = np.concatenate([[0], np.cumsum(own)])
        flat = ids[np.repeat((np.cumsum(sizes) - sizes)[places] - stops[:-1], own) + np.arange(stops[-1])]
        bounds = stops[np.cumsum([0] + [len(w) for w in words])].astype(np.int32)

        # Where each piece ends in the normalised texts, which lie one behind the other with
        # one more place for the end of each.
        origin = np.concatenate([np.zeros(0, np.int64), *[places for _, places in normal]])
        text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        end = np.cumsum(self.widths[flat]) + text_of
        begin = end - self.widths[flat]
        lists = [pa.array(flat), pa.array(origin[begin]), pa.array(origin[end])]
        return pa.StructArray.from_arrays(
            [*[pa.ListArray.from_arrays(bounds, values) for values in lists], self.decode(flat, bounds)],
            names=ENCODED.names,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
        """The texts that encoded ids stand for; text ``i`` has those from ``bounds[i]`` on.

        A text is the bytes of its pieces in a row, without the space that encoding put before it.
        """
        sizes = self.spoken_sizes[ids]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.repeat((np.cumsum(self.spoken_sizes) - self.spoken_sizes)[ids] - stops[:-1], sizes)
        raw = self.spoken[taken + np.arange(stops[-1])]
        stops = stops[bounds]
        if self.normalizer.rules.add_dummy_prefix:
            raw = np.delete(raw, stops[:-1][np.diff(stops) > 0])
            stops -= np.concatenate([[0], np.cumsum(np.diff(stops) > 0)])
        buffers = [pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(raw)]
        return pa.StringArray.from_buffers(len(stops) - 1, *buffers)


def _parts(texts: pa.Array) -> Iterator[list[str | None]]:
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if len(part) == TEXTS or size >= PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(text: Column, model: bytes) -> Column:
    """``ids``, ``begins``, ``ends`` and ``decoded`` of a text column.

    ``ids`` are those that the SentencePiece library gives the whole text, without begin or end
    ids.  Piece ``i`` stands for the UTF-8 bytes ``begins[i]`` to ``ends[i]`` (exclusive) of the
    original text.  ``decoded`` is the text that the ids stand for.  A null or empty text has no
    pieces.  ``model`` is the content of a model file with byte pieces.
    """

    @F.arrow_udf(ENCODED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            for part in _parts(texts):
                yield encoder.encode(part)

    return run(text)


def read_model(path: str | None = None) -> bytes:
    """A model file, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``documents`` with ``pieces``, a struct of what ``encode`` finds for ``text``.

    All rows and other columns stay as they are, repeated rows and an empty table included; a
    column that is already called ``pieces`` is replaced.
    """
    return documents.withColumn("pieces", encode(F.col("text"), read_model(path)))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its number of pieces, the bytes that they cover, and digests of its
    ids and decoded text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("pieces")
    return encode_documents(documents).select(
        "doc_id",
        F.size(found.ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(found.ids, ","), 256).alias("ids_sha256"),
        F.sha2(found.decoded, 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at(found.ends, F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"),
    )
