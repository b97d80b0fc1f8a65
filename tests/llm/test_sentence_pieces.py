"""Piece encoding against the library's own ids, texts and offsets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tessera.llm.sentence_pieces import Encoder, Normalizer, encode_documents, read_model

# Made-up texts: ligatures, wide and combined letters, emoji, runs of spaces, control characters.
TEXTS = [
    "  ﬁx ½ Ａb ", "", "   ", "\n", "\n\n a", " \n", "é ｱﾞ ㍿  ︵x\t\n y  ", "日本語 한국어 क्षि",
    "👩‍👩‍👧 x", "　a b", "\u0000a", " ▁a", "x▁▁y", "the end.\nThe start", "word " * 30_000, None,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model())


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None and len(t) < 1000])
def test_normal_form_and_origins_of_a_compiled_character_map(text):
    reference = SentencePieceNormalizer(rule_name="nmt_nfkc")
    normalizer = Normalizer(ModelProto.FromString(reference.serialized_model_proto()).normalizer_spec)
    want, offsets = reference.normalize(text, with_offsets=True)
    found, origin = normalizer.normalize(text)
    characters = [len(text.encode()[:byte].decode(errors="ignore")) for byte in origin]
    starts = np.cumsum([0] + [len(c.encode()) for c in found])
    assert (found, [characters[at] for at in starts]) == (want, offsets)


def test_pieces_equal_the_library_and_tile_the_text(spark, library):
    rows = [(n, text) for n, text in enumerate([*TEXTS, *TEXTS])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("other"))
    found = encode_documents(documents)
    assert found.columns == ["doc_id", "text", "ids", "pieces"]
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        text = row.text or ""
        ids = library.encode(text)
        assert row.pieces.ids == ids
        assert row.pieces.decoded == library.decode(ids)
        spans = zip(row.pieces.begins, row.pieces.ends, strict=True)
        assert b"".join(text.encode()[a:b] for a, b in spans) == text.encode()
    assert encode_documents(documents.limit(0)).count() == 0


def test_forgetting_words_changes_nothing(library):
    encoder = Encoder(read_model())
    first = encoder.encode(["one two", "two three"])
    encoder.start()
    assert encoder.encode(["one two", "two three"]).equals(first)


def test_a_model_without_byte_pieces_is_refused():
    model = ModelProto.FromString(read_model())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte pieces"):
        Encoder(model.SerializeToString())
