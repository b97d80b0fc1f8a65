"""Scores of the n-gram model against a dictionary of all n-grams."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import ngram_lm
from tessera.llm.ngram_trie import DISCOUNT, Trie

# Made-up sentences over few words, so that pairs and triples recur.
_WORDS = ["the", "cat", "dog", "sat", "ran", "on", "mat", "and"]
_RANDOM = np.random.default_rng(5)
TEXTS = [" ".join(_RANDOM.choice(_WORDS, _RANDOM.integers(1, 30))) for _ in range(80)]
OTHERS = ["the cat ran unseen words", "", None, "mat", "the " * 5000]


def expected(training: list[str], text: str | None) -> float:
    """log10 probability by absolute discounting over plain dictionaries."""
    counts, grams = Counter(), defaultdict(Counter)

    def walk(words: list[str]):
        for n in range(1, len(words)):
            yield (words[n - 1],), (words[n - 2] if n > 1 else None, words[n - 1]), words[n]

    for own in training:
        words = [*own.split(), "\n"]
        counts.update(words)
        for short, long, word in walk(words):
            grams[short][word] += 1
            grams[long][word] += 1
    bottom = sum(counts.values()) + 0.5 * (len(counts) + 1)

    def probability(context: tuple, word: str, lower: float) -> float:
        after = grams.get(context)
        if not after:
            return lower
        share = max(after[word] - DISCOUNT, 0) + DISCOUNT * len(after) * lower
        return share / sum(after.values())

    words = [*(text or "").split(), "\n"]
    score = math.log10((counts[words[0]] + 0.5) / bottom)
    for short, long, word in walk(words):
        lower = probability(short, word, (counts[word] + 0.5) / bottom)
        score += math.log10(probability(long, word, lower))
    return score


@pytest.mark.parametrize("ranges", [1, 7])
def test_scores_equal_a_dictionary_of_all_ngrams(spark, monkeypatch, ranges):
    total = sum(len(t.split()) + 1 for t in TEXTS)
    monkeypatch.setattr(ngram_lm.Model, "ranges", ranges)
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").repartition(3)
    model, counts = ngram_lm.train(frame)
    assert model.total == total
    asked = spark.createDataFrame(list(enumerate([*TEXTS, *OTHERS])), "id long, text string")
    rows = ngram_lm.score_texts(asked, model, counts).collect()
    assert sorted(r.id for r in rows) == list(range(len(TEXTS) + len(OTHERS)))
    for row in rows:
        wanted = expected(TEXTS, [*TEXTS, *OTHERS][row.id])
        # Each of up to four values behind a token is rounded down to one of 256.
        assert wanted - 0.04 * row.n_tokens < row.score < wanted + 1e-3


def test_probabilities_after_any_context_sum_to_one_at_most():
    rng = np.random.default_rng(3)
    size = 40
    context, earlier, token = (rng.integers(0, size, 3000) for _ in range(3))
    frequency = np.full(size + 1, -math.log10(size + 1))
    counts = rng.integers(1, 5, len(token))
    grams, nth = np.unique(np.stack([context, earlier, token]), axis=1, return_inverse=True)
    trie = Trie.build(*grams, frequency[grams[2]], np.bincount(nth.ravel(), counts))
    every = np.arange(size + 1)
    for own in range(size + 1):
        for before in (0, 7, size):
            same = np.full(size + 1, own), np.full(size + 1, before)
            assert 0.9 < (10 ** trie.scores(*same, every, frequency)).sum() < 1.0001


def test_a_frequent_context_is_split_by_the_token_before(spark, monkeypatch):
    frame = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    model, _ = ngram_lm.train(frame)
    sizes, found = next(ngram_lm.tokens(frame.toArrow().column("text").combine_chunks()))
    whole = model.positions(sizes, found, model.places(found))
    monkeypatch.setattr(ngram_lm, "PART_TOKENS", 20)
    parts = model.positions(sizes, found, model.places(found))
    assert len(np.unique(parts.context)) > len(np.unique(whole.context))
    pairs = {(c, e) for c, e in zip(whole.context, whole.earlier, strict=True)}
    assert len({(c, e) for c, e in zip(parts.context, parts.earlier, strict=True)}) == len(pairs)
