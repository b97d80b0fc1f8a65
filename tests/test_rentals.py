"""The rental model's constraints and what is bought together."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pytest

from tessera.operators.constraints import check_rows
from tessera.operators.pairs import best_partners, shared_baskets
from tessera.plans import notices, rentals
from tests.oracle import assert_matches

CASES = [
    (rentals.movies_bought_together, rentals.MOVIES_BOUGHT_TOGETHER_SQL),
    (rentals.rental_model_load, rentals.RENTAL_MODEL_LOAD_SQL),
    (notices.bucket_daily_storage, notices.BUCKET_DAILY_STORAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_matches(job(spark, folder), sql, folder)


def test_a_large_basket_is_paired_in_blocks(spark):
    baskets = {1: list(range(60)), 2: [5, 6], 3: [7], 4: [5, 6, 59]}
    rows = [(b, i) for b, items in baskets.items() for i in items] + [(2, 5), (None, 5), (2, None)]
    found = shared_baskets(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", block_items=7)
    want = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert {(r.a, r.b): r.shared for r in found.collect()} == want
    best = best_partners(found, 2).where("item = 6").orderBy("rank").collect()
    assert [(r.rank, r.partner, r.shared) for r in best] == [(1, 5, 3), (2, 59, 2)]


# Made-up exports: a copied row, long and missing texts, and children of rows that do not load.
MOVIES = [(1, "One"), (1, "One"), (2, "x" * 46), (3, None), (4, "é" * 45)]
GUESTS = [(1, 5, 2), (1, None, 1), (1, 5, 1), (1, 5, 1), (2, 1, 1), (9, 1, 1), (3, 1, None)]


def test_a_rejected_parent_rejects_its_children(spark, tmp_path):
    model = {
        "films": rentals.Rules(["mid"], {"title": 45}),
        "guests": rentals.Rules(["mid"], {}, {"mid": "films"}, ["ts", "n"]),
    }
    sources = {
        "films": spark.createDataFrame(MOVIES, "mid long, title string"),
        "guests": spark.createDataFrame(GUESTS, "mid long, ts long, n long"),
    }
    names = {name: rentals.unique_name(name) for name in model}
    aside = rentals.unique_name("aside")
    counts = {tuple(r) for r in rentals.load_model(sources, model, names, aside, f"file://{tmp_path}").collect()}
    assert counts == {("films", 5, 3, 1, 0, 1), ("guests", 7, 2, 0, 2, 3)}
    assert {tuple(r) for r in spark.table(names["guests"]).collect()} == {(1, 5, 1), (3, 1, None)}
    rejected = Counter((r.table_name, r.reason) for r in spark.table(aside).collect())
    assert rejected == {
        ("films", "too_long"): 1, ("films", "duplicate_key"): 1,
        ("guests", "missing_parent"): 2, ("guests", "duplicate_key"): 3,
    }
    empty = check_rows(sources["films"].limit(0), model["films"], {})
    assert empty.count() == 0
