"""Order-drop jobs on the test tables against the plain-Python reference reading."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from tessera.plans import orders
from tests import order_reference as ref

SCALES = ["sf0.01", "odd"]


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("scale", SCALES)
def test_taxed_cost_means(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = [r for r in ref.parse(ref.load_feed(folder)) if ref.is_data(r) and r["n_fields"] == 6 and r["cust"] is not None and r["sub"] is not None]
    want = {c: [r["sub"] for r in rs] for c, rs in ref.grouped(recs, lambda r: r["cust"]).items()}
    got = {r.customer_id: r for r in orders.taxed_cost_means(spark, folder).collect()}
    assert set(got) == set(want)
    for c, subs in want.items():
        assert close(got[c].mean_cost, sum(subs) / len(subs))
        assert close(got[c].mean_total, sum(s * 1.13 for s in subs) / len(subs))


@pytest.mark.parametrize("scale", SCALES)
def test_order_value_segments(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = [r for r in ref.parse(ref.load_feed(folder)) if ref.is_valid(r)]
    mean = sum(r["sub"] for r in recs) / len(recs)
    want = Counter(
        (r["brand"], r["cust"], r["oid"], r["ts"], r["chan"], r["sub"], round(r["sub"] * 1.13, 9), "High" if r["sub"] > mean else "Low")
        for r in recs
    )
    got = Counter(
        (g.brand, g.customer_id, g.order_id, g.order_date, g.channel_id, g.ORDER_SUBTOTAL_BEFORE_DDDCT, round(g.ORDER_SUBTOTAL_AFTER_TAX, 9), g.LTV)
        for g in orders.order_value_segments(spark, folder).collect()
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_order_load_replaces_one_date(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    recs = [r for r in ref.parse(ref.load_feed(folder), ascii_only=True) if ref.is_valid(r)]
    day = Counter(r["ts"].date() for r in recs).most_common(1)[0][0]
    other = Counter(r["ts"].date() for r in recs).most_common(2)[-1][0]
    table = f"orders_{scale.replace('.', '_')}_load"
    location = str(tmp_path / "orders")
    want = Counter(
        (r["brand"].strip(), r["cust"], r["oid"], r["ts"].date(), r["chan"], r["sub"]) for r in recs if r["ts"].date() == day
    )
    for _ in range(2):
        got = orders.order_load(spark, folder, day.isoformat(), table=table, location=location)
        assert Counter(tuple(x) for x in got.collect()) == want
    orders.order_load(spark, folder, other.isoformat(), table=table, location=location)
    again = spark.table(table).filter(f"order_date = DATE'{day.isoformat()}'")
    assert again.count() == sum(want.values())


@pytest.mark.parametrize("scale", SCALES)
def test_subtotal_quantiles_within_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = [r for r in ref.parse(ref.load_feed(folder)) if ref.is_data(r) and r["n_fields"] == 6 and r["sub"] is not None]
    by_brand = ref.grouped(recs, lambda r: r["brand"].strip())
    got = {r.brand: r for r in orders.approx_order_subtotal_quantiles(spark, folder).collect()}
    assert set(got) == set(by_brand)
    for brand, rs in by_brand.items():
        values = sorted(r["sub"] for r in rs)
        n = len(values)
        assert got[brand].n == n
        for q, v in ((0.5, got[brand].p50), (0.95, got[brand].p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (brand, q, v)
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_brand_fiscal_week_sales(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    days = ref.fiscal_days(folder)
    recs = [r for r in ref.parse(ref.load_feed(folder)) if ref.is_valid(r)]
    unique = {(r["brand"].strip(), r["cust"], r["oid"], r["ts"], r["chan"], r["sub"]) for r in recs}
    want = {}
    for brand, _c, _o, ts, _ch, sub in unique:
        w = days.get(ts.date())
        key = (brand, w["year"] if w else None, w["week"] if w else None)
        n, s = want.get(key, (0, 0.0))
        want[key] = (n + 1, s + sub)
    got = {(r.brand, r.fiscal_year, r.fiscal_week): r for r in orders.brand_fiscal_week_sales(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (n, s) in want.items():
        assert got[key].orders == n
        assert close(round(got[key].subtotal, 6), round(s, 6))
        assert close(round(got[key].subtotal_after_tax, 6), round(got[key].subtotal * 1.13, 6))


@pytest.mark.parametrize("scale", SCALES)
def test_order_line_validation(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = ref.parse(ref.load_feed(folder))
    want = {}
    for fp, rs in ref.grouped(recs, lambda r: r["file_path"]).items():
        c = Counter(ref.line_kind(r) for r in rs)
        want[fp] = (len(rs), c["header"], c["blank"], c["good"], c["wrong_field_count"], c["bad_integer"], c["bad_date"], c["bad_amount"])
    got = {r.file_path: tuple(r)[1:] for r in orders.order_line_validation(spark, folder).collect()}
    assert got == want
    for counts in got.values():
        assert counts[0] == sum(counts[1:])


@pytest.mark.parametrize("scale", SCALES)
def test_composite_transform_keeps_valid_orders(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    n_valid = sum(1 for r in ref.parse(ref.load_feed(folder)) if ref.is_valid(r))
    out = orders.composite_transform(spark, folder)
    assert out.count() == n_valid
    assert "ORDER_SUBTOTAL_AFTER_TAX" in out.columns


SQL_CASES = [
    (orders.taxed_cost_means, orders.TAXED_COST_MEANS_SQL),
    (orders.order_line_validation, orders.ORDER_LINE_VALIDATION_SQL),
    (orders.load_with_error_budget, orders.LOAD_WITH_ERROR_BUDGET_SQL),
    (orders.order_value_segments, orders.ORDER_VALUE_SEGMENTS_SQL),
    (orders.composite_transform, orders.COMPOSITE_TRANSFORM_SQL),
    (orders.order_load, orders.ORDER_LOAD_SQL),
    (orders.brand_fiscal_week_sales, orders.BRAND_FISCAL_WEEK_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    from tests.oracle import assert_matches

    folder = os.path.join(data_root, scale)
    assert_matches(job(spark, folder), sql, folder)
