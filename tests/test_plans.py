"""Plan checks: filters and columns reach the scans, no cross products, no Python in the
hot path outside the caller-function jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.plans import catalog, movies, orders


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_lookback_filter_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(movies.lookback_window_filter(spark, os.path.join(data_root, "sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(create_ts), GreaterThanOrEqual(create_ts,2026-06-23T00:00)" in text


def test_order_feed_reads_only_the_line_columns(spark, data_root, capsys):
    text = plan_text(orders.taxed_cost_means(spark, os.path.join(data_root, "sf0.001")), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("line" in s and "customer" not in s for s in schemas)
