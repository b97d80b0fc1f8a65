"""Movie-model jobs checked against reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import movies
from tests.oracle import assert_matches

CASES = [
    (movies.rating_revenue_view, movies.RATING_REVENUE_SQL),
    (movies.top_movies_by_revenue, movies.TOP_MOVIES_SQL),
    (movies.member_purchase_summary, movies.MEMBER_PURCHASE_SQL),
    (movies.group_values, movies.GROUP_VALUES_SQL),
    (movies.cogroup_by_key, movies.COGROUP_SQL),
    (movies.fiscal_lookup, movies.FISCAL_LOOKUP_SQL),
    (movies.lookback_window_filter, movies.LOOKBACK_SQL),
    (movies.days_between, movies.DAYS_BETWEEN_SQL),
    (movies.date_spine, movies.DATE_SPINE_SQL),
    (movies.generate_range, movies.GENERATE_RANGE_SQL),
    (movies.audit_keys, movies.AUDIT_KEYS_SQL),
    (movies.audit_foreign_keys, movies.AUDIT_FOREIGN_KEYS_SQL),
    (movies.partition_by_time, movies.PARTITION_BY_TIME_SQL),
    (movies.partition_by_range, movies.PARTITION_BY_RANGE_SQL),
    (movies.write_csv, movies.WRITE_CSV_SQL),
    (movies.write_json, movies.WRITE_JSON_SQL),
    (movies.export_table, movies.EXPORT_TABLE_SQL),
    (movies.describe_table, movies.DESCRIBE_TABLE_SQL),
    (movies.copy_table, movies.COPY_TABLE_SQL),
    (movies.conform_columns, movies.CONFORM_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_matches(job(spark, folder), sql, folder)
