"""Orders that are sent again: the last valid line holds, in one partition only."""

from __future__ import annotations

import os
from itertools import permutations

import pytest

from tessera.plans import orders
from tests.oracle import assert_matches

# Made-up order files, the last of them without a header.
FILES = {
    "incoming/2026-01-05/a.csv": ["brand,customer_id,order_id,order_date,channel_id,ORDER_SUBTOTAL_BEFORE_DDDCT",
                                  "Ace,1,10,2026-01-02,1,5.00", "Ace,1,11,2026-01-02,1,7.00", "Ace,1,12,2026-01-02,1,1.00"],
    "incoming/resends/2026-01-09/a.csv": ["order_id,brand,customer_id,order_date,channel_id,ORDER_SUBTOTAL_BEFORE_DDDCT",
                                          "10, Ace ,2,2026-01-03 10:00:00,1,6.00", "10,Ace,N/A,2026-01-04,1,9.00",
                                          "11,Ace,1,2026-01-02,1,8.00", "11,Ace,1,2026-01-02,1,8.50"],
    "incoming/resends/2026-01-07/z.csv": ["Ace,3,10,2026-02-01,1,4.00", "", "Ace,3,13,2026-02-01,1"],
}


def lines(spark, names):
    rows = [(name, n + 1, line) for name in names for n, line in enumerate(FILES[name])]
    return spark.createDataFrame(rows, "file_path string, line_number long, line string")


@pytest.mark.parametrize("order", list(permutations(FILES)), ids=lambda names: "-".join(n[-7] + n[-5] for n in names))
def test_files_merge_in_any_order_and_orders_move_between_dates(spark, tmp_path, order):
    target = str(tmp_path / "orders")
    for number, name in enumerate(order):
        for _ in range(2):
            orders.merge_orders(lines(spark, [name]), target, 3, ("load", number))
    found = {r.order_id: (r.customer_id, str(r.order_date), r[-2], r.n_lines) for r in orders.merged_orders(spark, target).collect()}
    assert found == {
        10: (2, "2026-01-03", 6.0, 3),
        11: (1, "2026-01-02", 8.5, 3),
        12: (1, "2026-01-02", 1.0, 1),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_matches(orders.order_dedup_by_order_id(spark, folder), orders.ORDER_DEDUP_SQL, folder)
