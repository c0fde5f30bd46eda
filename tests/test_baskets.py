"""Pairs of products within orders equal those counted one order at a time."""

from collections import Counter
from itertools import combinations

import pyarrow as pa

from vaultmart.plans.baskets import best_new, pair_counts


def test_large_orders_are_split_without_losing_pairs(spark):
    orders = {1: range(40), 2: [3, 7, 39], 3: [5], 4: [7, 3], 5: range(0, 80, 9)}
    rows = [(order, item) for order, items in orders.items() for item in items]
    expected = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    baskets = spark.createDataFrame(rows, "order_id long, item long")
    for block in (3, 1_000):
        found = pair_counts(baskets, "item", block).collect()
        assert len(found) == len(expected) and {(r.a, r.b): r.orders_together for r in found} == expected


def test_no_orders_have_no_pairs(spark):
    assert pair_counts(spark.createDataFrame([], "order_id long, item string"), "item").count() == 0


def test_only_the_best_new_products_leave_a_task():
    bought = pa.table({"customer_id": [7, 7, 8, 9], "product": [1, 2, 3, 50]})
    pairs = pa.table({"product": [1, 1, 1, 2, 2, 3, 3], "candidate": [2, 3, 4, 1, 4, 1, 9], "n": [9, 2, 1, 9, 1, 2, 2]})
    found = [tuple(row.values()) for row in best_new(bought, pairs, 1).to_pylist()]
    assert found == [(7, 3, 2), (8, 1, 2)]
    assert best_new(bought.slice(3), pairs, 5).num_rows == 0
