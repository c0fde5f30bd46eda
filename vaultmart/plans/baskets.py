"""What customers buy together: product pairs by order, and recommendations built on them.

An order counts a product once, however many lines it has of it. Pairs are
added up before they are shuffled, so frequent pairs cost one row a task, and
a very large order is dealt over several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.operators.relational import growing
from vaultmart.session import stored

#: Items of an order that one task compares with all others of that order.
BLOCK = 1_000
#: Candidates, and customers, whose scores one task adds up.
CANDIDATES, CUSTOMERS = 10_000, 20_000


def pair_counts(baskets: DataFrame, item: str, block: int = BLOCK) -> DataFrame:
    """(a, b, orders_together) for every two different items that share an order, a before b; ``baskets`` has distinct (order_id, item)."""
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block).alias("_blocks"))
    sized = baskets.join(growing(sizes), "order_id")
    a = sized.select("order_id", F.pmod(F.xxhash64(item), "_blocks").alias("_block"), F.col(item).alias("a"))
    b = sized.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_block"), F.col(item).alias("b"))
    return a.join(growing(b), ["order_id", "_block"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders_together"))


def products_bought_together(star) -> DataFrame:
    """Every pair of products with a common order, and its lift: how much more often than chance they meet."""
    baskets = stored(star.lines(products=True, columns=["order_id", "product_id"]).distinct(), "baskets")
    orders = baskets.select("order_id").distinct().count()
    each = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    each = stored(each.join(growing(star.dim_product.select("product_id", "product_name")), "product_id"), "products")
    side = lambda name: each.select(
        F.col("product_id").alias(name), F.col("orders").alias(f"orders_{name}"), F.col("product_name").alias(f"product_name_{name}")
    )
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))
    return pair_counts(baskets, "product_id").join(growing(side("a")), "a").join(growing(side("b")), "b").select(
        F.col("a").alias("product_id_a"), F.col("b").alias("product_id_b"), "product_name_a", "product_name_b",
        "orders_together", "orders_a", "orders_b", lift.alias("lift"),
    )


def best_new(bought: pa.Table, pairs: pa.Table, best: int) -> pa.Table:
    """Per customer, the ``best`` candidates of ``pairs`` by score that are not among the products bought.

    ``bought`` has (customer_id, product), ``pairs`` (product, candidate, n).
    """
    by_product = np.argsort(pairs["product"].to_numpy(), kind="stable")
    products, starts = np.unique(pairs["product"].to_numpy()[by_product], return_index=True)
    candidates, columns = np.unique(pairs["candidate"].to_numpy()[by_product], return_inverse=True)
    counts = pairs["n"].to_numpy()[by_product].astype("float64")
    ends = np.append(starts[1:], len(counts))
    by_customer = np.argsort(bought["customer_id"].to_numpy(), kind="stable")
    customers, first = np.unique(bought["customer_id"].to_numpy()[by_customer], return_index=True)
    found = []
    for customer, own in zip(customers, np.split(bought["product"].to_numpy()[by_customer], first[1:])):
        rows = np.flatnonzero(np.isin(products, own))
        if not len(rows):
            continue
        parts = [slice(starts[r], ends[r]) for r in rows]
        scores = np.bincount(np.concatenate([columns[p] for p in parts]), np.concatenate([counts[p] for p in parts]), len(candidates))
        scores[np.isin(candidates, own)] = 0
        least = np.partition(scores, -best)[-best] if len(scores) > best else 0
        top = np.flatnonzero(scores >= max(least, 1))
        top = top[np.lexsort((top, -scores[top]))][:best]
        found.append((np.full(len(top), customer), candidates[top], scores[top].astype("int64")))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, "int64")] * 3
    return pa.table(dict(zip(("customer_id", "candidate", "score"), columns)))


def recommend_products(star, best: int = 5) -> DataFrame:
    """Per customer, the ``best`` products not bought yet that most often share an order with products bought.

    Products are told apart by name. Each product bought adds the number of
    orders, of any customer, that it shares with the candidate. Customers and
    candidates are dealt into blocks. A task adds up the scores of one block of
    each and hands on only the best, as all scores would take far more room
    than the lines.
    """
    lines = star.lines(columns=["order_id", "customer_id", "product_name"]).where(F.col("product_name").isNotNull())
    # Numbers that rise with the names, so that equal scores can be ranked by number.
    names = stored(lines.select("product_name").distinct().orderBy("product_name")
                   .withColumn("product", F.monotonically_increasing_id()), "names")
    lines = stored(lines.join(growing(names), "product_name").select("order_id", "customer_id", "product").distinct(), "baskets")
    pairs = stored(pair_counts(lines.select("order_id", "product").distinct(), "product"), "pairs")
    both_ways = pairs.select(F.col("a").alias("product"), F.col("b").alias("candidate"), F.col("orders_together").alias("n")).unionByName(
        pairs.select(F.col("b").alias("product"), F.col("a").alias("candidate"), F.col("orders_together").alias("n"))
    )
    bought = lines.select("customer_id", "product").distinct()
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_blocks = names.count() // CANDIDATES + 1
    customer_blocks = max(bought.select("customer_id").distinct().count() // CUSTOMERS + 1, tasks // candidate_blocks)
    block = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).alias(f"_{column}_block")
    every = lambda column, blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias(f"_{column}_block")
    blocks = ["_customer_id_block", "_candidate_block"]
    left = bought.select("*", block("customer_id", customer_blocks), every("candidate", candidate_blocks)).groupBy(*blocks)
    right = both_ways.select("*", block("candidate", candidate_blocks), every("customer_id", customer_blocks)).groupBy(*blocks)
    new = left.cogroup(right).applyInArrow(lambda a, b: best_new(a, b, best), "customer_id long, candidate long, score long")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "candidate")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(growing(names), F.col("candidate") == F.col("product")).select("customer_id", "rank", "product_name", "score")
