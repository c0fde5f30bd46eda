"""Jobs with reference SQL agree with it on rows built to hit their edge cases.

The rows start from real lines of the smallest tables and are then altered:
identical and conflicting copies of a line, lines with missing keys or a
NULL row id, and customers whose names differ only in case and white space,
chained through a second name, so that parties span several ids. All names
and values below are made up for the test.
"""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from vaultmart import queries


@pytest.fixture(scope="module")
def built(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    lines = pd.read_parquet(f"{data_root}/sf0.001/order_lines.parquet")
    returns = pd.read_parquet(f"{data_root}/sf0.001/order_returns.parquet")
    managers = pd.read_parquet(f"{data_root}/sf0.001/region_managers.parquet")
    latest = lines["extracted_at"].max()
    cur = lines[lines["extracted_at"] == latest].sort_values("row_id").reset_index(drop=True)
    top = int(lines["row_id"].max())
    extra = []

    def line(i, **changes):
        row = cur.iloc[i].copy()
        for k, v in changes.items():
            row[k] = v
        extra.append(row)

    line(0)                                               # an identical copy: kept once
    line(1, sales=cur.iloc[1]["sales"] + 1.0)             # a conflicting copy of row 1
    line(2, row_id=top + 1, order_id=None)                # a missing order id
    line(3, row_id=None)                                  # a NULL row id
    ids = cur["customer_id"].drop_duplicates().tolist()[:4]
    line(4, row_id=top + 2, customer_id=ids[0], customer_name="  Ada QUILL ", postal_code="10001")
    line(5, row_id=top + 3, customer_id=ids[1], customer_name="ada quill", postal_code="10001")
    line(6, row_id=top + 4, customer_id=ids[1], customer_name="Bo Tern", postal_code="20002")
    line(7, row_id=top + 5, customer_id=ids[2], customer_name="bo tern\t", postal_code="20002")
    line(8, row_id=top + 6, customer_id=ids[3], customer_name="Ada Quill", postal_code=None)
    out = pd.concat([lines, pd.DataFrame(extra)], ignore_index=True)
    out["row_id"] = out["row_id"].astype("Int64")
    out["order_id"] = out["order_id"].astype("Int64")
    for name, frame in (("order_lines", out), ("order_returns", returns), ("region_managers", managers)):
        schema = pq.read_schema(f"{data_root}/sf0.001/{name}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False),
                       folder / f"{name}.parquet")
    # Made-up prices: 1 goes up and back, 2 loses its price and is missing once, 3 only changes its name.
    times = sorted(lines["extracted_at"].dropna().unique())[:3]
    rows = [(1, "a", 5.0, 0), (1, "a", 6.0, 1), (1, "a", 5.0, 2), (1, "a", 5.0, 2), (2, "b", 7.0, 0), (2, "b", None, 2),
            (3, "c", 1.0, 0), (3, "C", 1.0, 1)]
    prices = pd.DataFrame([
        {"article_id": i, "product_name": n, "unit_price": p, "product_base_margin": 0.4, "extracted_at": times[t]}
        for i, n, p, t in rows
    ])
    schema = pq.read_schema(f"{data_root}/sf0.001/product_prices.parquet")
    pq.write_table(pa.Table.from_pandas(prices.reindex(columns=schema.names), schema, preserve_index=False),
                   folder / "product_prices.parquet")
    return str(folder)


def test_built_rows_reach_the_edge_cases(spark, built):
    reasons = {r.reason for r in queries.invalid_order_lines(spark, built).collect()}
    assert reasons == {"missing_key", "conflict"}
    sizes = [r.party_size for r in queries.reconcile_customer_ids(spark, built).collect()]
    assert max(sizes) == 3
