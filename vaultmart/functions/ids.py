"""Dense ids 1..n in a given order, computed without a single-task window.

A global ``row_number()`` pulls every row into one task. Instead rows are put
into ordered buckets: the leading ordering columns, plus the bucket of the
numeric ``spread_col`` among quantile splits of that column. Rows are
numbered within their bucket and shifted by the sizes of all earlier
buckets. Buckets depend only on the data, never on how Spark partitioned it,
so recomputation after a lost executor, caching or re-planning yields the
same ids. The ordering key must be unique for the numbering to be
deterministic, and ``spread_col`` must come after the leading columns in it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_splits(df: DataFrame, column: str, buckets: int | None = None) -> list[float]:
    """Strictly increasing bucket splits at approximate quantiles of a numeric column.

    At most ``buckets`` buckets (by default one per shuffle partition). Computing
    them is one scan of the column; callers that number several inputs spread by
    the same kind of value (row ids, say) compute the splits once from the raw
    column and pass them to every :func:`dense_ids` call.
    """
    buckets = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = df.where(F.col(column).isNotNull()).stat.approxQuantile(column, probs, 1.0 / (4 * buckets))
    inner = sorted(set(float(q) for q in quantiles))
    return [float("-inf"), *inner, float("inf")]


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str, *, spread_col: str | None = None,
              offset: int = 0, buckets: int | None = None, splits: list[float] | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``offset + 1 ..`` by ``order_cols``.

    ``splits`` are bucket bounds for ``spread_col`` (see :func:`spread_splits`);
    any increasing bounds give the same ids, they only decide how evenly the
    work spreads. Without them they are computed from ``df``. Without
    ``spread_col`` the rows are numbered by one window over the leading
    columns' groups only; use that for inputs of bounded size.
    """
    lead = order_cols[: order_cols.index(spread_col)] if spread_col else []
    keys = [*lead]
    data = df
    if spread_col:
        splits = splits if splits is not None else spread_splits(df, spread_col, buckets)
        if len(splits) > 2:
            data = Bucketizer(splits=splits, inputCol="_spread", outputCol="_bucket",
                              handleInvalid="keep").transform(
                df.withColumn("_spread", F.col(spread_col).cast("double"))).drop("_spread")
            keys.append("_bucket")
    if not keys:
        within = Window.orderBy(*order_cols)
        return data.withColumn(id_col, (F.row_number().over(within) + F.lit(offset)).cast("bigint"))
    numbered = data.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)))
    sizes = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    renamed = starts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_start")
    cond = [numbered[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    # Of the two, only the buckets are sure to be few, whatever their files' sizes suggest.
    return (numbered.join(F.broadcast(renamed), cond)
            .withColumn(id_col, (F.lit(offset) + F.col("_start") + F.col("_pos")).cast("bigint"))
            .drop("_pos", "_start", "_bucket", *[f"_k_{k}" for k in keys]))
