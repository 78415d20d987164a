"""Joining time series of downloaded datasets whose times don't match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(payments: DataFrame, prices: DataFrame) -> DataFrame:
    """`payments` (symbol, ts, and more) with `mark_ts` and `mark_price`: the
    latest of `prices` (symbol, ts, price, seq) at or before each payment.

    Among prices of one time the greatest `seq` counts, then the greatest price.
    Prices with a null symbol or ts, or a null or NaN price, are left out. Every
    payment stays, with nulls if it has no price, no symbol or no ts.

    Rows are ordered within a symbol's day, not within a symbol, so a symbol that
    holds most rows is spread over many tasks. Each day opens with the last price
    of the days before it, found from one row for each symbol and day."""
    key = [F.col("symbol"), F.to_date("ts").alias("day")]
    mark = F.struct("ts", "seq", "price").alias("mark")
    marks = prices.where("symbol is not null and ts is not null and price is not null and not isnan(price)").select(*key, mark)
    whole = F.struct(*payments.columns).alias("payment")
    placed = F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    paid = payments.where(placed).select(*key, whole)

    last = marks.groupBy("symbol", "day").agg(F.max("mark").alias("mark"))
    wanted = paid.select("symbol", "day").distinct().withColumn("paid", F.lit(True))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = last.join(wanted, ["symbol", "day"], "full").select(
        "symbol", "day", "paid", F.last("mark", ignorenulls=True).over(earlier).alias("mark")).where("paid and mark is not null")

    # Prices come before payments of the same time.
    rows = marks.unionByName(opening.drop("paid")).unionByName(paid, allowMissingColumns=True)
    order = [F.coalesce("mark.ts", "payment.ts"), F.col("payment").isNotNull(), "mark.seq", "mark.price"]
    so_far = Window.partitionBy("symbol", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select("payment", F.last("mark", ignorenulls=True).over(so_far).alias("mark")).where("payment is not null")
    alone = payments.where(~placed).select(whole)
    return found.unionByName(alone, allowMissingColumns=True).select("payment.*", F.col("mark.ts").alias("mark_ts"), F.col("mark.price").alias("mark_price"))
