"""Latest prices of payments against a plain search. All rows are made up."""

import datetime as dt
import math
import random
from collections import Counter

from mirrorlake.operators.prices import attach_latest

START = dt.datetime(2026, 12, 30, 22)


def latest(payment, prices):
    symbol, ts, _ = payment
    fit = [(p[1], p[3], p[2]) for p in prices if symbol is not None and ts is not None and p[0] == symbol
           and p[1] is not None and p[1] <= ts and p[2] is not None and not math.isnan(p[2])]
    at, _, price = max(fit, default=(None, None, None))
    return (*payment, at, price)


def test_latest_price_at_or_before_each_payment(spark):
    r = random.Random(3)
    time = lambda: r.choice([None] + [START + dt.timedelta(hours=r.randrange(90)) for _ in range(12)])
    symbol = lambda: r.choice(["A"] * 8 + ["B", "", None])
    prices = [(symbol(), time(), r.choice([None, math.nan, 1.0, 2.5, -1.0]), r.randrange(3)) for _ in range(150)]
    payments = [(symbol(), time(), float(i % 40)) for i in range(120)]
    payments += payments[:20] + [("C", START, 0.0), ("A", START - dt.timedelta(days=9), 0.0)]
    left = spark.createDataFrame(payments, "symbol string, ts timestamp_ntz, mark double")
    right = spark.createDataFrame(prices + prices[:50], "symbol string, ts timestamp_ntz, price double, seq long")
    want = Counter(latest(p, prices) for p in payments)
    assert Counter(tuple(row) for row in attach_latest(left, right).collect()) == want
    nothing = attach_latest(left, right.limit(0)).collect()
    assert len(nothing) == len(payments) and all(row.mark_ts is None for row in nothing)
