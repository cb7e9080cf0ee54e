"""Daily demand of stock items over their shop's calendar."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shoplens.operators import demand


def test_padded_demand_fills_every_silent_day(spark):
    def day(n: int) -> dt.date:
        return dt.date(2024, 2, 26) + dt.timedelta(days=n)

    # Shop 1 sells from day 0 to day 9; product 14 isn't in stock, shop 3 sells nothing.
    sold = {(1, 10, 3): 2, (1, 10, 4): 1, (1, 10, 7): 5, (1, 11, 9): 4, (1, 14, 0): 1, (2, 20, 5): 3, (1, None, 2): 7, (None, 10, 1): 8}
    daily = spark.createDataFrame([(s, p, day(n), u) for (s, p, n), u in sold.items()], "shop_id long, product_id long, sale_date date, units long")
    stock = [(1, 10), (1, 11), (1, 12), (1, 12), (1, None), (2, 20), (3, 30), (None, 10)]
    got = demand.padded_demand(daily, spark.createDataFrame(stock, "shop_id long, product_id long"))
    calendar = {1: range(10), 2: range(5, 6)}
    want = Counter(
        (s, p, day(n), sold.get((s, p, n), 0) if p is not None else 0) for s, p in stock for n in calendar.get(s, ())
    )
    assert Counter(map(tuple, got.collect())) == want
