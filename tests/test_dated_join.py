"""Rows joined with the windows in force on their date, against a plain comparison with every window."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from wattaudit.operators.dated_join import join_in_force

DAY = dt.date(2025, 6, 1)


def test_equals_comparing_every_window(spark):
    rng = random.Random(5)

    def day(spread: int = 90):
        return None if rng.random() < 0.1 else DAY + dt.timedelta(days=rng.randint(-spread, spread))

    windows = [(rng.choice("abc") if i else None, day(), day(), i) for i in range(300)]
    windows += [("a", DAY, DAY, 300), ("a", DAY, dt.date(9999, 12, 31), 301), ("b", dt.date(1900, 1, 1), DAY, 302), windows[7]]
    rows = [(rng.choice(["a", "b", "d", None]), day(200), day(200), i) for i in range(200)]
    terms = spark.createDataFrame(windows, "k string, effective_from date, effective_to date, term int")
    bills = spark.createDataFrame(rows, "k string, day date, until date, bill int")
    for until in (None, "until"):
        got = sorted((r.bill, r.term) for r in join_in_force(bills, terms, ["k"], "day", until).collect())
        assert got == sorted(
            (bill, term)
            for k, d, u, bill in rows
            for key, f, t, term in windows
            if k is not None and k == key and (f is None or t is None or f <= t)
            and all(x is not None and (f is None or f <= x) and (t is None or t >= x) for x in ((d, u) if until else (d,)))
        )
    assert join_in_force(bills, terms.where("false"), ["k"], "day").count() == 0
    assert join_in_force(bills.where("false"), terms, ["k"], "day").count() == 0


def test_a_million_terms(spark):
    """Half of all terms belong to one retailer."""
    n, retailers = 1_000_000, 500
    term = F.col("id")
    key = F.when(term % 2 == 0, 0).otherwise(F.pmod(F.xxhash64(term), F.lit(retailers))).cast("int")
    start = F.pmod(F.xxhash64(term, F.lit(1)), F.lit(20_000)).cast("int")
    length = F.pow(2.0, F.pmod(F.xxhash64(term, F.lit(2)), F.lit(9))).cast("int")
    terms = spark.range(n).select(key.alias("k"), F.date_from_unix_date(start).alias("effective_from"), F.date_from_unix_date(start + length).alias("effective_to"), "id")
    bills = [(i % 20, i * 7 % 20_000, i) for i in range(400)]
    facts = spark.createDataFrame(bills, "k int, d int, bill int").select("k", F.date_from_unix_date("d").alias("day"), "bill")
    got = {r.bill: (r.n, r.ids) for r in join_in_force(facts, terms, ["k"], "day").groupBy("bill").agg(F.count("*").alias("n"), F.sum("id").alias("ids")).collect()}
    of = terms.where("k < 20").select("k", F.unix_date("effective_from").alias("f"), F.unix_date("effective_to").alias("t"), "id").toPandas().to_numpy(dtype=np.int64)
    for k, d, bill in bills:
        held = of[(of[:, 0] == k) & (of[:, 1] <= d) & (of[:, 2] >= d), 3]
        assert got.get(bill, (0, None)) == (len(held), int(held.sum()) if len(held) else None)
