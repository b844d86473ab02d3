"""The shift plan against trying every route on made-up areas, and against its reference SQL."""

from __future__ import annotations

import os
import random
from itertools import product

import pytest

from cabcast.plans import shift_plan as sp
from cabcast.plans.shift_plan_sql import SHIFT_PLAN_SQL
from tests.conftest import data_dir
from tests.oracle import compare, duck


def test_no_route_earns_more(spark):
    chance = random.Random(3)
    pay = {a: [float(chance.randrange(60)) for _ in range(4)] for a in range(1, 5)}
    drive = {(a, b): float(chance.randrange(5, 60)) for a in pay for b in pay if a != b and chance.random() < 0.7} | {(a, a): 0.0 for a in pay}

    def income(route, first):
        if any(pair not in drive for pair in zip(route, route[1:])):
            return -1.0
        return sum(pay[b][first + k] * (1 - drive[a, b] / 60) for k, (a, b) in enumerate(zip(route, route[1:])))

    found = sp.best_areas(
        spark.createDataFrame(list(pay.items()), "comm_pick int, pay array<double>"),
        spark.createDataFrame([(a, b, d) for (a, b), d in drive.items() if a != b] + [(1, 99, 1.0)], "comm_pick int, to int, drive double"), steps=4).collect()
    assert len(found) == 16
    for row in found:
        routes = [(row["comm_pick"], *r) for r in product(pay, repeat=4 - row["step"])]
        best = max(income(r, row["step"]) for r in routes)
        assert row["income"] == pytest.approx(best)
        assert best == pytest.approx(max(income(r, row["step"]) for r in routes if r[1] == row["next_area"]))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data):
    if not os.path.isdir(data_dir(data)):
        pytest.skip(f"no {data} data")
    assert compare(sp.shift_plan(spark, data_dir(data)), duck(data_dir(data)), SHIFT_PLAN_SQL) is None
