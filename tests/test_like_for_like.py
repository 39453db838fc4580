"""Expected late deliveries and low reviews on a few rows, all made up."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from bazaarlake.operators.like_for_like import KINDS, expected_rates, like_for_like_rates


def test_expected_sums_equal_those_seen():
    rnd = random.Random(2)
    cells = pd.DataFrame(
        [("late", m, s, c, n := rnd.randint(1, 30), rnd.randint(0, n) if c != "toys" else 0) for m in (1, 2, None) for s in ("SP", "RJ", None) for c in ("toys", "art", "pets")],
        columns=["measure", *KINDS, "orders", "bad_orders"],
    )
    cells["expected"] = expected_rates(cells)["rate"] * cells["orders"]
    for kind in KINDS:
        sums = cells.groupby(kind, dropna=False)[["bad_orders", "expected"]].sum()
        assert sums["expected"].to_list() == pytest.approx(sums["bad_orders"].to_list(), rel=1e-4)
