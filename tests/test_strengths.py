"""Player strengths against a dense solution and by the optimum's own conditions."""

from __future__ import annotations

import numpy as np
from courtflow.operators.strengths import fit_strengths
from courtflow.sources import tables


def gradient(counts: dict[tuple, tuple[int, int]], base: float, serve: dict, receive: dict) -> tuple[float, dict, dict]:
    """Slope of the penalised log likelihood along the base and every strength."""
    at_base, on_serve, on_return = -base, {p: -v for p, v in serve.items()}, {p: -v for p, v in receive.items()}
    for (a, b), (won, lost) in counts.items():
        p = 1 / (1 + np.exp(-(base + serve[a] - receive[b])))
        excess = won * (1 - p) - lost * p
        at_base, on_serve[a], on_return[b] = at_base + excess, on_serve[a] + excess, on_return[b] - excess
    return at_base, on_serve, on_return


def test_uneven_counts_and_no_pairs(spark):
    rows = [(0, 1, 10**9, 10**3), (1, 0, 0, 5), (2, 0, 1, 0), (1, 2, 7, 7), (3, 3, 4, 0)]
    schema = "server long, returner long, won long, lost long"
    values = fit_strengths(spark.createDataFrame(rows, schema), 5)
    counts = {(a, b): (w, n) for a, b, w, n in rows}
    slopes = gradient(counts, values[0], dict(enumerate(values[1:6])), dict(enumerate(values[6:])))
    assert max(abs(slopes[0]), *map(abs, slopes[1].values()), *map(abs, slopes[2].values())) < 1e-5
    assert values[5] == values[10] == 0
    assert not fit_strengths(spark.createDataFrame([], schema), 3).any()
