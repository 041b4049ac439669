"""Serve and return strengths of players, fitted to the points they played against each other.

The server wins a point with the chance ``1 / (1 + exp(-(base + serve - return)))``.
The fit maximises the log likelihood of all points minus half the sum of squares of
all strengths, which has exactly one optimum.

Points are counted per pair of players first, and the counts stay distributed.  Each
step of Newton's method needs only sums over them: the gradient, and products of the
curvature with a vector, from which conjugate gradients find the step.  Each task adds
up its own pairs before the sums are grouped.  What passes through the Spark driver
has one number for each player's serve and return, like the coefficients of any
linear model, whatever the number of points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, PRODUCTS = 50, 500
SUMS = ["slope", "bend"]
# The penalty bends by one everywhere, so no strength is further from the optimum than the gradient is long.
PRECISION = 1e-7


def summed(pairs: DataFrame, size: int, share: Callable[[pd.DataFrame], tuple]) -> np.ndarray:
    """Two sums for each unknown over all pairs, and one overall in the last row.

    ``share`` gives each pair's amounts: one counts for the base and the serve and
    against the return, one counts for all three, and one is overall.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, 2))
        for rows in batches:
            slope, bend, overall = share(rows)
            serve, receive = rows["server"].to_numpy() + 1, rows["returner"].to_numpy() + 1 + size // 2
            for k, (amount, sign) in enumerate(((slope, -1), (bend, 1))):
                total[:, k] += np.bincount(serve, amount, size + 1) + sign * np.bincount(receive, amount, size + 1)
                total[0, k] += amount.sum()
            total[size, 0] += overall.sum()
        places = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"place": places, "slope": total[places, 0], "bend": total[places, 1]})

    found = (pairs.mapInPandas(add, "place long, slope double, bend double")
             .groupBy("place").agg(*[F.sum(c).alias(c) for c in SUMS]).toPandas())
    out = np.zeros((size + 1, 2))
    out[found["place"]] = found[SUMS]
    return out


def fit_strengths(pairs: DataFrame, players: int) -> np.ndarray:
    """[base, a serve strength for each player, a return strength for each player].

    ``pairs`` holds (server, returner, won, lost): codes from 0 to ``players`` - 1 and
    the points that the server won and lost.
    """
    size = 2 * players + 1

    def edge(rows: pd.DataFrame, values: np.ndarray) -> np.ndarray:
        return values[0] + values[1 + rows["server"].to_numpy()] - values[1 + players + rows["returner"].to_numpy()]

    def chance(rows: pd.DataFrame, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-edge(rows, values)))

    def survey(values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What is to be made small, its gradient and the diagonal of its curvature."""
        def share(rows):
            won, lost, lead, p = rows["won"].to_numpy(), rows["lost"].to_numpy(), edge(rows, values), chance(rows, values)
            return lost * p - won * (1 - p), (won + lost) * p * (1 - p), won * np.logaddexp(0, -lead) + lost * np.logaddexp(0, lead)

        sums = summed(pairs, size, share)
        return sums[size, 0] + values @ values / 2, sums[:size, 0] + values, sums[:size, 1] + 1

    def curvature(values: np.ndarray, along: np.ndarray) -> np.ndarray:
        def share(rows):
            p = chance(rows, values)
            return (rows["won"] + rows["lost"]).to_numpy() * p * (1 - p) * edge(rows, along), np.zeros(len(rows)), np.zeros(1)

        return summed(pairs, size, share)[:size, 0] + along

    def newton_step(values: np.ndarray, gradient: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Conjugate gradients, more precise the closer the optimum is."""
        step, rest = np.zeros(size), -gradient
        goal = max(PRECISION / 4, min(0.1, np.linalg.norm(gradient)) * np.linalg.norm(gradient))
        scaled = rest / diagonal
        along, weight = scaled, rest @ scaled
        for _ in range(PRODUCTS):
            bent = curvature(values, along)
            rate = weight / (along @ bent)
            step, rest = step + rate * along, rest - rate * bent
            if np.linalg.norm(rest) <= goal:
                break
            scaled, before = rest / diagonal, weight
            weight = rest @ scaled
            along = scaled + weight / before * along
        return step

    values = np.zeros(size)
    loss, gradient, diagonal = survey(values)
    for _ in range(STEPS):
        if np.linalg.norm(gradient) <= PRECISION:
            break
        step = newton_step(values, gradient, diagonal)
        found = survey(values + step)
        while found[0] > loss * (1 + 1e-12) and np.abs(step).max() > PRECISION:
            step = step / 2
            found = survey(values + step)
        values = values + step
        loss, gradient, diagonal = found
        if np.abs(step).max() <= PRECISION / 100:  # as precise as sums over very many points can be
            break
    return values
