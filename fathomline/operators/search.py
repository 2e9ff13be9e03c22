"""Stochastic route and fuel searches over many contexts and seeds at once.

The runs table (valid context × seed, with what the context fixes of a score) is
partitioned by Spark; routes and fuels are numbered, and every task holds their
coefficients. Each task advances its batch
of runs together with vectorised NumPy (``mapInArrow``): populations are
``runs × members`` arrays, and whole generations update at once. Random draws
come from a counter-based hash of (seed, context, generation, member,
purpose), so a run's result does not depend on which task or batch it lands in.

Differential Evolution (rand/1/bin, F = 0.8, CR = 0.9) and quantum-behaved
particle swarm optimisation (QPSO) are provided.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import decisions, model

DE = "differential_evolution"
QPSO = "qpso"
OPTIMIZERS = [DE, QPSO]

DEFAULT_SEEDS = [11, 22, 33, 44, 55]
DEFAULT_POPULATION = 30
DEFAULT_ITERATIONS = 50
# Every task holds 24 bytes for each route.
MAX_ROUTES = 5_000_000
DE_WEIGHT = 0.8
DE_CROSSOVER = 0.9

# Purposes of the random draws.
_INIT_X, _INIT_Y = 1, 2
_PICK_A, _PICK_B, _PICK_C, _FORCED, _CROSS_X, _CROSS_Y = 3, 4, 5, 6, 7, 8
_PHI_X, _PHI_Y, _U_X, _U_Y, _SIGN_X, _SIGN_Y = 9, 10, 11, 12, 13, 14

# Runs advanced together; their populations fit a processor's cache.
RUNS_AT_ONCE = 256
# Runs of one task, some seconds of work.
RUNS_PER_TASK = 20_000


def _mix(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of a 64-bit counter."""
    z = z + np.uint64(0x9E3779B97F4A7C15)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def _choose(which: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``np.where`` of fractions, by their bits: choices without a pattern slow it several times over."""
    mask, a, b = -which.astype(np.int64), a.view(np.int64), b.view(np.int64)
    return (b ^ ((a ^ b) & mask)).view(np.float64)


class Draws:
    """Draws in [0, 1) of one generation, by purpose: one row for each run, one column for each member."""

    def __init__(self, common: np.ndarray):
        self.common = common

    def __call__(self, purpose: int) -> np.ndarray:
        # Signed numbers of 53 bits are the same and become fractions much faster.
        return (_mix(self.common ^ np.uint64(purpose)) >> np.uint64(11)).view(np.int64) * (1.0 / (1 << 53))

    def below(self, purpose: int, share: float) -> np.ndarray:
        """Whether the draw is below ``share`` (0.5 or more, under 1), told from its bits alone."""
        return _mix(self.common ^ np.uint64(purpose)) < np.uint64(int(share * (1 << 53)) << 11)


def draws(seed: np.ndarray, context: np.ndarray, members: int) -> Callable[[int], Draws]:
    """Draws fixed by (seed, context, generation, member, purpose), for a generation.

    What draws have in common is hashed once.
    """
    run = _mix(_mix(seed.astype(np.uint64)) ^ context.astype(np.uint64))[:, None]
    member = np.arange(members, dtype=np.uint64)[None, :]

    return lambda t: Draws(_mix(_mix(run ^ np.uint64(t)) ^ member))


@dataclass
class Choices:
    """Coefficients of all routes and fuels (fuel, then CO2), and the routes' distances."""

    distance: np.ndarray
    routes: np.ndarray
    fuels: np.ndarray

    @classmethod
    def of(cls, dm: decisions.DecisionModel) -> Choices:
        if dm.route_count > MAX_ROUTES:
            raise ValueError(f"searches hold at most {MAX_ROUTES} routes; use the exact decision for more")
        rows = dm.routes.select("route_index", "distance", "k_fuel", "k_co2").toPandas().sort_values("route_index")
        fuels = [[dm.coefficient(t, f"fuel_type_{f}") for f in dm.fuels] for t in model.TARGETS]
        return cls(rows["distance"].to_numpy(), rows[["k_fuel", "k_co2"]].to_numpy().T, np.array(fuels))

    def predicted(self, parts: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Objective, fuel and CO2 at each run's positions; ``parts`` has the contexts' parts, one row for each kind."""
        ri = np.clip(np.rint(x), 0, len(self.distance) - 1).astype(np.int64)
        fi = np.clip(np.rint(y), 0, self.fuels.shape[1] - 1).astype(np.int64)
        base, rise, share = (parts[k : k + 2, :, None] for k in (0, 2, 4))
        found = np.expm1(base + self.routes[:, ri] + self.fuels[:, fi] + rise * self.distance[ri])
        return (share * found).sum(axis=0), *found


def _scorer(choices: Choices, parts: np.ndarray, evaluations: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The objective at each run's positions.

    Where a run asks more often than there are pairs of route and fuel, all pairs are
    worked out first and then looked up.
    """
    routes, fuels = len(choices.distance), choices.fuels.shape[1]
    if routes * fuels > evaluations:
        return lambda x, y: choices.predicted(parts, x, y)[0]
    every = np.arange(routes * fuels)[None, :]
    known = choices.predicted(parts, every // fuels, every % fuels)[0].ravel()
    first = np.arange(parts.shape[1])[:, None] * (routes * fuels)
    # Positions are inside the bounds, so rounding them gives a route and a fuel.
    return lambda x, y: known[first + (np.rint(x) * fuels + np.rint(y)).astype(np.int64)]


def _de(seed, ctx, choices, parts, p, iterations):
    routes, fuels = len(choices.distance), choices.fuels.shape[1]
    b, draw, score = len(seed), draws(seed, ctx, p), _scorer(choices, parts, p * (iterations + 1))
    m, rows, around = np.arange(p)[None, :], np.arange(b)[:, None], np.arange(2 * p) % p
    u = draw(0)
    x, y = u(_INIT_X) * (routes - 1), u(_INIT_Y) * (fuels - 1)
    s = score(x, y)
    history = np.empty((b, iterations))
    for t in range(1, iterations + 1):
        u = draw(t)
        o1 = 1 + (u(_PICK_A) * (p - 1)).astype(np.int64)
        o2 = 1 + (u(_PICK_B) * (p - 2)).astype(np.int64)
        o2 += o2 >= o1
        lo, hi = np.minimum(o1, o2), np.maximum(o1, o2)
        o3 = 1 + (u(_PICK_C) * (p - 3)).astype(np.int64)
        o3 += o3 >= lo
        o3 += o3 >= hi
        # Places of the three other members in the flattened population.
        a, bb, c = (around[m + o] + rows * p for o in (o1, o2, o3))
        mx = np.clip(x.take(a) + DE_WEIGHT * (x.take(bb) - x.take(c)), 0, routes - 1)
        my = np.clip(y.take(a) + DE_WEIGHT * (y.take(bb) - y.take(c)), 0, fuels - 1)
        first = u.below(_FORCED, 0.5)
        tx = _choose(u.below(_CROSS_X, DE_CROSSOVER) | first, mx, x)
        ty = _choose(u.below(_CROSS_Y, DE_CROSSOVER) | ~first, my, y)
        ts = score(tx, ty)
        keep = ts <= s
        x, y, s = _choose(keep, tx, x), _choose(keep, ty, y), _choose(keep, ts, s)
        history[:, t - 1] = s.min(axis=1)
    best = np.argmin(s, axis=1)
    return x[np.arange(b), best], y[np.arange(b), best], history


def _qpso(seed, ctx, choices, parts, p, iterations):
    routes, fuels = len(choices.distance), choices.fuels.shape[1]
    b, draw, score = len(seed), draws(seed, ctx, p), _scorer(choices, parts, p * (iterations + 1))
    u = draw(0)
    x, y = u(_INIT_X) * (routes - 1), u(_INIT_Y) * (fuels - 1)
    px, py, ps = x, y, score(x, y)
    history = np.empty((b, iterations))
    rows = np.arange(b)
    for t in range(1, iterations + 1):
        alpha, u = 1.0 - 0.5 * t / iterations, draw(t)
        g = np.argmin(ps, axis=1)

        def move(pos, pbest, phi_p, u_p, sign_p, upper):
            gbest, mbest, phi = pbest[rows, g][:, None], pbest.mean(axis=1, keepdims=True), u(phi_p)
            step = alpha * np.abs(mbest - pos) * np.log(1.0 / np.maximum(u(u_p), 1e-12))
            return np.clip(phi * pbest + (1.0 - phi) * gbest + _choose(u.below(sign_p, 0.5), -step, step), 0, upper)

        x = move(x, px, _PHI_X, _U_X, _SIGN_X, routes - 1)
        y = move(y, py, _PHI_Y, _U_Y, _SIGN_Y, fuels - 1)
        s = score(x, y)
        better = s < ps
        px, py, ps = _choose(better, x, px), _choose(better, y, py), _choose(better, s, ps)
        history[:, t - 1] = ps.min(axis=1)
    best = np.argmin(ps, axis=1)
    return px[rows, best], py[rows, best], history


def runs_table(contexts: DataFrame, dm: decisions.DecisionModel, seeds: list[int]) -> DataFrame:
    """One row per (valid context, seed) with what the context fixes of a score.

    Contexts take little room and so arrive in few parts, but a search works long on each.
    The runs are dealt to as many tasks as their number asks for.
    """
    valid = decisions.validate_contexts(contexts, dm).where(F.col("reject_reason").isNull())
    runs = decisions.with_parts(valid, dm).select(
        "context_id", *decisions.PART_COLUMNS, F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"))
    cores = contexts.sparkSession.sparkContext.defaultParallelism
    return runs.repartition(max(cores, -(-contexts.count() * len(seeds) // RUNS_PER_TASK)), "context_id", "seed")


RUN_STATE = ("context_id bigint, seed int, optimizer string, best_objective double, predicted_fuel_consumption double, "
             "predicted_co2_emissions double, best_route_index int, best_fuel_index int, history array<double>")


def run_search(runs: DataFrame, optimizer: str, choices: Choices, population: int = DEFAULT_POPULATION,
               iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Advance every run for ``iterations`` generations; one row per run with its best candidate."""
    if population < 4 or iterations < 1:
        raise ValueError("population must be at least 4 and iterations at least 1")
    step = _de if optimizer == DE else _qpso
    routes, fuels = len(choices.distance), choices.fuels.shape[1]

    def advance(batches):
        for batch in (whole.slice(at, RUNS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, RUNS_AT_ONCE)):
            n = batch.num_rows
            ctx = batch.column("context_id").to_numpy(zero_copy_only=False).astype(np.int64)
            seed = batch.column("seed").to_numpy(zero_copy_only=False).astype(np.int64)
            parts = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in decisions.PART_COLUMNS])
            bx, by, hist = step(seed, ctx, choices, parts, population, iterations)
            best = choices.predicted(parts, bx[:, None], by[:, None])
            yield pa.RecordBatch.from_arrays([
                pa.array(ctx, pa.int64()), pa.array(seed.astype(np.int32)), pa.array([optimizer] * n, pa.string()),
                *[pa.array(values[:, 0]) for values in best],
                *[pa.array(np.clip(np.rint(at), 0, size - 1).astype(np.int32)) for at, size in ((bx, routes), (by, fuels))],
                pa.ListArray.from_arrays(np.arange(0, hist.size + 1, iterations, dtype=np.int32), hist.ravel()),
            ], names=["context_id", "seed", "optimizer", "best_objective", "predicted_fuel_consumption", "predicted_co2_emissions",
                      "best_route_index", "best_fuel_index", "history"])

    final = runs.mapInArrow(advance, RUN_STATE)
    return final.withColumn("iterations", F.lit(iterations)).withColumn(
        "evaluation_count", F.lit(population * (iterations + 1))
    ).withColumn("population_size", F.lit(population))


def run_records(final: DataFrame, dm: decisions.DecisionModel) -> DataFrame:
    """One record per run: best objective, decision, predictions and evaluation count."""
    named = final.join(dm.routes.select("route_index", "route_id", "distance"), F.col("best_route_index") == F.col("route_index"))
    return named.select(
        "context_id", "seed", "optimizer", "best_objective", "predicted_fuel_consumption", "predicted_co2_emissions",
        F.col("route_id").alias("selected_route_id"), F.get(F.lit(dm.fuels), F.col("best_fuel_index")).alias("selected_fuel_type"),
        F.col("distance").alias("derived_distance"), F.col("iterations").cast("int"),
        F.col("evaluation_count").cast("int"), F.col("population_size").cast("int"),
    )


def convergence(final: DataFrame) -> DataFrame:
    """Best objective so far after each generation, numbered from 1 (initial population included)."""
    return final.select("context_id", "seed", "optimizer", F.posexplode("history").alias("pos", "best_objective")) \
        .select("context_id", "seed", "optimizer", (F.col("pos") + 1).cast("int").alias("iteration"), "best_objective")
