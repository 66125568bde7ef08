"""K-means with many restarts and many k at once.

A k sweep with dozens of restarts per k means hundreds of independent Lloyd
runs over the same points.  Fitting them one by one would pay Spark's job
overhead hundreds of times, so all runs advance together: every iteration is
one distributed pass in which each task assigns its points to the nearest
centre of every run (NumPy over an Arrow batch, centres broadcast), and emits
per-run, per-cluster partial sums; a grouped reduction by (run, cluster)
combines them.  Only centres (runs x k x features numbers, fixed by the
parameters) travel to the driver.

Seeding is k-means++: each next centre of a run is drawn with probability
proportional to the squared distance to the nearest chosen centre, using an
exponential race on seeded hashes so the draw is one grouped ``min_by``.

A table of up to ``COPIED_POINTS`` points would spend nearly all of that time on
starting jobs.  There the runs are dealt out instead of the points: each task gets a
copy of the table and takes its runs from seeding to the end, with the same draws.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.session import ship_library

MAX_PASSES = 300
CHUNK = 512
#: Points that one task may hold; more are spread over the tasks.
COPIED_POINTS = 8192
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xBF58476D1CE4E5B9)
_M3 = np.uint64(0x94D049BB133111EB)


@dataclass
class RunSet:
    ks: np.ndarray          # k of every run
    centers: np.ndarray     # runs x k_max x d
    inertia: np.ndarray     # runs
    nonempty: np.ndarray    # runs (all clusters non-empty)
    iterations: int


def _uniform(h: np.ndarray, run: np.ndarray, step: int) -> np.ndarray:
    """Seeded uniforms in (0, 1) from point hashes, per run and seeding step (splitmix64)."""
    with np.errstate(over="ignore"):
        z = h[:, None] ^ (run[None, :].astype(np.uint64) * _M1) ^ (np.uint64(step + 1) * _M3)
        z = (z ^ (z >> np.uint64(30))) * _M2
        z = (z ^ (z >> np.uint64(27))) * _M3
        z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53) + 0.5 / float(1 << 53)


def _batches(it: Iterator[pd.DataFrame], rows: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for pdf in it:
        if pdf.empty:
            continue
        x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        h = pdf["_hash"].to_numpy().astype(np.int64).view(np.uint64)
        for s in range(0, len(x), rows):
            yield x[s:s + rows], h[s:s + rows]


def _nearest(x: np.ndarray, centers: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest valid centre per point and run: (index, squared distance), each points x runs."""
    runs, kmax, d = centers.shape
    flat = centers.reshape(runs * kmax, d)
    d2 = (x * x).sum(1)[:, None] + (flat * flat).sum(1)[None, :] - 2.0 * (x @ flat.T)
    d2 = np.maximum(d2, 0.0).reshape(len(x), runs, kmax)
    d2 = np.where(valid[None, :, :], d2, np.inf)
    idx = d2.argmin(axis=2)
    return idx, np.take_along_axis(d2, idx[:, :, None], axis=2)[:, :, 0]


def _tags(h: np.ndarray) -> np.ndarray:
    """20 bits of each point's hash: their sum over a cluster is exact and tells its members."""
    return (h >> np.uint64(44)).astype(np.float64)


def _cluster_sums(x: np.ndarray, squares: np.ndarray, tags: np.ndarray, centers: np.ndarray):
    """Points assigned to one run's centres: per cluster their count, squared distances, tags and values, summed."""
    d2 = np.maximum(squares[:, None] + (centers * centers).sum(1)[None, :] - 2.0 * (x @ centers.T), 0.0)
    nearest = d2.argmin(axis=1)
    own = (nearest[None, :] == np.arange(len(centers))[:, None]).astype(np.float64)
    count, members = np.rint(own.sum(1)).astype(np.int64), np.rint(own @ tags).astype(np.int64)
    return count, own @ d2[np.arange(len(x)), nearest], members, own @ x


def _whole_run(x: np.ndarray, h: np.ndarray, run: int, k: int, max_passes: int) -> tuple[np.ndarray, float, bool, int]:
    """One run over all points: its centres, inertia (infinite if it never settles), whether no cluster is empty, passes."""
    chosen, near = [], np.full(len(x), np.inf)
    for step in range(k):
        race = -np.log(_uniform(h, np.array([run]), step)[:, 0])
        if step:
            race = np.divide(race, near, out=np.full(len(x), np.inf), where=near > 0)
        first = race.argmin()
        if np.isfinite(race[first]):
            chosen.append(x[first])
            near = np.minimum(near, ((x - x[first]) ** 2).sum(1))
    # with fewer distinct points than k, spare centres repeat the first one and stay empty
    centers = np.stack(chosen + chosen[:1] * (k - len(chosen)))
    squares, tags, before = (x * x).sum(1), _tags(h), None
    for passes in range(1, max_passes + 1):
        count, sse, members, sums = _cluster_sums(x, squares, tags, centers)
        held = count > 0
        centers[held] = sums[held] / count[held, None]
        now = np.stack([count, members])
        if before is not None and (now == before).all():
            return centers, float(sse.sum()), bool(held.all()), passes
        before = now
    return centers, np.inf, bool(held.all()), max_passes


def _fit_copied(hashed: DataFrame, run_k: np.ndarray, max_passes: int) -> RunSet:
    """All runs in one job: every task gets a copy of the points and some of the runs."""
    runs = len(run_k)
    tasks = min(runs, hashed.sparkSession.sparkContext.defaultParallelism)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        for group, rows in pd.concat(parts).groupby("_group") if parts else ():
            x, h = next(_batches(iter([rows.sort_values("_hash")]), len(rows)))  # the same sums however the rows arrive
            found = [(run, *_whole_run(x, h, run, int(run_k[run]), max_passes)) for run in range(int(group), runs, tasks)]
            yield pd.DataFrame([(run, c.ravel().tolist(), *rest) for run, c, *rest in found],
                               columns=["run", "centers", "inertia", "nonempty", "passes"])

    groups = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_group")
    found = hashed.select("features", "_hash", groups).repartitionById(tasks, F.col("_group")).mapInPandas(
        fit, "run int, centers array<double>, inertia double, nonempty boolean, passes int").collect()
    found.sort(key=lambda row: row.run)
    centers = np.zeros((runs, int(run_k.max()), len(found[0].centers) // int(run_k[0])))
    for row in found:
        centers[row.run, :run_k[row.run]] = np.reshape(row.centers, (run_k[row.run], -1))
    return RunSet(run_k, centers, np.array([row.inertia for row in found]), np.array([row.nonempty for row in found]),
                  max(row.passes for row in found))


def _seed_centres(points: DataFrame, ks: np.ndarray, d: int) -> np.ndarray:
    spark = points.sparkSession
    runs = len(ks)
    kmax = int(ks.max())
    centers = np.zeros((runs, kmax, d))
    chosen = np.zeros((runs, kmax), dtype=bool)
    schema = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("key", T.DoubleType()),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    run_ids = np.arange(runs)
    for step in range(kmax):
        active = ks > step
        bc = spark.sparkContext.broadcast((centers.copy(), chosen.copy(), active, step))

        def race(it, bc=bc):
            cen, ok, act, st = bc.value
            best_key = np.full(len(act), np.inf)
            best_x: list = [None] * len(act)
            for x, h in _batches(it):
                u = _uniform(h, run_ids, st)
                if st == 0:
                    key = -np.log(u)
                else:
                    _, d2 = _nearest(x, cen, ok)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                key[:, ~act] = np.inf
                arg = key.argmin(axis=0)
                val = key[arg, np.arange(len(act))]
                better = val < best_key
                for r in np.nonzero(better)[0]:
                    best_key[r] = val[r]
                    best_x[r] = x[arg[r]].tolist()
            rows = [(int(r), float(best_key[r]), best_x[r]) for r in range(len(act)) if best_x[r] is not None]
            if rows:
                yield pd.DataFrame(rows, columns=["run", "key", "features"])

        picks = points.mapInPandas(race, schema).groupBy("run").agg(
            F.min_by("features", "key").alias("features")).collect()
        bc.unpersist()
        for row in picks:
            centers[row["run"], step] = np.asarray(row["features"])
            chosen[row["run"], step] = True
    # with fewer distinct points than k, spare centres repeat the first one and stay empty
    return np.where(chosen[:, :, None], centers, centers[:, :1])


def _hashed(points: DataFrame, seed: int) -> DataFrame:
    return points.select("comm_code", "features", F.xxhash64("comm_code", F.lit(seed)).alias("_hash"))


def _dealt(points: DataFrame, seed: int) -> DataFrame:
    """The points with their hashes, in enough tasks for all cores.

    A small table comes from one file, which a single task would read in every pass.
    """
    hashed = _hashed(points, seed)
    tasks = min(points.sparkSession.sparkContext.defaultParallelism, -(-points.count() // CHUNK))
    return hashed.repartition(tasks, "comm_code") if tasks > 1 else hashed.coalesce(1)


def fit_runs(points: DataFrame, ks: Sequence[int], restarts: int, seed: int,
             max_passes: int = MAX_PASSES) -> RunSet:
    """Run ``restarts`` seeded k-means fits for every k in ``ks``, all in the same passes.

    ``points`` has ``comm_code`` and ``features`` (array<double>).  A run leaves the passes
    once no point changes cluster; one that never settles keeps an infinite inertia.
    """
    spark = points.sparkSession
    ship_library(spark)
    run_k = np.repeat(np.asarray(list(ks), dtype=int), restarts)
    if points.count() <= COPIED_POINTS:
        return _fit_copied(_hashed(points, seed), run_k, max_passes)
    staged = _dealt(points, seed).persist()
    d = len(staged.first()["features"])
    runs = len(run_k)
    kmax = int(run_k.max())
    valid = np.arange(kmax)[None, :] < run_k[:, None]
    centers = _seed_centres(staged, run_k, d)
    schema = T.StructType([
        T.StructField("run", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
        T.StructField("count", T.LongType()), T.StructField("sse", T.DoubleType()),
        T.StructField("members", T.LongType()),
        T.StructField("sums", T.ArrayType(T.DoubleType())),
    ])
    zero = F.array_repeat(F.lit(0.0), d)
    inertia = np.full(runs, np.inf)
    counts = np.zeros((runs, kmax), dtype=np.int64)
    signatures = np.full((runs, kmax), -1, dtype=np.int64)
    live = np.arange(runs)
    iteration = 0
    while len(live) and iteration < max_passes:
        iteration += 1
        bc = spark.sparkContext.broadcast((centers[live], run_k[live]))

        def step(it, bc=bc):
            cen, sizes = bc.value
            sums = np.zeros_like(cen)
            cnt = np.zeros(cen.shape[:2], dtype=np.int64)
            sse = np.zeros(cen.shape[:2])
            members = np.zeros(cen.shape[:2], dtype=np.int64)
            for x, h in _batches(it, COPIED_POINTS):
                squares, tags = (x * x).sum(1), _tags(h)
                for r, k in enumerate(sizes):
                    for total, part in zip((cnt, sse, members, sums), _cluster_sums(x, squares, tags, cen[r, :k])):
                        total[r, :k] += part
            r_idx, c_idx = np.nonzero(cnt)
            if len(r_idx) == 0:
                return
            yield pd.DataFrame({"run": r_idx.astype(np.int32), "cluster": c_idx.astype(np.int32),
                                "count": cnt[r_idx, c_idx], "sse": sse[r_idx, c_idx],
                                "members": members[r_idx, c_idx],
                                "sums": [sums[r, c].tolist() for r, c in zip(r_idx, c_idx)]})

        parts = staged.mapInPandas(step, schema)
        reduced = parts.groupBy("run", "cluster").agg(
            F.sum("count").alias("count"), F.sum("sse").alias("sse"), F.sum("members").alias("members"),
            F.aggregate(F.collect_list("sums"), zero,
                        lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)).alias("sums"),
        ).collect()
        bc.unpersist()
        new_counts = np.zeros((len(live), kmax), dtype=np.int64)
        new_signatures = np.zeros((len(live), kmax), dtype=np.int64)
        squares = np.zeros(len(live))
        for row in reduced:
            r, c = row["run"], row["cluster"]
            new_counts[r, c] = row["count"]
            new_signatures[r, c] = row["members"]
            squares[r] += row["sse"]
            centers[live[r], c] = np.asarray(row["sums"]) / row["count"]
        # a run has settled when no point changed cluster: then its centres are the means
        # of the assignment that produced them
        settled = ((new_counts == counts[live]) & (new_signatures == signatures[live])).all(axis=1)
        counts[live], signatures[live] = new_counts, new_signatures
        inertia[live[settled]] = squares[settled]
        live = live[~settled]
    staged.unpersist()
    nonempty = ((counts > 0) | ~valid).all(axis=1)
    return RunSet(run_k, centers, inertia, nonempty, iteration)


def best_runs(result: RunSet) -> dict[int, np.ndarray]:
    """Lowest-inertia settled run per k among runs without an empty cluster (else among all)."""
    out = {}
    for k in np.unique(result.ks):
        idx = np.nonzero((result.ks == k) & np.isfinite(result.inertia))[0]
        if not len(idx):
            raise RuntimeError(f"no k-means run settled for k = {k} in {result.iterations} passes")
        good = idx[result.nonempty[idx]]
        pool = good if len(good) else idx
        best = pool[np.argmin(result.inertia[pool])]
        out[int(k)] = result.centers[best, :k]
    return out


def assign(points: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """(comm_code, k, cluster) with clusters numbered 1..k in order of their smallest comm_code."""
    spark = points.sparkSession
    ship_library(spark)
    ks = sorted(centres)
    kmax = max(ks)
    d = centres[ks[0]].shape[1]
    stacked = np.zeros((len(ks), kmax, d))
    valid = np.zeros((len(ks), kmax), dtype=bool)
    for i, k in enumerate(ks):
        stacked[i, :k] = centres[k]
        valid[i, :k] = True
    bc = spark.sparkContext.broadcast((stacked, valid))
    schema = "comm_code string, k int, raw int"

    def label(it):
        cen, ok = bc.value
        for pdf in it:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            idx, _ = _nearest(x, cen, ok)
            codes = pdf["comm_code"].to_numpy()
            yield pd.DataFrame({"comm_code": np.repeat(codes, len(ks)),
                                "k": np.tile(np.asarray(ks, dtype=np.int32), len(codes)),
                                "raw": idx.reshape(-1).astype(np.int32)})

    raw = points.select("comm_code", "features").mapInPandas(label, schema)
    first = raw.groupBy("k", "raw").agg(F.min("comm_code").alias("_first"))
    # at most k rows per k
    order = first.withColumn("cluster", F.row_number().over(Window.partitionBy("k").orderBy("_first")))
    return raw.join(F.broadcast(order.select("k", "raw", "cluster")), ["k", "raw"]).select(
        "comm_code", "k", "cluster")


def kmeans(points: DataFrame, ks: Sequence[int], restarts: int, seed: int) -> DataFrame:
    """Best-of-restarts k-means labels for every k: (comm_code, k, cluster).

    With fewer distinct points than k each has a cluster of its own; without points there are no rows.
    """
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], "comm_code string, k int, cluster int")
    return assign(points, best_runs(fit_runs(points, ks, restarts, seed)))


def usable_ks(ks: Sequence[int], n_points: int) -> list[int]:
    """k values below the number of points (and at least 2)."""
    return [k for k in ks if 2 <= k <= n_points - 1]
