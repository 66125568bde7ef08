"""K-means and Ward on planted groups; Ward's distributed rounds against a direct agglomeration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.operators import geometry as geo
from demandlens.operators import kmeans as kmn
from demandlens.operators import metrics as mt
from demandlens.plans import community


def _points(spark, seed=7, groups=3, per=10, spread=0.3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0, 0.0], [6.0, 0.0, 1.0], [0.0, 7.0, -2.0]])[:groups]
    rows = []
    for g in range(groups):
        for i in range(per):
            rows.append((f"g{g}-{i:02d}", (centres[g] + rng.normal(0, spread, 3)).tolist(), g))
    return spark.createDataFrame(rows, "comm_code string, features array<double>, truth int")


def test_kmeans_recovers_planted_groups(spark):
    pts = _points(spark)
    labels = kmn.kmeans(pts.select("comm_code", "features"), [2, 3, 4], restarts=5, seed=1)
    three = labels.filter("k = 3").join(pts, "comm_code")
    assert mt.adjusted_rand_index(three, "cluster", "truth").first()["ari"] == 1.0
    sizes = [r["count"] for r in three.groupBy("cluster").count().collect()]
    assert sorted(sizes) == [10, 10, 10]


def test_kmeans_partition_is_a_local_optimum(spark):
    pts = _points(spark, seed=3, spread=2.5)
    labels = kmn.kmeans(pts.select("comm_code", "features"), [4], restarts=4, seed=2)
    rows = labels.join(pts, "comm_code").collect()
    x = np.array([r["features"] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    means = {c: x[lab == c].mean(axis=0) for c in set(lab)}
    assert len(means) == 4
    for xi, li in zip(x, lab):
        d = {c: ((xi - m) ** 2).sum() for c, m in means.items()}
        assert d[li] <= min(d.values()) + 1e-9
    first = sorted(rows, key=lambda r: r["comm_code"])[0]
    assert first["cluster"] == 1


def _naive_ward(x, k):
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for a in range(len(clusters)):
            for b in range(a + 1, len(clusters)):
                ca, cb = x[clusters[a]].mean(0), x[clusters[b]].mean(0)
                na, nb = len(clusters[a]), len(clusters[b])
                cost = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
                if best is None or cost < best[0]:
                    best = (cost, a, b)
        _, a, b = best
        clusters[a] = clusters[a] + clusters[b]
        del clusters[b]
    lab = np.empty(len(x), dtype=int)
    for i, c in enumerate(clusters):
        lab[c] = i
    return lab


def test_kmeans_passes_use_several_tasks(spark):
    one_file = spark.range(3 * kmn.CHUNK).select(
        F.col("id").cast("string").alias("comm_code"), F.array(F.col("id").cast("double")).alias("features")).coalesce(1)
    assert kmn._dealt(one_file, 1).rdd.getNumPartitions() == 3
    assert kmn._dealt(one_file.limit(9), 1).rdd.getNumPartitions() == 1


def test_kmeans_of_a_small_table_takes_few_jobs(spark):
    pts = _points(spark, seed=5, per=40, spread=2.5).select("comm_code", "features")
    spark.sparkContext.setJobGroup("small k-means", "")
    try:
        kmn.fit_runs(pts, [2, 3, 4], 5, 1)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("small k-means")) <= 6
    finally:
        spark.sparkContext._jsc.clearJobGroup()


def test_kmeans_runs_are_the_same_on_copied_and_spread_points(spark, monkeypatch):
    pts = _points(spark, seed=5, per=40, spread=2.5).select("comm_code", "features")
    copied = kmn.fit_runs(pts, [2, 5], 6, 1)
    monkeypatch.setattr(kmn, "COPIED_POINTS", 10)
    spread = kmn.fit_runs(pts, [2, 5], 6, 1)
    assert np.allclose(copied.inertia, spread.inertia)
    for k, one, other in zip(copied.ks, copied.centers, spread.centers):
        assert np.allclose(one[:k], other[:k])
    assert (copied.nonempty == spread.nonempty).all() and copied.iterations == spread.iterations


def test_kmeans_with_few_points(spark):
    pts = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [2.0, 1.0]), ("c", [2.0, 1.0])],
                                "comm_code string, features array<double>")
    labels = {r["comm_code"]: r["cluster"] for r in kmn.kmeans(pts, [3], restarts=3, seed=1).collect()}
    assert labels == {"a": 1, "b": 2, "c": 2}
    assert kmn.kmeans(pts.limit(0), [2, 3], restarts=3, seed=1).collect() == []


@pytest.fixture
def tasks_stay_apart(spark):
    """Small shuffle partitions are not merged into one task, as with large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_silhouette_is_the_same_in_small_blocks(spark, tasks_stay_apart):
    pts = _points(spark, seed=5, spread=1.8).withColumn("labels", F.array(F.col("truth")))
    whole, blocks = (geo.silhouette_by_labeling(pts, 1, block_size=b).first() for b in (2048, 7))
    x, labels = (np.array([r[c] for r in pts.collect()]) for c in ("features", "truth"))
    distances = np.linalg.norm(x[:, None] - x[None], axis=2)
    sums = np.stack([distances[:, labels == c].sum(1) for c in range(3)], axis=1)
    own = labels[:, None] == np.arange(3)
    inner, outer = sums[own] / 9, np.where(own, np.inf, sums / 10).min(axis=1)
    expected = ((outer - inner) / np.maximum(inner, outer)).mean()
    assert whole["silhouette"] == pytest.approx(expected)
    assert blocks["silhouette"] == pytest.approx(expected)


@pytest.mark.parametrize("codes", [[], ["AAAA"]], ids=len)
def test_community_queries_with_few_communities(spark, sf_tiny, tmp_path, codes):
    """Invented requests: each given community asks often enough in every year to be profiled."""
    requests = spark.read.parquet(f"{sf_tiny}/service_requests.parquet")
    made = spark.range(5 * 400).select(
        F.explode(F.array(*[F.lit(c) for c in codes]).cast("array<string>")).alias("comm_code"), "id").select(
        F.concat("comm_code", F.col("id").cast("string")).alias("service_request_id"),
        F.make_timestamp_ntz((2021 + F.col("id") % 5).cast("int"), *[F.lit(v) for v in (3, 4, 5, 6, 7)]).alias("requested_date"),
        F.lit("Closed").alias("status_description"), F.col("comm_code").alias("comm_name"), "comm_code",
        F.concat(F.lit("Service "), (F.xxhash64("id", "comm_code") % 3).cast("string")).alias("service_name"),
        F.lit("AA - Agency").alias("agency_responsible"))
    rows = requests.limit(0).unionByName(made, allowMissingColumns=True)
    rows.write.parquet(f"{tmp_path}/service_requests.parquet")
    folder = str(tmp_path)
    if not codes:
        requests.filter("comm_code IS NOT NULL AND status_description = 'Closed' AND year(requested_date) = 2022").limit(50).write.mode("append").parquet(f"{tmp_path}/service_requests.parquet")
    assigned = community.community_analysis(spark, folder).orderBy("comm_code").collect()
    assert [r["comm_code"] for r in assigned] == codes
    assert len(community.k_sweep(spark, folder).collect()) == len(community.select_k(spark, folder).collect()) == 0
    assert len(community.cluster_profiles(spark, folder).collect()) == len({r["cluster"] for r in assigned})
    assert len(community.kmeans_assignments(spark, folder).collect()) == len(codes)
    assert [r[0] for r in community.silhouette(spark, folder).collect()] == [None]
    for query in (community.sampled_silhouette, community.ward_agreement, community.composition_stability,
                  community.temporal_stability, community.adjusted_rand_index):
        assert len(query(spark, folder).collect()) == 1


def test_reclustering_reads_written_points(spark, sf_tiny, monkeypatch):
    plans = []
    real = community.kmn.kmeans

    def watched(points, *args):
        plans.append(points._jdf.queryExecution().optimizedPlan().toString())
        return real(points, *args)

    monkeypatch.setattr(community.kmn, "kmeans", watched)
    long = spark.range(40).selectExpr("cast(id % 20 AS string) AS comm_code", "concat('f', id div 20) AS feature", "id % 7 AS value")
    labels = community._reclustered(spark, sf_tiny, "test", community.scaled_points(long), 2)
    assert labels.count() == 20 and len(labels.inputFiles()) > 0
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Join" not in plans[0]
