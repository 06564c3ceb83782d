"""Jobs over 4-D points with a known class: distances, clustering, projection, maps and trees.

Every job uses the points whose four coordinates are known. Centroids, components, codebooks and
merge trees are small fitted state; rows are assigned or projected with column expressions or
broadcast joins of that state.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.cluster import class_means, cluster_agreement as agreement, kmeans, principal_components
from tablesmith.operators.profile import sqrt_histogram, summary_stats
from tablesmith.operators.scale import fit_scalers
from tablesmith.operators.som import fit_batch_som
from tablesmith.operators.tree import agglomerative, cut_tree as label_by_tree
from tablesmith.operators.ranks import _small
from tablesmith.operators.vectors import distance
from tablesmith.operators.versions import clean_nans
from tablesmith.session import cut_lineage, fresh_dir
from tablesmith.sources.tables import POINT_COORDS, read_table


def complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with all four coordinates known."""
    return read_table(spark, data_dir, "cluster_points").dropna(subset=POINT_COORDS)


CENTROID_METRICS = [
    ("sq_euclidean", None),
    ("euclidean", None),
    ("manhattan", None),
    ("chebyshev", None),
    ("minkowski3", 3.0),
    ("canberra", None),
    ("braycurtis", None),
    ("cosine", None),
]


def zscore_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Density histogram of each z-scored coordinate beside the normal density fitted to it, at the middle of every bin.

    Unknown coordinates count as the mean; a constant coordinate gives no rows. The summary of each scaled column is
    written too.
    """
    out_dir = out_dir or fresh_dir(spark, "zscore_profile")
    pts = clean_nans(read_table(spark, data_dir, "cluster_points"), POINT_COORDS)
    scaler = fit_scalers(pts, {c: "zscore" for c in POINT_COORDS})
    scaled = cut_lineage(pts.select(*[scaler.model_input(c).alias(c) for c in POINT_COORDS]))
    summary_stats(scaled, POINT_COORDS).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    summary = spark.read.parquet(f"{out_dir}/summary").select("column_name", "mean", "stddev")  # one row per coordinate
    bins = sqrt_histogram(scaled, POINT_COORDS).where("density IS NOT NULL").join(F.broadcast(summary), "column_name")
    deviation = ((F.col("lower") + F.col("upper")) / 2 - F.col("mean")) / F.col("stddev")
    normal = F.exp(-deviation * deviation / 2) / (F.col("stddev") * math.sqrt(2 * math.pi))
    return bins.select("column_name", F.col("bin").cast("int").alias("bin"), "lower", "upper", "density", normal.alias("normal_density"))


def class_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each point to its class mean under every supported metric.

    The class means (one row per class) are joined back by class, broadcast when few enough."""
    pts = complete_points(spark, data_dir)
    means = pts.groupBy("class").agg(*[F.avg(c).alias(f"_c_{c}") for c in POINT_COORDS])
    joined = pts.join(_small(means), "class")
    u = [F.col(c) for c in POINT_COORDS]
    c = [F.col(f"_c_{x}") for x in POINT_COORDS]
    cols = [
        distance(u, c, "minkowski" if name == "minkowski3" else name, p).alias(name)
        for name, p in CENTROID_METRICS
    ]
    return joined.select("point_id", F.col("class").cast("int"), *cols)


def nearest_centroid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest class mean (squared Euclidean, ties to the lower class) and that distance."""
    pts = complete_points(spark, data_dir)
    model = class_means(pts, POINT_COORDS, "class")
    return model.assign(pts, "cluster", "distance").select(
        "point_id", F.col("cluster").cast("int"), "distance"
    )


def cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nearest-class-mean cluster: size, matching and other classes, majority class, purity."""
    pts = complete_points(spark, data_dir)
    assigned = class_means(pts, POINT_COORDS, "class").assign(pts, "cluster")
    return agreement(assigned, "cluster", "class")


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalue, share and cumulative percentage of each principal component."""
    return principal_components(complete_points(spark, data_dir), POINT_COORDS).variance_table(spark)


def pca_projection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Project centred points on all four components (class kept); write the projection and the
    variance table; return the projection as written."""
    out_dir = out_dir or fresh_dir(spark, "pca_projection")
    pts = complete_points(spark, data_dir)
    comps = principal_components(pts, POINT_COORDS)
    comps.variance_table(spark).write.mode("errorifexists").parquet(f"{out_dir}/variance")
    comps.project(pts.select("point_id", F.col("class").cast("int"), *POINT_COORDS)).select(
        "point_id", "class", "pc1", "pc2", "pc3", "pc4"
    ).write.mode("errorifexists").parquet(f"{out_dir}/projection")
    return spark.read.parquet(f"{out_dir}/projection")


def kmeans_clustering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Six clusters by Lloyd's algorithm (tolerance 0.01, then settled to a fixed point so each
    centre is the mean of its points); write centroids, agreement with the classes and a 2-D
    principal-component view of the points; return each point's cluster."""
    out_dir = out_dir or fresh_dir(spark, "kmeans_clustering")
    pts = complete_points(spark, data_dir)
    model = kmeans(pts, POINT_COORDS, "point_id", 6, tol=0.01, seed=seed, settle=True)
    model.table(spark).write.mode("errorifexists").parquet(f"{out_dir}/centroids")
    assigned = model.assign(pts.select("point_id", F.col("class").cast("int"), *POINT_COORDS), "cluster")
    assigned = assigned.withColumn("cluster", F.col("cluster").cast("int"))
    assigned.select("point_id", "class", "cluster").write.mode("errorifexists").parquet(f"{out_dir}/assignments")
    result = spark.read.parquet(f"{out_dir}/assignments")
    agreement(result, "cluster", "class").write.mode("errorifexists").parquet(f"{out_dir}/agreement")
    comps = principal_components(pts, POINT_COORDS)
    comps.project(assigned, 2).select("point_id", "class", "cluster", "pc1", "pc2").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/projection")
    return result


def som_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """A 10 x 10 batch map of the points, radius 5 shrinking by 0.99 per epoch; returns (and
    writes) the codebook ``(unit, x, y, weights)``."""
    out_dir = out_dir or fresh_dir(spark, "points_som")
    model = fit_batch_som(complete_points(spark, data_dir), POINT_COORDS, "point_id", 10, 10,
                          epochs=1000, radius=5.0, decay=0.99, seed=seed)
    model.save(spark, out_dir)
    return spark.read.parquet(f"{out_dir}/codebook")


def hierarchical_clustering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average-linkage merge tree on Euclidean distance; writes the nested tree as JSON and the
    merge table ``(step, left, right, distance, size)``, which it returns."""
    out_dir = out_dir or fresh_dir(spark, "hierarchical_clustering")
    tree, _ = agglomerative(complete_points(spark, data_dir), POINT_COORDS, "point_id", "average")
    spark.createDataFrame([(tree.to_json(),)], "tree string").coalesce(1).write.mode("errorifexists").text(
        f"{out_dir}/tree_json"
    )
    tree.table(spark).write.mode("errorifexists").parquet(f"{out_dir}/merges")
    return spark.read.parquet(f"{out_dir}/merges")


def cut_tree(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Every point's cluster (1..6) after cutting the average-linkage tree into six."""
    pts = complete_points(spark, data_dir)
    tree, cells = agglomerative(pts, POINT_COORDS, "point_id", "average")
    labelled = label_by_tree(tree, cells, pts, "point_id", k)
    return labelled.select("point_id", F.col("class").cast("int"), F.col("cluster").cast("int"))


def kernel_svc(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Separate the shell class (3, label 1) from its core (class 1, label 0) with a C-SVC
    (C = 1) on the radial-basis kernel ``exp(-0.1|u-v|^2)``, approximated by Nyström features;
    rows with ``point_id mod 5 = 0`` are held out and scored."""
    from tablesmith.operators.svm import fit_svc

    pts = complete_points(spark, data_dir).where(F.col("class").isin(1, 3)).withColumn(
        "label", F.when(F.col("class") == 3, F.lit(1)).otherwise(F.lit(0))
    )
    held_out = F.pmod(F.col("point_id"), F.lit(5)) == 0
    model = fit_svc(pts.where(~held_out), POINT_COORDS, "label", c=1.0, kernel="rbf", gamma=0.1,
                    landmarks=200, seed=seed)
    scored = model.predict(pts.where(held_out), ["point_id", "label"])
    return scored.select("point_id", F.col("label").cast("int"), F.col("prediction").cast("int"))


# Reference SQL (DuckDB) for the class-mean jobs above, over a view named after the table.
NEAREST_CENTROID_ASSIGN_SQL = """
WITH p AS (SELECT * FROM cluster_points WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND t IS NOT NULL),
c AS (SELECT class AS cluster, avg(x) cx, avg(y) cy, avg(z) cz, avg(t) ct FROM p GROUP BY class),
d AS (SELECT point_id, cluster,
             (x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz) + (t - ct) * (t - ct) AS distance
      FROM p, c)
SELECT point_id, cluster::INTEGER AS cluster, distance
FROM d QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster) = 1
"""

CLUSTER_AGREEMENT_SQL = """
WITH p AS (SELECT * FROM cluster_points WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND t IS NOT NULL),
c AS (SELECT class AS cluster, avg(x) cx, avg(y) cy, avg(z) cz, avg(t) ct FROM p GROUP BY class),
a AS (SELECT point_id, class, cluster FROM (
        SELECT point_id, class, cluster,
               row_number() OVER (PARTITION BY point_id ORDER BY
                 (x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz) + (t - ct) * (t - ct), cluster) rn
        FROM p, c) WHERE rn = 1),
k AS (SELECT cluster, class, count(*) n FROM a GROUP BY cluster, class),
m AS (SELECT cluster, class AS majority_class, n AS top FROM k
      QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, class) = 1)
SELECT k.cluster::INTEGER AS cluster, sum(n)::BIGINT AS size,
       sum(CASE WHEN k.class = k.cluster THEN n ELSE 0 END)::BIGINT AS success,
       (sum(n) - sum(CASE WHEN k.class = k.cluster THEN n ELSE 0 END))::BIGINT AS failed,
       any_value(m.majority_class)::INTEGER AS majority_class,
       any_value(m.top) / sum(n) AS purity
FROM k JOIN m USING (cluster) GROUP BY k.cluster
"""
