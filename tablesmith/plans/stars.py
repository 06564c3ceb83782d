"""Jobs over the star catalog: encoding and scaling, log scaling, k-means, maps and t-SNE.

Luminosity spans ten orders of magnitude, so distance-based jobs work on features min-max scaled
to [0, 1] over the stars whose four measurements are known. The fixed 5 x 4 map takes its units
from the stars with the twenty smallest ids, which makes its hits, U-matrix and planes exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.cluster import kmeans
from tablesmith.operators.embed import tsne_embed
from tablesmith.operators.encode import fit_label_encoding
from tablesmith.operators.impute import impute
from tablesmith.operators.scale import fit_scalers
from tablesmith.operators.som import SomModel, fit_batch_som
from tablesmith.operators.vectors import METRICS, distance
from tablesmith.session import cut_lineage, fresh_dir
from tablesmith.sources.tables import STAR_FEATURES, read_table

ENCODED = ["color", "spectral_class"]
PREPARED = ["temperature", "luminosity", "radius", "abs_magnitude", "color", "spectral_class"]


def _stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "star_catalog")


def scaled_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars with the four measurements known, each min-max scaled to [0, 1] over those stars; 0 if constant."""
    known = _stars(spark, data_dir).dropna(subset=STAR_FEATURES).select("star_id", "star_type", *STAR_FEATURES)
    scaler = fit_scalers(known, {c: "minmax" for c in STAR_FEATURES}, 0.0, 1.0)
    return known.withColumns({c: scaler.model_input(c) for c in STAR_FEATURES})


def log_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of luminosity and radius; NULL, zero or negative values give NULL."""
    stars = _stars(spark, data_dir).select("star_id", "luminosity", "radius", F.col("star_type").cast("int"))
    return fit_scalers(stars, {"luminosity": "log", "radius": "log"}).transform(stars)


def prepare_stars(stars: DataFrame):
    """First-seen codes for colour and spectral class along star id (NULL colour gets the
    floor of the mean known code), then min-max of the six inputs; returns (table, encoding)."""
    enc = fit_label_encoding(stars, ENCODED, ["star_id"], missing=())
    coded = enc.transform(stars.select("star_id", *STAR_FEATURES, *ENCODED, F.col("star_type").cast("int")))
    scaled = fit_scalers(coded, {c: "minmax" for c in PREPARED}, 0.0, 1.0).transform(coded)
    return scaled.select("star_id", *[F.col(c).cast("double").alias(c) for c in PREPARED], "star_type"), enc


def star_preparation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode and scale the raw catalog; write the mapping, the encoded and the scaled tables."""
    out_dir = out_dir or fresh_dir(spark, "star_preparation")
    stars = _stars(spark, data_dir)
    prepared, enc = prepare_stars(stars)
    enc.mapping().select("column_name", "token", "code").write.mode("errorifexists").parquet(
        f"{out_dir}/mapping"
    )
    enc.transform(stars.select("star_id", *STAR_FEATURES, *ENCODED, "star_type")).write.mode("errorifexists").parquet(
        f"{out_dir}/encoded"
    )
    prepared.write.mode("errorifexists").parquet(f"{out_dir}/scaled")
    return spark.read.parquet(f"{out_dir}/scaled")


def kmeans_fit(spark: SparkSession, data_dir: str, metric: str = "sq_euclidean", seed: int = 42) -> DataFrame:
    """Six centroids of the scaled measurements by Lloyd's algorithm under ``metric`` (tolerance
    0.01, settled so each centroid is the mean of its stars), with their sizes."""
    scaled = scaled_measurements(spark, data_dir)
    model = kmeans(scaled, STAR_FEATURES, "star_id", 6, tol=0.01, metric=metric, seed=seed, settle=True)
    return model.table(spark)


def _nearest_means(stars: DataFrame, centres: dict[str, dict[int, list[float]]]) -> dict[tuple[str, int], tuple[int, list[float]]]:
    """Size and mean of each metric's clusters, all metrics in one pass; empty clusters are left out."""
    point = [F.col(c) for c in STAR_FEATURES]
    choices = []
    for metric, means in centres.items():
        undefined = F.lit(1.0 if metric == "cosine" else 0.0)  # a zero vector has no direction
        options = [F.struct(F.coalesce(distance(point, mean, metric, 3.0), undefined).alias("d"), F.lit(k).alias("cluster")) for k, mean in means.items()]
        nearest = F.least(*options) if len(options) > 1 else options[0]
        choices.append(F.struct(F.lit(metric).alias("metric"), nearest["cluster"].alias("cluster")))
    chosen = stars.select(*STAR_FEATURES, F.explode(F.array(*choices)).alias("c"))
    found = chosen.groupBy("c.metric", "c.cluster").agg(F.count("*").alias("size"), *[F.avg(c).alias(c) for c in STAR_FEATURES]).collect()
    return {(r["metric"], r["cluster"]): (r["size"], [r[c] for c in STAR_FEATURES]) for r in found}


def kmeans_metric_sweep(spark: SparkSession, data_dir: str, tol: float = 0.01, rounds: int = 100) -> DataFrame:
    """Centroids and sizes of the scaled measurements under every metric, to compare the metrics.

    All start at the means of the star types and move until none moves farther than ``tol``.
    """
    stars = cut_lineage(scaled_measurements(spark, data_dir))
    types = stars.where("star_type is not null").groupBy("star_type").agg(*[F.avg(c).alias(c) for c in STAR_FEATURES]).orderBy("star_type").collect()
    start = {k: [r[c] for c in STAR_FEATURES] for k, r in enumerate(types, 1)}
    centres = {metric: dict(start) for metric in METRICS} if start else {}
    moving = dict(centres)
    for _ in range(rounds):
        if not moving:
            break
        means = _nearest_means(stars, moving)
        for metric, old in list(moving.items()):
            centres[metric] = {k: means.get((metric, k), (0, mean))[1] for k, mean in old.items()}
            moving[metric] = centres[metric]
            if all(math.dist(old[k], mean) <= tol for k, mean in centres[metric].items()):
                del moving[metric]
    sizes = _nearest_means(stars, centres) if centres else {}
    rows = [(metric.replace("_", ""), k, sizes.get((metric, k), (0,))[0], *mean) for metric, means in centres.items() for k, mean in means.items()]
    return spark.createDataFrame(rows, "metric string, cluster int, size long, " + ", ".join(f"{c} double" for c in STAR_FEATURES))


def fixed_map(spark: SparkSession, data_dir: str, width: int = 5, height: int = 4) -> tuple[SomModel, DataFrame]:
    """The fixed map whose unit ``u`` is the scaled star with the ``(u+1)``-th smallest id."""
    scaled = scaled_measurements(spark, data_dir)
    first = scaled.orderBy("star_id").limit(width * height).collect()
    if len(first) < width * height:
        raise ValueError("not enough complete stars to build the map")
    weights = [[float(r[c]) for c in STAR_FEATURES] for r in first]
    return SomModel(width, height, list(STAR_FEATURES), weights), scaled


def som_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars won by each unit of the fixed 5 x 4 map, busiest first, empty units included."""
    model, scaled = fixed_map(spark, data_dir)
    return model.hits(scaled)


def som_umatrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of each fixed-map unit to its in-bounds 3 x 3 block, itself included."""
    model, _ = fixed_map(spark, data_dir)
    return model.umatrix(spark)


def som_component_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's weight on every unit of the fixed map."""
    model, _ = fixed_map(spark, data_dir)
    return model.component_planes(spark)


def som_mapping_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Train a 10 x 10 batch map on the scaled measurements (radius 5, x0.99 per epoch, up to
    1000 epochs); write codebook, hits, U-matrix and planes; return each star's winning unit."""
    out_dir = out_dir or fresh_dir(spark, "star_som")
    scaled = scaled_measurements(spark, data_dir)
    model = fit_batch_som(scaled, STAR_FEATURES, "star_id", 10, 10, epochs=1000, radius=5.0, decay=0.99, seed=seed)
    model.save(spark, f"{out_dir}/model")
    model.hits(scaled).write.mode("errorifexists").parquet(f"{out_dir}/hits")
    model.umatrix(spark).write.mode("errorifexists").parquet(f"{out_dir}/umatrix")
    model.component_planes(spark).write.mode("errorifexists").parquet(f"{out_dir}/planes")
    return model.assign(scaled).select(
        "star_id", F.col("star_type").cast("int"), F.col("unit").cast("int"), "x", "y"
    )


def tsne_embedding_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """2-D landmark t-SNE (perplexity 50) of the prepared catalog, star type kept; missing
    prepared values are filled with the column mean so every star is placed; the embedding is
    written and returned."""
    out_dir = out_dir or fresh_dir(spark, "star_tsne")
    prepared, _ = prepare_stars(_stars(spark, data_dir))
    filled = impute(prepared, PREPARED, "mean")
    emb = tsne_embed(filled, PREPARED, "star_id", perplexity=50.0, seed=seed)
    emb.place(filled, ["star_id", "star_type"]).write.mode("errorifexists").parquet(f"{out_dir}/embedding")
    return spark.read.parquet(f"{out_dir}/embedding")


# Reference SQL (DuckDB) for the log scaling job, over a view named after the table.
LOG_SCALING_SQL = """
SELECT star_id,
       CASE WHEN luminosity > 0 THEN ln(luminosity) END AS luminosity,
       CASE WHEN radius > 0 THEN ln(radius) END AS radius,
       star_type::INTEGER AS star_type
FROM star_catalog
"""
