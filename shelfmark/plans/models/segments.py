"""Store segmentation: k-means clustering of stores into formats by the sections they carry."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.arrays import sorted_set
from shelfmark.operators.joins import null_safe_join, lookup_table, hint_sort_merge_join
from shelfmark.operators.partitions import repartition_by_count
from shelfmark.plans.price_areas.tables import STORE_ID
from shelfmark.sources.scratch import materialize

SEEDS = (1, 2, 3)


def segment_stores(sections: DataFrame, num_segments: int) -> DataFrame:
    """Return each store's ``segment`` and the squared ``distance`` from its binary section vector to the centroid.

    Stores with the same assortment are clustered as one weighted point. K-means can converge to a poor local optimum,
    so it runs with several seeds and the model with the lowest training cost is used.
    """
    store_sections = sections.selectExpr(STORE_ID, "trim(section_cd) AS code").where(
        f"{STORE_ID} IS NOT NULL AND code != ''"
    )
    stores = materialize(
        store_sections.groupBy(STORE_ID).agg(sorted_set("code").alias("codes"))
    )
    assortments = materialize(stores.groupBy("codes").agg(F.count("*").alias("stores")))
    # Row size grows with array length, so size the shuffles by the total number of codes.
    total_codes = stores.agg(F.sum(F.size("codes"))).first()[0] or 0
    clustered = hint_sort_merge_join(
        _with_distances(
            materialize(_cluster_assortments(assortments, num_segments)), total_codes
        )
    )
    segmented_stores = repartition_by_count(stores, total_codes, "codes").join(
        clustered, "codes"
    )
    return segmented_stores.selectExpr(
        STORE_ID, "size(codes) AS sections", "segment", "distance"
    )


def _cluster_assortments(assortments: DataFrame, num_segments: int) -> DataFrame:
    if not (vocab_size := assortments.select(F.explode("codes")).distinct().count()):
        return assortments.withColumn("segment", F.lit(0))
    vectorizer = CountVectorizer(
        inputCol="codes", outputCol="features", vocabSize=vocab_size
    )
    vectors = vectorizer.fit(assortments).transform(assortments)
    models = (
        KMeans(
            k=num_segments, seed=seed, weightCol="stores", predictionCol="segment"
        ).fit(vectors)
        for seed in SEEDS
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _with_distances(assortments: DataFrame, total_codes: int) -> DataFrame:
    """Compute the squared Euclidean distance from each assortment to its segment's centroid.

    For a binary vector x and centroid m, this is sum(m_i^2) plus (1 - 2 * m_i) for each i where x_i = 1.
    """
    exploded = assortments.withColumn("code", F.explode("codes"))
    segment_sizes = assortments.groupBy("segment").agg(F.sum("stores").alias("members"))
    centroids = (
        exploded.groupBy("segment", "code")
        .agg(F.sum("stores").alias("carriers"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "code", "carriers / members AS mean")
        .withColumn("norm", F.expr("sum(mean * mean) OVER (PARTITION BY segment)"))
    )
    centroids = lookup_table(centroids, 64 + F.length("code"))
    # Repartition before exploding: the stored arrays are so compact that Spark would process them in a single task.
    codes = repartition_by_count(assortments, total_codes, "codes").withColumn(
        "code", F.explode("codes")
    )
    return (
        null_safe_join(codes, centroids, ["segment", "code"])
        .groupBy("codes", "segment")
        .agg(F.expr("greatest(max(norm) + sum(1 - 2 * mean), 0) AS distance"))
    )
