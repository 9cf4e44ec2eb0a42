"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillscope.scaling.scratch import materialize

# k-means always converges, so run until no centroid moves more than this many standard deviations in an iteration.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 2**31 - 1


def _moments(col_name: str) -> Column:
    has_variance = F.min(col_name) < F.max(col_name)
    return struct(
        avg(col_name).alias("mean"),
        stddev_pop(col_name).alias("spread"),
        has_variance.alias("varies"),
    )


def _standardise(col_name: str, moments: Row) -> Column:
    return (
        (col(col_name) - moments.mean) / moments.spread if moments.varies else lit(0.0)
    )


def customer_segments(
    customers: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster `compute_customer_rfm` rows, returning log z-scores and a `segment_no` ascending by centroid spend."""
    features = {
        "recency_z": log1p("recency_days"),
        "frequency_z": log1p("frequency"),
        "monetary_z": log1p(greatest(col("monetary").cast("double"), lit(0.0))),
    }
    log_features = materialize(
        customers.withColumns(features).select("email", *features)
    )
    moments = log_features.agg(
        *(_moments(name).alias(name) for name in features)
    ).first()
    standardised = log_features.withColumns(
        {name: _standardise(name, moments[name]) for name in features}
    )
    if not any(feature.varies for feature in moments):
        return standardised.withColumn("segment_no", lit(0))

    feature_vectors = standardised.withColumn(
        "features", array_to_vector(array(*features))
    )
    model = KMeans(
        k=segment_count, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=MAX_ITERATIONS
    ).fit(feature_vectors)
    centroid_spend = [monetary for _, _, monetary in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: centroid_spend[cluster]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(feature_vectors).select(
        "email", *features, segment.alias("segment_no")
    )
