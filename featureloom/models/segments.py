"""Cluster entities into segments with similar features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import finite, null_to_zero
from featureloom.models.inputs import INPUTS
from featureloom.plans.spec import FeatureView


def segment_records(
    view: FeatureView, records: DataFrame, num_segments: int, seed: int = 0
) -> DataFrame:
    """Return each record's key and `segment`, using k-means on the standardised features."""
    if records.isEmpty():
        return records.select(*view.keys, F.lit(0).cast("long").alias("segment"))
    scaled_df = _standardize_features(view, records)
    # The default solver fails when there are fewer distinct records than segments.
    kmeans = KMeans(
        featuresCol=INPUTS,
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.02,
        solver="row",
    )
    segment = F.col("prediction").cast("long").alias("segment")
    return kmeans.fit(scaled_df).transform(scaled_df).select(*view.keys, segment)


def _standardize_features(view: FeatureView, records: DataFrame) -> DataFrame:
    """Convert features to z-scores, using 0 for null or non-finite values and constant features."""
    values = [finite(name) for name in view.features]
    moments = [F.struct(F.avg(value), F.stddev_pop(value)) for value in values]
    z_scores = [
        null_to_zero((value - mean) / stddev) if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(values, records.agg(*moments).first())
    ]
    return records.select(*view.keys, array_to_vector(F.array(*z_scores)).alias(INPUTS))
