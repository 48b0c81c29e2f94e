"""Small MLlib models for probability prediction, median regression and clustering."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.storage.folders import checkpoint

# Categories are hashed into this many features, so unseen values need no vocabulary or refit.
NUM_HASH_FEATURES = 2**13
# Regressions run until the relative loss improvement is below ``tol``, with no iteration limit.
CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 2**31 - 1}
# Ridge penalty strength, as the equivalent sample size of a prior that a feature has no effect.
PRIOR_SAMPLE_SIZE = 20
# K-means stops once no centroid moves by more than ``tol`` standard deviations.
KMEANS_PARAMS = {"tol": 0.005, "maxIter": 100, "seed": 7}


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Add the probability that a binary target is 1, by logistic regression on categorical columns.

    Training rows with the same features and target are first aggregated into one weighted row, so
    iteration cost does not grow with the history. The result is null without training data.
    """
    weighted_df = checkpoint(train_df.groupBy(*feature_cols, target_col).count())
    num_rows, num_positives = weighted_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col(target_col))
    ).first()
    if not num_rows or num_positives in (0, num_rows):
        return scoring_df.withColumn(
            output_col,
            F.lit(num_positives / num_rows if num_rows else None).cast("double"),
        )
    estimator = LogisticRegression(labelCol=target_col, **_ridge_params(num_rows))
    model = estimator.fit(_with_hashed_features(weighted_df, feature_cols))
    probability = vector_to_array(F.col("probability"))[1]
    predictions_df = model.transform(_with_hashed_features(scoring_df, feature_cols))
    return predictions_df.select(*scoring_df.columns, probability.alias(output_col))


def predict_median(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Add the predicted median of a positive target, using log-linear regression.

    The log transform makes feature effects multiplicative and approximates the median, which is
    robust to large outliers. Only positive targets are used for training; the result is null if
    there are none.
    """
    weighted_df = checkpoint(
        train_df.filter(F.col(target_col) > 0)
        .groupBy(*feature_cols)
        .agg(F.count("*").alias("count"), F.avg(F.log(target_col)).alias("label"))
    )
    num_rows, min_label, max_label = weighted_df.agg(
        F.sum("count"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn(output_col, F.exp(F.lit(min_label).cast("double")))
    model = LinearRegression(solver="l-bfgs", **_ridge_params(num_rows)).fit(
        _with_hashed_features(weighted_df, feature_cols)
    )
    median = F.exp(
        F.greatest(F.least("prediction", F.lit(max_label)), F.lit(min_label))
    )
    predictions_df = model.transform(_with_hashed_features(scoring_df, feature_cols))
    return predictions_df.select(*scoring_df.columns, median.alias(output_col))


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add a 1-based k-means cluster ID, using numeric features scaled to unit standard deviation.

    Rows with identical features are aggregated into one weighted point before fitting.
    """
    df = checkpoint(df)
    stddev_exprs = [
        F.when(F.max(name) > F.min(name), F.stddev_pop(name)) for name in feature_cols
    ]
    stddevs = df.agg(*stddev_exprs).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(feature_cols, stddevs) if stddev
    ]
    if not scaled_features:
        return df.withColumn(output_col, F.lit(1))
    feature_vector = array_to_vector(F.array(*scaled_features))
    # Sort within partitions so that the seeded centroid initialisation is reproducible.
    weighted_df = checkpoint(
        df.groupBy(*feature_cols).count().sortWithinPartitions(*feature_cols)
    )
    estimator = KMeans(k=num_clusters, weightCol="count", **KMEANS_PARAMS)
    model = estimator.fit(weighted_df.withColumn("features", feature_vector))
    predictions_df = model.transform(df.withColumn("features", feature_vector))
    return predictions_df.select(
        *df.columns, (F.col("prediction") + 1).alias(output_col)
    )


def _ridge_params(num_rows: int) -> dict:
    return {
        "weightCol": "count",
        "regParam": PRIOR_SAMPLE_SIZE / num_rows,
        "standardization": False,
        **CONVERGENCE_PARAMS,
    }


def _with_hashed_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
    )
    return hasher.transform(df)
