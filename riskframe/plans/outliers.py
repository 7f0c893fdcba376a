"""Jobs that summarize, list and clip outliers using the interquartile range (IQR) rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.features import valid_days_employed
from riskframe.operators.outliers import Fences, approx_box_figures, box_figures
from riskframe.schema import FEATURES, NUMERIC_ATTRIBUTES
from riskframe.sources.tables import read_table

MEASUREMENT_ATTRIBUTES = tuple(
    name for name in NUMERIC_ATTRIBUTES if not name.startswith("flag_")
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences, whiskers and outlier counts per numeric attribute."""
    return box_figures(read_table(spark, data_dir, "applications"), NUMERIC_ATTRIBUTES)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics from quantile sketches, without shuffling the raw values."""
    return approx_box_figures(
        read_table(spark, data_dir, "applications"), NUMERIC_ATTRIBUTES
    )


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each encoded feature, overall and per risk level."""
    return box_figures(
        read_table(spark, data_dir, "training_samples"), FEATURES, by="risk_level"
    )


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the application values that fall outside their column's IQR fences."""
    applications = read_table(spark, data_dir, "applications")
    return Fences.fit(applications, NUMERIC_ATTRIBUTES).outliers(applications, "row_id")


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set days_employed sentinel values to null, then clip measurements to their IQR fences."""
    measurements = (
        read_table(spark, data_dir, "applications")
        .select("row_id", *MEASUREMENT_ATTRIBUTES)
        .withColumn("days_employed", valid_days_employed(F.col("days_employed")))
    )
    return Fences.fit(measurements, MEASUREMENT_ATTRIBUTES).clip(measurements)
