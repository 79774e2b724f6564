"""Bias correction of modelled wave heights using observations.

The model is a least-squares linear regression of observed on modelled height, the standard
hindcast calibration. It is fitted in a single aggregation and stored as a one-row table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.plans.scratch import materialize, staging
from shoalmesh.sources.formats import write_csv, write_parquet

_MODEL_TABLE = "correction_model"


def train_correction(pairs: DataFrame, model_folder: str) -> None:
    """Regress hs_obs on hs and save the model, using the identity if the fit is undefined."""
    has_variance = F.min("hs") < F.max("hs")
    model = pairs.agg(
        F.when(has_variance, F.regr_intercept("hs_obs", "hs"))
        .otherwise(0.0)
        .alias("intercept"),
        F.when(has_variance, F.regr_slope("hs_obs", "hs"))
        .otherwise(1.0)
        .alias("slope"),
        F.count("*").alias("n_pairs"),
    )
    write_parquet(model, model_folder, _MODEL_TABLE)


def apply_correction(df: DataFrame, model_folder: str) -> DataFrame:
    """Add `corrected_hs` using the saved model, clipping negative values to zero."""
    model = df.sparkSession.read.parquet(f"{model_folder}/{_MODEL_TABLE}").first()
    corrected = F.greatest(F.col("hs") * model.slope + model.intercept, F.lit(0.0))
    return df.withColumn("corrected_hs", corrected)


def train_and_evaluate(
    pairs: DataFrame, cutoff: datetime, output_folder: str
) -> DataFrame:
    """Train on pairs observed before `cutoff`, then write and return the corrected holdout pairs.

    Also writes correction_report, with the holdout RMSE before and after correction.
    """
    with staging(pairs.sparkSession):
        pairs, is_holdout = materialize(pairs), F.col("observed_at") >= cutoff
        train_correction(pairs.where(~is_holdout), output_folder)
        corrected = apply_correction(pairs.where(is_holdout), output_folder)
        corrected = write_parquet(corrected, output_folder, "corrected_pairs")
    metrics = corrected.selectExpr(
        "count(*) AS n_pairs",
        "sqrt(avg(pow(hs - hs_obs, 2))) AS rmse_before",
        "sqrt(avg(pow(corrected_hs - hs_obs, 2))) AS rmse_after",
    )
    write_csv(metrics, output_folder, "correction_report")
    return corrected
