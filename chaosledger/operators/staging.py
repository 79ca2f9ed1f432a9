"""Naming runs with their application and scenario."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaosledger.schemas import STAGING_COLUMNS


def stage_enrich(raw: DataFrame, apps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Raw runs with app_name and scenario_name, NULL when an id matches no
    dimension row; names are copied as stored."""
    app_names = apps.select("app_id", "app_name")
    scen_names = scenarios.select("scenario_id", "scenario_name")
    return (raw.join(app_names, "app_id", "left").join(scen_names, "scenario_id", "left")
            .select(*STAGING_COLUMNS))


def known_ids(df: DataFrame, apps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """df with flags _app_known and _scenario_known from the dimensions."""
    a = apps.select(F.col("app_id").alias("_a"), F.lit(True).alias("_app_known"))
    s = scenarios.select(F.col("scenario_id").alias("_s"),
                         F.lit(True).alias("_scenario_known"))
    return (df.join(a, F.col("app_id") == F.col("_a"), "left")
            .join(s, F.col("scenario_id") == F.col("_s"), "left")
            .drop("_a", "_s")
            .withColumn("_app_known", F.coalesce("_app_known", F.lit(False)))
            .withColumn("_scenario_known", F.coalesce("_scenario_known", F.lit(False))))
