"""Fit how strongly fires raise a city's AQI, to hold against the forecast's fixed weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The AQI forecast adds this much per incident and per acre.
PER_INCIDENT, PER_ACRE = 2.0, 0.02
#: Incident counts and acreage whose squared correlation is nearer to 1 than this count as proportional.
LEAST_SPREAD = 1e-10


def fire_aqi_observations(aqi_days: DataFrame, fire_days: DataFrame) -> DataFrame:
    """Each stored fire day with that day's highest AQI; missing fire values count as 0."""
    aqi = aqi_days.where(F.col("aqi").isNotNull()).groupBy("city", "date").agg(F.max("aqi").alias("aqi"))
    zero = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    return fire_days.select("city", "date", zero("incident_count"), zero("total_acres")).join(
        aqi, ["city", "date"]).select("city", "aqi", "incident_count", "total_acres")


def fire_aqi_calibration(observations: DataFrame) -> DataFrame:
    """Per city the least-squares weights of ``aqi`` on incident count and acreage, and both mean errors.

    Variances and covariances are summed up in one aggregation, which Spark merges
    across tasks however many rows a city has; two equations then give the weights.
    They are NULL where several sets of weights fit equally well: with constant or
    proportional fire values, or too few days. ``observations`` is read twice.
    """
    x, y, z = "incident_count", "total_acres", "aqi"
    sums = observations.groupBy("city").agg(
        F.count("*").alias("days"), *[F.avg(c).alias(f"mean_{c}") for c in (x, y, z)],
        F.var_pop(x).alias("xx"), F.var_pop(y).alias("yy"), F.covar_pop(x, y).alias("xy"),
        F.covar_pop(x, z).alias("xz"), F.covar_pop(y, z).alias("yz"))
    spread = F.expr("xx * yy - xy * xy")
    unique = (F.col("xx") > 0) & (F.col("yy") > 0) & (spread > LEAST_SPREAD * F.col("xx") * F.col("yy"))
    weights = (sums.withColumns({"aqi_per_incident": F.when(unique, F.expr("xz * yy - yz * xy") / spread),
                                 "aqi_per_acre": F.when(unique, F.expr("yz * xx - xz * xy") / spread)})
               .withColumn("base_aqi", F.expr(f"mean_{z} - aqi_per_incident * mean_{x} - aqi_per_acre * mean_{y}"))
               .select("city", "days", "base_aqi", "aqi_per_incident", "aqi_per_acre", f"mean_{z}"))
    error = lambda base, per_incident, per_acre: F.avg(F.abs(
        F.col(z) - base - per_incident * F.col(x) - per_acre * F.col(y)))
    errors = observations.join(weights, "city").groupBy("city").agg(
        error(F.col("base_aqi"), F.col("aqi_per_incident"), F.col("aqi_per_acre")).alias("fitted_mae"),
        error(F.col(f"mean_{z}"), F.lit(PER_INCIDENT), F.lit(PER_ACRE)).alias("fixed_mae"))
    return weights.drop(f"mean_{z}").join(errors, "city")
