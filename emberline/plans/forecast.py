"""Fire and AQI forecasts as one plan over all cities.

The seasonal fire model reduces history to three small profile tables (per
city, per city and month, per city and day of year) and joins them to the
horizon grid, so its cost is one pass over history however many cities there
are. The model is written over a column ``as_of``, so several run dates
(a backtest) share the same plan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.features import fire_adjusted_aqi, one_year_ago
from emberline.functions.numeric import clip, positive_part, round_half_even
from emberline.functions.parsing import strip_space
from emberline.operators.daily import most_common_values
from emberline.operators.latest import latest_version
from emberline.session import checkpointed
from emberline.settings import (
    AQI_HISTORY_MONTHS, FIRE_METRICS, FIRE_MODE_COLUMNS, FORECAST_HISTORY_DAYS,
    FORECAST_HORIZON_DAYS, YOY_WINDOW_DAYS,
)

YOY_METRICS = ("incident_count", "total_acres")
_TINY_MONTH_MEAN = 1e-9
_TINY_PREVIOUS = 1e-6


def _with_runs(fire_days: DataFrame, as_of: _dt.date | Sequence[_dt.date],
               truncate: bool) -> DataFrame:
    """Attach the run date(s) as column ``as_of``; with ``truncate`` a run sees only rows up to it."""
    if isinstance(as_of, _dt.date):
        rows = fire_days.withColumn("as_of", F.lit(as_of))
    else:
        rows = fire_days.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in as_of])))
    if truncate:
        rows = rows.where(F.col("date") <= F.col("as_of"))
    return rows


def _metric_values(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return rows.withColumns({m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in metrics})


def forecast_history(rows: DataFrame, days: int = FORECAST_HISTORY_DAYS) -> DataFrame:
    """``as_of - days <= date <= as_of``."""
    return rows.where(F.col("date").between(F.date_sub(F.col("as_of"), days), F.col("as_of")))


def _in_window(end: Column, days: int) -> Column:
    return (F.col("date") > F.date_sub(end, days)) & (F.col("date") <= end)


def history_cells(history: DataFrame, metrics: Sequence[str] = FIRE_METRICS,
                  window: int = YOY_WINDOW_DAYS, materialize: bool = True) -> DataFrame:
    """Reduce history rows to counts and sums per run, city, month, day of year and flags.

    The flags mark the previous calendar year and the recent and year-earlier
    windows. Every profile below is a sum over these cells, so with
    ``materialize`` (a reliable checkpoint of the cells) the history is read
    and shuffled once; the cells grow with cities, not with history rows.
    """
    keys = [
        F.col("as_of"), F.col("city"), F.month("date").alias("month"),
        F.dayofyear("date").alias("day_of_year"),
        (F.year("date") == F.year("as_of") - 1).alias("prev_year"),
        _in_window(F.col("as_of"), window).alias("in_cur"),
        _in_window(one_year_ago(F.col("as_of")), window).alias("in_prevwin"),
    ]
    cells = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                       *[F.sum(m).alias(f"s_{m}") for m in metrics])
    return checkpointed(cells) if materialize else cells


def _mean(total: Column, count: Column) -> Column:
    return total / F.nullif(count, F.lit(0))


def month_profiles(cells: DataFrame, metrics: Sequence[str] = FIRE_METRICS) -> DataFrame:
    """Per run, city and month: all-years mean and the previous calendar year's mean."""
    prev = F.col("prev_year")
    return cells.groupBy("as_of", "city", "month").agg(
        *[_mean(F.sum(f"s_{m}"), F.sum("n")).alias(f"month_{m}") for m in metrics],
        *[_mean(F.sum(F.when(prev, F.col(f"s_{m}"))), F.sum(F.when(prev, F.col("n"))))
          .alias(f"prev_{m}") for m in metrics],
    )


def _scale(cur: Column, prev: Column) -> Column:
    return (F.when(prev > _TINY_PREVIOUS, clip(cur / prev, 0.5, 1.5))
            .when(cur > 0, F.lit(1.15)).otherwise(F.lit(1.0)))


def city_profiles(cells: DataFrame, metrics: Sequence[str] = FIRE_METRICS) -> DataFrame:
    """Per run and city: overall means, and the recent and year-earlier window means (0 if empty)."""
    def window_mean(flag: str, m: str) -> Column:
        inside = F.col(flag)
        return F.coalesce(_mean(F.sum(F.when(inside, F.col(f"s_{m}"))),
                                F.sum(F.when(inside, F.col("n")))), F.lit(0.0))
    return cells.groupBy("as_of", "city").agg(
        *[_mean(F.sum(f"s_{m}"), F.sum("n")).alias(f"overall_{m}") for m in metrics],
        *[window_mean("in_cur", m).alias(f"cur_{m}") for m in metrics],
        *[window_mean("in_prevwin", m).alias(f"prevwin_{m}") for m in metrics],
    )


def day_profiles(cells: DataFrame, months: DataFrame,
                 metrics: Sequence[str] = FIRE_METRICS) -> DataFrame:
    """Per run, city and day of year: the mean, and the mean ratio to each row's month mean.

    A row's ratio is 1 when its month mean is at most 1e-9; otherwise the
    ratios of a cell's rows add up to the cell's sum over the month mean.
    """
    rows = cells.join(months.select("as_of", "city", "month", *[f"month_{m}" for m in metrics]),
                      ["as_of", "city", "month"], "inner")
    ratio_sum = {m: F.when(F.col(f"month_{m}") <= _TINY_MONTH_MEAN, F.col("n").cast("double"))
                 .otherwise(F.col(f"s_{m}") / F.col(f"month_{m}")) for m in metrics}
    return rows.groupBy("as_of", "city", "day_of_year").agg(
        *[_mean(F.sum(f"s_{m}"), F.sum("n")).alias(f"doy_{m}") for m in metrics],
        *[_mean(F.sum(ratio_sum[m]), F.sum("n")).alias(f"rel_{m}") for m in metrics],
    )


def horizon(cities: DataFrame, days: int = FORECAST_HORIZON_DAYS) -> DataFrame:
    """One row per run, city and future day ``as_of + 1 .. as_of + days``."""
    grid = cities.select("as_of", "city", F.explode(F.sequence(F.lit(1), F.lit(days)))
                         .alias("horizon_day"))
    return grid.withColumn("date", F.date_add(F.col("as_of"), F.col("horizon_day")))


def _numeric_grid(fire_days: DataFrame, as_of, days: int, truncate: bool,
                  metrics: Sequence[str], history_days: int) -> DataFrame:
    rows = _metric_values(_with_runs(fire_days, as_of, truncate), metrics)
    cities = rows.select("as_of", "city").distinct()
    cells = history_cells(forecast_history(rows, history_days), metrics)
    months = month_profiles(cells, metrics)
    doys = day_profiles(cells, months, metrics)
    overall = city_profiles(cells, metrics)

    grid = horizon(cities, days).withColumns({
        "month": F.month("date"), "day_of_year": F.dayofyear("date")})
    grid = (grid.join(overall, ["as_of", "city"], "left")
            .join(months, ["as_of", "city", "month"], "left")
            .join(doys, ["as_of", "city", "day_of_year"], "left"))

    values = {}
    for m in metrics:
        mh = F.coalesce(F.col(f"month_{m}"), F.col(f"overall_{m}"))
        mp = F.coalesce(F.col(f"prev_{m}"), mh)
        blend = F.lit(0.55) * mp + F.lit(0.45) * mh
        db = F.coalesce(F.col(f"doy_{m}"), blend)
        rel = F.coalesce(F.col(f"rel_{m}"), F.lit(1.0))
        scale = _scale(F.coalesce(F.col(f"cur_{m}"), F.lit(0.0)),
                       F.coalesce(F.col(f"prevwin_{m}"), F.lit(0.0)))
        raw = (F.lit(0.5) * db + F.lit(0.5) * clip(rel, 0.25, 4.0) * blend) * scale
        values[m] = F.coalesce(round_half_even(positive_part(raw), 3), F.lit(0.0))
    return grid.withColumns(values)


def seasonal_forecast(fire_days: DataFrame, as_of: _dt.date | Sequence[_dt.date],
                      days: int = FORECAST_HORIZON_DAYS, truncate: bool = False,
                      metrics: Sequence[str] = FIRE_METRICS,
                      history_days: int = FORECAST_HISTORY_DAYS) -> DataFrame:
    """Numeric fire forecast per city and future day (columns ``as_of, city, date, horizon_day``, metrics).

    Cities are those with any row (with ``truncate``: any row up to the run
    date). A city with no history in the window forecasts 0.
    """
    grid = _numeric_grid(fire_days, as_of, days, truncate, metrics, history_days)
    return grid.select("as_of", "city", "date", "horizon_day", *metrics)


def yoy_scale(fire_days: DataFrame, as_of: _dt.date, metrics: Sequence[str] = YOY_METRICS,
              window: int = YOY_WINDOW_DAYS) -> DataFrame:
    """Per city: recent mean, the same window a year earlier, and their clipped ratio."""
    rows = _metric_values(_with_runs(fire_days, as_of, False), metrics)
    prof = city_profiles(history_cells(rows, metrics, window), metrics)
    out = prof.select("city", *[c for m in metrics for c in (
        F.col(f"cur_{m}").alias(f"cur_{m}"), F.col(f"prevwin_{m}").alias(f"prev_{m}"),
        _scale(F.col(f"cur_{m}"), F.col(f"prevwin_{m}")).alias(f"scale_{m}"))])
    return out


def seasonal_profiles(fire_days: DataFrame, as_of: _dt.date,
                      metrics: Sequence[str] = FIRE_METRICS,
                      history_days: int = FORECAST_HISTORY_DAYS) -> DataFrame:
    """Per city and month in the history window: month, previous-year and overall means."""
    hist = forecast_history(_metric_values(_with_runs(fire_days, as_of, False), metrics),
                            history_days)
    cells = history_cells(hist, metrics)
    months = month_profiles(cells, metrics)
    overall = city_profiles(cells, metrics)
    joined = months.join(overall, ["as_of", "city"], "inner")
    return joined.select("city", "month", *[c for m in metrics for c in
                                            (f"month_{m}", f"prev_{m}", f"overall_{m}")])


def relative_day_shape(fire_days: DataFrame, as_of: _dt.date,
                       metrics: Sequence[str] = FIRE_METRICS,
                       history_days: int = FORECAST_HISTORY_DAYS) -> DataFrame:
    """Per city and day of year in the history window: mean and mean ratio to the month mean."""
    hist = forecast_history(_metric_values(_with_runs(fire_days, as_of, False), metrics),
                            history_days)
    cells = history_cells(hist, metrics)
    doys = day_profiles(cells, month_profiles(cells, metrics), metrics)
    return doys.select("city", "day_of_year",
                       *[c for m in metrics for c in (f"doy_{m}", f"rel_{m}")])


# ------------------------------------------------------------- categorical


def mode_profiles(fire_days: DataFrame, cols: Sequence[str] = FIRE_MODE_COLUMNS):
    """Per city and month the modes (with a presence marker), and per city the overall modes."""
    by_month = most_common_values(fire_days.withColumn("month", F.month("date")), ["city", "month"],
                                  {f"month_{c}": c for c in cols}).withColumn("_month_seen", F.lit(True))
    overall = most_common_values(fire_days, ["city"], {f"all_{c}": c for c in cols})
    return by_month, overall


def _attach_modes(grid: DataFrame, fire_days: DataFrame, cols: Sequence[str]) -> DataFrame:
    by_month, overall = mode_profiles(fire_days, cols)
    joined = grid.join(by_month, ["city", "month"], "left").join(overall, "city", "left")
    # A month with rows keeps its (possibly NULL) mode; only a month without rows falls back.
    return joined.withColumns({
        c: F.when(F.col("_month_seen"), F.col(f"month_{c}")).otherwise(F.col(f"all_{c}"))
        for c in cols})


def categorical_forecast(fire_days: DataFrame, as_of: _dt.date,
                         days: int = FORECAST_HORIZON_DAYS,
                         cols: Sequence[str] = FIRE_MODE_COLUMNS) -> DataFrame:
    """Per city and future day, the modes of the day's calendar month over all the city's rows."""
    cities = fire_days.select("city").distinct().withColumn("as_of", F.lit(as_of))
    grid = horizon(cities, days).withColumn("month", F.month("date"))
    return _attach_modes(grid, fire_days, cols).select("city", "date", *cols)


def fire_forecast(fire_days: DataFrame, as_of: _dt.date, days: int = FORECAST_HORIZON_DAYS,
                  history_days: int = FORECAST_HISTORY_DAYS) -> DataFrame:
    """The fire forecast table: numeric forecasts, monthly modes, horizon and generation date."""
    grid = _numeric_grid(fire_days, as_of, days, False, FIRE_METRICS, history_days)
    full = _attach_modes(grid, fire_days, FIRE_MODE_COLUMNS)
    return full.select(
        "date", "city", *FIRE_METRICS, *FIRE_MODE_COLUMNS,
        F.lit(True).alias("is_forecast"), F.col("horizon_day").cast("int").alias("horizon_day"),
        F.col("as_of").alias("forecast_generated_at"))


def actual_and_forecast(fire_days: DataFrame, forecast: DataFrame) -> DataFrame:
    """Stored actuals (``is_forecast`` false, horizon 0) followed by the forecast rows."""
    actual = fire_days.select(
        "date", "city", F.col("incident_count").cast("double").alias("incident_count"),
        "total_acres", "avg_acres", "max_acres", *FIRE_MODE_COLUMNS,
        F.lit(False).alias("is_forecast"), F.lit(0).alias("horizon_day"),
        F.lit(None).cast("date").alias("forecast_generated_at"))
    return actual.unionByName(forecast.select(*actual.columns))


def backtest(fire_days: DataFrame, cutoffs: Sequence[_dt.date], days: int = 30) -> DataFrame:
    """Forecast error per city and cutoff: the next ``days`` days against actuals.

    Each cutoff sees only rows up to it. Actual city-days are averaged over
    repeats (NULL as 0); forecast days without an actual row are skipped.
    """
    fc = seasonal_forecast(fire_days, list(cutoffs), days=days, truncate=True,
                           metrics=YOY_METRICS)
    actual = _metric_values(fire_days, YOY_METRICS).groupBy("city", "date").agg(
        *[F.avg(m).alias(f"actual_{m}") for m in YOY_METRICS])
    joined = fc.join(actual, ["city", "date"], "inner")
    return joined.groupBy("city", F.col("as_of").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(F.abs(F.col(m) - F.col(f"actual_{m}"))).alias(f"mae_{m}") for m in YOY_METRICS])


# --------------------------------------------------------------------- AQI

WEATHER_INPUTS = (("wind_speed_10m_max", "wind", 0.5), ("temp_mean", "temp", 0.3),
                  ("precipitation_sum", "precip", 0.2))


def aqi_history(aqi_days: DataFrame, weather_days: DataFrame, as_of: _dt.date,
                months: int = AQI_HISTORY_MONTHS) -> DataFrame:
    """AQI rows since ``as_of - months`` (no upper bound) with that day's weather (left join)."""
    since = F.add_months(F.lit(as_of), -months)
    aqi = aqi_days.where(F.col("aqi").isNotNull() & (F.col("date") >= since)) \
        .select("date", "city", "parameter", "aqi")
    weather = weather_days.where(F.col("date") >= since).select(
        "date", "city", *[c for c, _, _ in WEATHER_INPUTS])
    return aqi.join(weather, ["date", "city"], "left")


def aqi_profile(history: DataFrame) -> DataFrame:
    """Per city and trimmed pollutant: counts and sums from which every part of the AQI forecast follows.

    Written once as a checkpoint of one row per city and pollutant, so the AQI and
    weather tables are joined once however many parts read the profile.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("aqi").alias("aqi")]
    for c, short, _ in WEATHER_INPUTS:
        aggs += [F.sum(c).alias(short), F.count(c).alias(f"{short}_n"), F.min(c).alias(f"{short}_min"),
                 F.max(c).alias(f"{short}_max")]
    return checkpointed(history.groupBy("city", strip_space(F.col("parameter")).alias("parameter"))
                        .agg(*aggs))


def scaling_bounds(profile: DataFrame) -> DataFrame:
    """One row: per weather column the fill value (mean) and bounds, plus the history's row count.

    Filling NULLs with the mean cannot move the bounds, so they are the plain
    minimum and maximum.
    """
    aggs = [F.coalesce(F.sum("n"), F.lit(0)).alias("history_rows")]
    for c, short, _ in WEATHER_INPUTS:
        aggs += [_mean(F.sum(short), F.sum(f"{short}_n")).alias(f"{c}__fill"),
                 F.min(f"{short}_min").alias(f"{c}__min"), F.max(f"{short}_max").alias(f"{c}__max")]
    return profile.agg(*aggs)


def scaling_bounds_rows(profile: DataFrame) -> DataFrame:
    """The bounds as one row per weather column."""
    b = scaling_bounds(profile)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__fill").alias("fill_value"),
        F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
        (F.col(f"{c}__fill").isNull() | (F.col(f"{c}__min") == F.col(f"{c}__max")))
        .alias("degenerate")) for c, _, _ in WEATHER_INPUTS]))
    return b.select(rows.alias("r")).select("r.*")


def _bounds_scalars(profile: DataFrame) -> dict:
    """The single row of :func:`scaling_bounds`, as Python values."""
    return scaling_bounds(profile).first().asDict()


def city_weather_factor(profile: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Per city: mean scaled wind, temperature and precipitation and both factor forms.

    Missing values count as the column's mean. A degenerate column (all NULL or
    constant) scales to 0; the simple factor is 0 for every city when any column
    is degenerate.
    """
    b = bounds or _bounds_scalars(profile)
    scaled, degenerate = {}, False
    for c, short, _ in WEATHER_INPUTS:
        fill, lo, hi = b[f"{c}__fill"], b[f"{c}__min"], b[f"{c}__max"]
        if fill is None or lo == hi:
            scaled[short], degenerate = F.lit(0.0), True
        else:
            n = F.sum("n")
            filled = F.coalesce(F.sum(short), F.lit(0.0)) + (n - F.sum(f"{short}_n")) * F.lit(fill)
            scaled[short] = (filled / n - F.lit(lo)) / F.lit(hi - lo)
    per_city = profile.groupBy("city").agg(*[v.alias(k) for k, v in scaled.items()])
    guarded = (F.lit(0.5) * F.col("wind") + F.lit(0.3) * F.col("temp")
               + F.lit(0.2) * (F.lit(1.0) - F.col("precip")))
    simple = F.lit(0.0) if degenerate else guarded
    return per_city.select("city", "wind", "temp", "precip", guarded.alias("factor_guarded"),
                           simple.alias("factor_simple"))


def base_aqi(profile: DataFrame) -> DataFrame:
    """Per city: number of history rows and their mean AQI."""
    return profile.groupBy("city").agg(F.sum("n").alias("history_rows"),
                                       _mean(F.sum("aqi"), F.sum("n")).alias("base_aqi"))


def dominant_pollutant(profile: DataFrame) -> DataFrame:
    """Per city: the pollutant with the highest mean AQI (smallest name on a tie), NULL without any."""
    mean = F.col("aqi") / F.col("n")
    best = F.struct((-mean).alias("k"), F.col("parameter"))
    return profile.groupBy("city").agg(F.min(F.when(F.col("parameter").isNotNull(), best)).alias("b")) \
        .select("city", F.col("b.parameter").alias("parameter"), (-F.col("b.k")).alias("mean_aqi"))


def latest_fire_forecast(runs: DataFrame) -> DataFrame:
    """Per (city, date), the row of the newest run."""
    return latest_version(runs, ["city", "date"], "forecast_generated_at")


def latest_aqi_forecast(runs: DataFrame) -> DataFrame:
    """Per (city, date, parameter), NULL a value, the row of the newest run."""
    return latest_version(runs, ["city", "date", "parameter"], "forecast_generated_at")


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def aqi_forecast_simple(aqi_days: DataFrame, weather_days: DataFrame,
                        fire_forecast_rows: DataFrame, as_of: _dt.date) -> DataFrame:
    """Base AQI plus weather-weighted fire impact; no defaults and no clamping."""
    profile = aqi_profile(aqi_history(aqi_days, weather_days, as_of))
    bounds = _bounds_scalars(profile)
    fire = fire_forecast_rows.select("date", "city", "incident_count", "total_acres")
    if not bounds["history_rows"]:
        fire = _empty_like(fire)
    factor = city_weather_factor(profile, bounds).select("city", "factor_simple")
    base = base_aqi(profile).select("city", "base_aqi")
    rows = fire.join(base, "city", "left").join(factor, "city", "left")
    aqi = fire_adjusted_aqi(F.col("base_aqi"), F.col("incident_count"), F.col("total_acres"),
                            F.col("factor_simple"))
    return rows.select("date", "city", round_half_even(aqi, 2).alias("aqi"),
                       F.lit(True).alias("is_forecast"),
                       F.lit(as_of).alias("forecast_generated_at"))


def aqi_forecast_with_pollutant(aqi_days: DataFrame, weather_days: DataFrame,
                                fire_forecast_rows: DataFrame, as_of: _dt.date,
                                default_base: float = 50.0) -> DataFrame:
    """Guarded AQI forecast clamped to 0..500, with each city's dominant pollutant."""
    profile = aqi_profile(aqi_history(aqi_days, weather_days, as_of))
    bounds = _bounds_scalars(profile)
    fire = fire_forecast_rows.select("date", "city", "incident_count", "total_acres")
    if not bounds["history_rows"]:
        fire = _empty_like(fire)
    factor = city_weather_factor(profile, bounds).select("city", "factor_guarded")
    base = base_aqi(profile).select("city", "base_aqi")
    pollutant = dominant_pollutant(profile).select("city", "parameter")
    rows = (fire.join(base, "city", "left").join(factor, "city", "left")
            .join(pollutant, "city", "left"))
    aqi = fire_adjusted_aqi(F.coalesce(F.col("base_aqi"), F.lit(default_base)),
                            F.coalesce(F.col("incident_count"), F.lit(0.0)),
                            F.coalesce(F.col("total_acres"), F.lit(0.0)),
                            F.col("factor_guarded"))
    return rows.select("date", "city", round_half_even(clip(aqi, 0.0, 500.0), 2).alias("aqi"),
                       "parameter", F.lit(True).alias("is_forecast"),
                       F.lit(as_of).alias("forecast_generated_at"))


# ------------------------------------------------------- forecast run error


def fire_forecast_run_error(runs: DataFrame, fire_days: DataFrame) -> DataFrame:
    """Error of each stored fire forecast run on the days whose actuals have landed.

    Per run and city-day the forecast is the mean of the run's distinct rows
    and the actual the mean of the stored rows (NULL as 0). One row per city
    and run with at least one compared day: days, mean absolute error of the
    incident count and acreage, and the mean acreage bias (forecast - actual).
    """
    fc_days = _metric_values(runs.distinct(), YOY_METRICS).groupBy(
        "city", "forecast_generated_at", "date").agg(
        *[F.avg(m).alias(f"f_{m}") for m in YOY_METRICS])
    actual = _metric_values(fire_days, YOY_METRICS).groupBy("city", "date").agg(
        *[F.avg(m).alias(f"a_{m}") for m in YOY_METRICS])
    joined = fc_days.join(actual, ["city", "date"], "inner")
    return joined.groupBy("city", "forecast_generated_at").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(F.abs(F.col(f"f_{m}") - F.col(f"a_{m}"))).alias(f"mae_{m}") for m in YOY_METRICS],
        F.avg(F.col("f_total_acres") - F.col("a_total_acres")).alias("bias_total_acres"),
    )


def aqi_forecast_run_error(runs: DataFrame, aqi_days: DataFrame) -> DataFrame:
    """Error of each stored AQI forecast run against the landed daily AQI.

    A day's AQI is its highest pollutant value: the maximum non-NULL forecast
    over the run's pollutants, and the maximum stored reading of the city-day.
    One row per city and run with at least one compared day: days, mean
    absolute error and mean bias (forecast - actual).
    """
    fc_days = runs.where(F.col("aqi").isNotNull()).groupBy(
        "city", "forecast_generated_at", "date").agg(F.max("aqi").alias("f_aqi"))
    actual = aqi_days.where(F.col("aqi").isNotNull()).groupBy("city", "date").agg(
        F.max("aqi").alias("a_aqi"))
    joined = fc_days.join(actual, ["city", "date"], "inner")
    return joined.groupBy("city", "forecast_generated_at").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("f_aqi") - F.col("a_aqi"))).alias("mae_aqi"),
        F.avg(F.col("f_aqi") - F.col("a_aqi")).alias("bias_aqi"),
    )
