"""Weather groups for daily use: of cleaned readings, of whole stations, kept current by month, and used to fill gaps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmeans.functions.distance import ScaledDifference
from sparkmeans.jobs.common import ORDER, READINGS, TEMPERATURE, WEATHER, input_path, lines, read_at_of, station_of
from sparkmeans.operators.cleaning import clean_lines, known_value
from sparkmeans.operators.features import all_present, line_features, valid_line_points, vector_of
from sparkmeans.operators.percentiles import exact_medians
from sparkmeans.operators.rows import keep_where
from sparkmeans.plans.fit import ClusterModel, fit, label
from sparkmeans.plans.labelled_files import cluster_lines, label_new_lines
from sparkmeans.plans.refresh import refresh_model, saved_periods
from sparkmeans.session import checkpoint_dir, fresh_folder, job_output
from sparkmeans.sources.models import centers_frame
from sparkmeans.sources.versions import read_current, write_version

# What temperature (degrees), humidity (percent) and pressure (hPa) can be, in the order of WEATHER.
POSSIBLE = [(-60.0, 60.0), (0.0, 100.0), (800.0, 1100.0)]
MEASURES = ["temp_c", "humidity_pct", "pressure_hpa"]
LATER_FILES_SINCE = datetime(2026, 11, 1, tzinfo=timezone.utc)


# ----------------------------------------------------------------------------- cleaned readings

def cluster_clean_lines(readings: DataFrame, k: int, output: str) -> DataFrame:
    """Cluster cleaned readings with each field measured in its own standard deviations.

    Tables below ``output``: ``labelled``, ``removed`` with the reasons, and ``model`` with the deviations.
    """
    spark = readings.sparkSession
    kept, removed, names = clean_lines(readings, WEATHER, POSSIBLE)
    write_version(removed, output + "/removed")
    spread = tuple(s or 0.0 for s in kept.agg(*[F.stddev_pop(n) for n in names]).first())
    metric = ScaledDifference(spread)
    model = fit(kept, names, k, ORDER, metric=metric)
    write_version(centers_frame(spark, model.centers).withColumn("deviations", F.lit(list(spread))), output + "/model")
    write_version(label(kept, names, model, metric=metric).select(*ORDER, "line", "cluster_id"), output + "/labelled")
    return read_current(spark, output + "/labelled")


def cluster_clean_readings_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster readings (k = 5) without sentinels, shifted fields and re-sent lines, and whatever their units."""
    return cluster_clean_lines(lines(spark, tables_dir), 5, job_output(spark, "cluster_clean_readings_nd", tables_dir))


# ----------------------------------------------------------------------------- stations

def station_profiles(readings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each station's exact median temperature, humidity and pressure; stations without one of them are left out."""
    checkpoint_dir(readings.sparkSession)
    parsed, names = line_features(readings, WEATHER)
    fields = F.inline(F.array(*[F.struct(F.lit(i).alias("field"), F.col(n).alias("value")) for i, n in enumerate(names)]))
    values = parsed.select(station_of().alias("station_id"), fields).where("value IS NOT NULL")
    counts = values.groupBy("station_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    medians = exact_medians(counts, ["station_id", "field"], "value", "n")
    wide = medians.groupBy("station_id").agg(*[F.max(F.when(F.col("field") == i, F.col("median"))).alias(n) for i, n in enumerate(names)])
    return wide.where(all_present(names)).checkpoint(), names


def group_stations(readings: DataFrame, k: int) -> DataFrame:
    """``(station_id, profile, cluster_id)``; a busy station weighs no more in the fit than a quiet one."""
    profiles, names = station_profiles(readings)
    model = fit(profiles, names, k, ["station_id"])
    return label(profiles, names, model).select("station_id", vector_of(names).alias("profile"), "cluster_id")


def cluster_stations_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group whole stations (k = 4) by their typical weather."""
    return group_stations(lines(spark, tables_dir), 4)


def sensor_drift(readings: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each station's daily mean temperature lies from its group's, and how that changes in 30 days.

    ``groups`` holds ``(station_id, cluster_id)``.  The group's mean for a day leaves the station itself out.  Days
    are aggregated first, so a station with many readings costs no more than its days afterwards.
    """
    parsed, (temperature,) = line_features(readings, TEMPERATURE)
    timed = parsed.select(*ORDER, station_of().alias("station_id"), read_at_of().alias("read_at"), known_value(temperature, *POSSIBLE[0]).alias("t"))
    usable = keep_where(timed, F.col("read_at").isNotNull() & F.col("t").isNotNull())
    once = usable.groupBy("station_id", "read_at").agg(F.min(F.struct(*ORDER, "t")).alias("first"))
    day = F.floor(F.unix_seconds("read_at") / 86_400)
    days = once.groupBy("station_id", day.alias("day")).agg(F.avg("first.t").alias("value")).join(groups.select("station_id", "cluster_id"), "station_id")
    totals = days.groupBy("cluster_id", "day").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("stations")).where("stations > 1")
    peers = (F.col("total") - F.col("value")) / (F.col("stations") - 1)
    offsets = days.join(totals, ["cluster_id", "day"]).select("station_id", "cluster_id", "day", (F.col("value") - peers).alias("offset"))
    found = offsets.groupBy("station_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("days"), F.avg("offset").alias("mean_offset"), (F.regr_slope("offset", "day") * 30).alias("drift")
    )
    rounded = [F.when(F.abs(c) < 1e-6, 0.0).otherwise(F.col(c)).alias(c) for c in ("mean_offset", "drift")]
    return found.select("station_id", "cluster_id", "days", *rounded)


def station_sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose thermometer drifts away from stations with similar weather."""
    readings = lines(spark, tables_dir)
    return sensor_drift(readings, group_stations(readings, 4))


# ----------------------------------------------------------------------------- models over time

def months_of(readings: DataFrame) -> list[datetime]:
    """The first moments (UTC) of the months in which files arrived, in order."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86_400).cast("int"))
    months = readings.select(F.trunc(day, "month").alias("month")).distinct().collect()  # one row per month
    return [datetime(m.year, m.month, 1, tzinfo=timezone.utc) for m in sorted(r["month"] for r in months)]


def refresh_by_month(readings: DataFrame, k: int, store_path: str) -> DataFrame:
    """Carry a weather model from month to month; each month reads only the lines that arrived in it."""
    for start in months_of(readings):
        end = start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
        own = readings.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))
        points, names = valid_line_points(own, WEATHER)
        refresh_model(points, names, k, ORDER, store_path, f"{start:%Y-%m}")
    return saved_periods(readings.sparkSession, store_path).withColumnRenamed("period", "month")


def refresh_model_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather model (k = 5) of every month, each fitted from the month before."""
    return refresh_by_month(lines(spark, tables_dir), 5, fresh_folder(spark, "refresh_model_monthly"))


def label_new_files_nd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a weather model (k = 5) on the files that arrived before November, then label the later ones with it."""
    out, readings, source = job_output(spark, "label_new_files_nd", tables_dir), lines(spark, tables_dir), input_path(tables_dir, READINGS)
    later = F.col("arrived_at") >= F.lit(LATER_FILES_SINCE)
    cluster_lines(spark, readings.where(~later), WEATHER, 5, out + "/first", input_path=source)
    return label_new_lines(spark, readings.where(later), None, out + "/first_model", out + "/later", input_path=source)


# ----------------------------------------------------------------------------- gaps

def fill_gaps(readings: DataFrame, k: int) -> DataFrame:
    """Replace missing and impossible values by those of the nearest centroid, judged by the values that are known.

    The model is fitted on complete rows.  ``filled`` holds the positions of the replaced fields.  Rows
    without any known value are left out.
    """
    parsed, names = line_features(readings.select(*ORDER, "line"), WEATHER)
    known = parsed.select(*ORDER, *[known_value(n, *bounds).alias(n) for n, bounds in zip(names, POSSIBLE)])
    model: ClusterModel = fit(keep_where(known, all_present(names)), names, k, ORDER)
    some = keep_where(known, F.coalesce(*names).isNotNull()) if model.centers else known.limit(0)
    grouped = label(some, names, model, metric="known_diff")
    centers = F.create_map(*[F.lit(x) for cid, center in model.centers for x in (cid, center)]) if model.centers else F.lit(None).cast("map<int,array<double>>")
    own = F.element_at(centers, F.col("cluster_id"))
    filled = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(p)) for n, p in zip(names, WEATHER)]))
    return grouped.select(*ORDER, "cluster_id", *[F.coalesce(n, own[i]).alias(m) for i, (n, m) in enumerate(zip(names, MEASURES))], filled.alias("filled"))


def repair_readings_from_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their gaps filled from their weather group (k = 5), stored as a table."""
    output = job_output(spark, "repair_readings_from_clusters", tables_dir)
    write_version(fill_gaps(lines(spark, tables_dir), 5), output)
    return read_current(spark, output)
