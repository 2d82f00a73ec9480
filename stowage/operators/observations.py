"""Weather observations decoded from the archive's fixed-width lines.

A line has 76 characters: station (6), wban (5), UTC minute (12), latitude and
longitude in thousandths of a degree (6 and 7, with sign), elevation in metres
(5); then, each after its letter, temperature T and dew point D in tenths of a
degree (5), pressure P in tenths of hPa (5), wind W as direction (3) and speed in
tenths of m/s (4), visibility V in metres (6) and a quality digit Q.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_PATTERN = (
    r"^[0-9]{6}[0-9]{5}[0-9]{12}[+-][0-9]{5}[+-][0-9]{6}[+-][0-9]{4}"
    r"T[+-][0-9]{4}D[+-][0-9]{4}P[0-9]{5}W[0-9]{3}[0-9]{4}V[0-9]{6}Q[0-9]\z"
)

OBSERVATION_COLUMNS = [
    "path", "line_no", "station", "wban", "observed_at", "latitude", "longitude", "elevation",
    "temperature", "dew_point", "pressure", "wind_direction", "wind_speed", "visibility",
]


def _integer(start: int, length: int) -> Column:
    return F.substring("line", start, length).try_cast("int")


def file_lines(files: DataFrame) -> DataFrame:
    """The lines of ``path, content`` rows: ``path, line_no, line``, counted from 1.

    Text is split at LF; an empty piece after the last LF is no line.
    """
    content = F.regexp_replace("content", r"\n\z", "")
    return files.where(F.col("content") != "").select(
        "path", F.posexplode(F.split(content, "\n", -1)).alias("_pos", "line")
    ).select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the typed observation of each ``line``.

    ``damaged`` marks a line that does not follow the format or whose time does
    not exist; its other values mean nothing.
    """
    time = [_integer(start, length) for start, length in ((12, 4), (16, 2), (18, 2), (20, 2), (22, 2))]
    observed_at = F.try_make_timestamp_ntz(*time, F.lit(0).cast("decimal(16,6)"))
    return lines.withColumns({
        "station": F.substring("line", 1, 6),
        "wban": F.substring("line", 7, 5),
        "observed_at": observed_at,
        "latitude": _integer(24, 6) / 1000,
        "longitude": _integer(30, 7) / 1000,
        "elevation": _integer(37, 5),
        "temperature": _integer(43, 5) / 10,
        "dew_point": _integer(49, 5) / 10,
        "pressure": _integer(55, 5) / 10,
        "wind_direction": _integer(61, 3),
        "wind_speed": _integer(64, 4) / 10,
        "visibility": _integer(69, 6),
        "damaged": ~F.col("line").rlike(LINE_PATTERN) | observed_at.isNull(),
    })


def station_years(lines: DataFrame) -> DataFrame:
    """Per station, wban and UTC year: counts, temperatures, pressure and wind.

    Equal lines count once, wherever they are stored. Lines are dealt by station
    and year, so removing repeats and adding up share one shuffle; a station has
    at most a line or so for each minute of a year, which bounds every group.
    """
    keys = ["station", "wban", "year"]
    good = decode_lines(lines).where(~F.col("damaged")).withColumn("year", F.year("observed_at"))
    distinct = good.select(*keys, "line").repartition(*keys).distinct()
    return (
        decode_lines(distinct)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("observations"),
            F.size(F.collect_set(F.to_date("observed_at"))).cast("bigint").alias("days"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            # whole tenths add up exactly, in any order
            F.round(F.avg(_integer(43, 5)) / 10, 6).alias("mean_temperature"),
            F.round(F.avg(_integer(55, 5)) / 10, 6).alias("mean_pressure"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def climate_anomalies(lines: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Each station's monthly mean temperature against its normal for that calendar month.

    The normal is the mean of the month's means from ``first_year`` to ``last_year``, each year
    weighing the same. Equal lines count once. A window holds one row a year, so no
    group grows with the observations.
    """
    keys = ["station", "wban", "year"]
    good = decode_lines(lines).where(~F.col("damaged")).withColumn("year", F.year("observed_at"))
    distinct = good.select(*keys, "line").repartition(*keys).distinct()
    months = (
        decode_lines(distinct)
        .groupBy(*keys, F.month("observed_at").alias("month"))
        # whole tenths add up exactly, in any order
        .agg(F.count("*").alias("observations"), (F.avg(_integer(43, 5)) / 10).alias("mean"))
    )
    same_month = Window.partitionBy("station", "wban", "month")
    counted = F.when(F.col("year").between(first_year, last_year), F.col("mean"))
    placed = months.withColumns({"normal": F.avg(counted).over(same_month), "normal_years": F.count(counted).over(same_month)})
    return placed.select(
        *keys,
        "month",
        "observations",
        F.round("mean", 6).alias("mean_temperature"),
        F.round("normal", 6).alias("normal"),
        "normal_years",
        F.round(F.col("mean") - F.col("normal"), 6).alias("anomaly"),
    )
