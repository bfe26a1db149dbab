"""Dashboard labels: status, chart bands, gauge zones and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts shown by the dashboard: the overspeed suffix means "speeding"
# and the normal message means "driving normally".
OVERSPEED = "overspeed"
NORMAL = "normal"
OVERSPEED_SUFFIX = " 超速"
NORMAL_MESSAGE = "正常行驶"
# Prefix of a vehicle's display label ("vehicle-").
VEHICLE_LABEL_PREFIX = "车辆-"

# Speed chart bands, as (label, lower bound exclusive, upper bound inclusive).
CHART_BANDS = (("(80,100]", 80.0, 100.0), ("(100,120]", 100.0, 120.0))
# Gauge dial: 120 km/h full scale, red above 0.8 of it.
GAUGE_MAX = 120.0
GAUGE_RED_FRACTION = 0.8


def status(speed: Column, limit: float = 100.0) -> Column:
    return F.when(speed > F.lit(limit), F.lit(OVERSPEED)).otherwise(F.lit(NORMAL))


def band(speed: Column, bands=CHART_BANDS) -> Column:
    """Label of the first ``(lo, hi]`` band holding ``speed``, else null."""
    expr = None
    for label, lo, hi in bands:
        cond = (speed > F.lit(lo)) & (speed <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def gauge_zone(speed: Column, dial_max: float = GAUGE_MAX,
               red_fraction: float = GAUGE_RED_FRACTION) -> Column:
    split = dial_max * red_fraction
    return F.when(speed > F.lit(split), F.lit("red")).when(speed <= F.lit(split), F.lit("green"))


def vehicle_label(car_id: Column) -> Column:
    """Prefix plus the id with its first ``car`` removed (case-sensitive)."""
    pos = F.instr(car_id, "car")
    stripped = F.when(pos > 0, F.concat(F.substr(car_id, F.lit(1), pos - 1),
                                         F.substr(car_id, pos + 3)))
    return F.concat(F.lit(VEHICLE_LABEL_PREFIX), F.coalesce(stripped, car_id))
