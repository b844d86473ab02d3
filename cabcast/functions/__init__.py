"""Column expressions: pure ``Column -> Column`` functions, all JVM-side."""

from cabcast.functions.calendar import hour_floor, hour_of_day, iso_weekday
from cabcast.functions.forecast import (
    forecast_rain_bin,
    forecast_temperature_bin,
    local_time,
    match_key,
)
from cabcast.functions.text import (
    caption_time,
    chart_time_label,
    metric_label,
    option_time_label,
)
from cabcast.functions.trips import (
    capped_rate,
    rate_per_mile,
    rate_per_minute,
    trip_hour,
    trip_income,
)
from cabcast.functions.weather import rain_class, temperature_bin

__all__ = [
    "capped_rate", "caption_time", "chart_time_label", "forecast_rain_bin",
    "forecast_temperature_bin", "hour_floor", "hour_of_day", "iso_weekday",
    "local_time", "match_key", "metric_label", "option_time_label",
    "rain_class", "rate_per_mile", "rate_per_minute", "temperature_bin",
    "trip_hour", "trip_income",
]
