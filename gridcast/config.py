"""Domain constants shared by the operators.

The values below are the defaults of the forecasting workload; every operator
takes them as parameters, so other markets or signal sets only pass other values.
"""

# Market regions whose prices are forecast, in target order.
REGIONS = ("NSW", "QLD", "SA", "VIC")

# Numeric signals of an electricity dataset, and its text variant tag.
MARKET_SIGNALS = ("price", "scheduledGeneration")
MARKET_TEXT_SIGNALS = ("periodType",)

# Numeric signals of a weather dataset, in export column order, and its text signal.
WEATHER_SIGNALS = ("temperature", "rainProb", "windSpeed", "windDirection", "cloudCover", "pressure")
WEATHER_TEXT_SIGNALS = ("description",)

# Variant tag of market-forecast rows.
FORECAST_VARIANT = "Forecast"

# The nine per-series model features, in model input order.
SERIES_FEATURES = (
    "d_price",
    "scheduledGeneration",
    "d_scheduledGeneration",
    "price_Forecast",
    "d_price_Forecast",
    "scheduledGeneration_Forecast",
    "d_scheduledGeneration_Forecast",
    "hour",
    "dayofweek",
)

# Forecast horizons 1..HORIZONS, in steps of the grid.
HORIZONS = 24

# Grid step in minutes (hourly series).
STEP_MINUTES = 60

# Largest row count one fetch of a dataset may return before it is flagged.
FETCH_CAP = 10000

# Features kept for the linear models (top-k by signed correlation).
LINEAR_TOP_K = 19
