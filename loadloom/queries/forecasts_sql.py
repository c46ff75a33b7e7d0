"""DuckDB SQL reference implementations of the queries in ``forecasts`` that do not fit a model."""

from loadloom.queries.analytics_sql import CLOCK_TRUE_FEATURES

NAIVE_FORECAST_BACKTEST = f"""
SELECT country_code, lag_hours, count(*) AS tested, avg(abs(guess - load_value)) AS mae,
       sqrt(avg((guess - load_value) ** 2)) AS rmse,
       sum(abs(guess - load_value)) / nullif(sum(abs(load_value)), 0) AS wape
FROM (SELECT *, unnest([1, 24, 168]) AS lag_hours, unnest([lag_1h, lag_24h, lag_168h]) AS guess
      FROM ({CLOCK_TRUE_FEATURES}) WHERE lag_1h + lag_24h + lag_168h IS NOT NULL)
GROUP BY ALL"""
