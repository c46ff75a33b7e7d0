"""In-memory pandas reference implementations shared by several tests, for small inputs only."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from loadloom.queries.shared_sql import HOURLY
from loadloom.session import create_local_df
from tests.comparing import run_sql


def load_hourly_series(data_dir: str) -> dict[str, pd.Series]:
    """Return each series' hourly loads, indexed by timestamp."""
    hourly_pdf = run_sql(
        f"SELECT * FROM {HOURLY} ORDER BY hour_start", data_dir
    ).to_pandas()
    return {
        code: group.set_index("hour_start")["y"]
        for code, group in hourly_pdf.groupby("country_code")
    }


def to_hourly_df(
    spark: SparkSession, series_by_code: dict[str, pd.Series]
) -> DataFrame:
    """Convert ``load_hourly_series`` output to a DataFrame in the format of ``aggregate_hourly_loads``."""
    rows = [
        (code, hour, load)
        for code, loads in series_by_code.items()
        for hour, load in zip(loads.index.to_numpy("datetime64[h]").astype(int), loads)
    ]
    return create_local_df(
        spark, rows, "country_code string, hour_number int, load double"
    )


def earlier(loads: pd.Series, lag_hours: int) -> pd.Series:
    """Return the loads lagged by ``lag_hours`` clock hours, aligned to the original index."""
    return loads.shift(lag_hours, freq="h").reindex(loads.index)


def compute_daily_profiles(
    series_by_code: dict[str, pd.Series],
) -> dict[tuple, np.ndarray]:
    """Return the standardized loads of each complete, non-constant day, keyed by (code, date)."""
    groups_by_code = {
        code: loads.groupby(loads.index.date) for code, loads in series_by_code.items()
    }
    daily_loads = {
        (code, day): group.to_numpy()
        for code, groups in groups_by_code.items()
        for day, group in groups
    }
    return {
        key: (values - values.mean()) / values.std()
        for key, values in daily_loads.items()
        if len(values) == 24 and np.ptp(values) > 1e-9
    }
