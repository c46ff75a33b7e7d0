"""Backtesting of cleaning against injected faults of known magnitude and duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    pmod,
    when,
)

from loadloom.functions.clock import DAY_HOURS, floor_div
from loadloom.operators.hourly import HOUR, LOAD, hour_of_day
from loadloom.operators.repair import (
    VALID_VALUE_COL,
    REPAIRED_VALUE_COL,
    add_repair_columns,
)
from loadloom.operators.spikes import CLEANING_RULE, SpikeRule
from loadloom.series import CODE_COL, SeriesSpec
from loadloom.session import stage

# Fault magnitudes as percentages of the true load, assigned to days round-robin: a dropout, a dip and three spikes.
FAULT_PERCENTS = (0, 25, 150, 200, 1_000)
MAX_FAULT_HOURS = 3


def backtest_cleaning(
    hourly_df: DataFrame, rule: SpikeRule = CLEANING_RULE
) -> DataFrame:
    """Inject one fault per day, repair the series, and report errors by fault magnitude and duration.

    The hourly loads serve as ground truth. Unmodified loads are reported as ``factor_pct`` 100 with
    ``run_hours`` 0, which shows the false positives.
    """
    day = floor_div(col(HOUR), DAY_HOURS)
    start_hour = pmod(day, lit(DAY_HOURS - MAX_FAULT_HOURS + 1))
    duration = 1 + pmod(day, lit(MAX_FAULT_HOURS))
    is_faulty = hour_of_day().between(start_hour, start_hour + duration - 1)
    factor_pct = when(
        is_faulty, get(lit(list(FAULT_PERCENTS)), pmod(day, lit(len(FAULT_PERCENTS))))
    ).otherwise(100)
    injected_df = stage(hourly_df, "true-loads").withColumns(
        {
            "factor_pct": factor_pct,
            "run_hours": when(is_faulty, duration).otherwise(0),
            "faulty": col(LOAD) * (factor_pct / 100),
        }
    )
    repaired_df = add_repair_columns(
        injected_df, rule, SeriesSpec((CODE_COL,), HOUR, "faulty", tiebreak=None)
    )
    return repaired_df.groupBy("factor_pct", "run_hours").agg(
        count("*").alias("hours"),
        count_if(isnull(VALID_VALUE_COL)).alias("replaced"),
        avg(F.abs(col("faulty") - col(LOAD))).alias("mae_before"),
        avg(F.abs(col(REPAIRED_VALUE_COL) - col(LOAD))).alias("mae_after"),
    )
