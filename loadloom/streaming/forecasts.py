"""Streaming inference on the live feed with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.forecasting.day_ratios import DayRatios
from loadloom.operators.readings import get_keyed_feed_rows, measurements
from loadloom.series import VALUE_COL
from loadloom.streaming.job import StreamJob

# Subfolder of the job folder where `DayRatios.train` must save the model before the job is created.
MODEL_DIR = "model"


class LiveForecasts(StreamJob):
    """Appends a day-ahead forecast for each valid feed row on arrival. Forecasts are never updated."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model = DayRatios.load(spark, f"{folder}/{MODEL_DIR}")
        schema = "row_id bigint, country_code string, target_time timestamp_ntz, baseline double, forecast double"
        self.forecasts = self.declare("forecasts", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = self.model.forecast(measurements(get_keyed_feed_rows(batch_df)))
        self.forecasts.upsert(
            forecasts_df.withColumnRenamed(VALUE_COL, "baseline"), batch_id
        )

    def read(self) -> DataFrame:
        return self.forecasts.read()
