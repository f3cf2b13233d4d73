"""Streaming aggregation of prediction error metrics per model and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.evaluation.prediction_metrics import (
    compute_error_metrics,
    filter_valid_predictions,
)
from matinee.functions.numeric import utc_date
from matinee.sources.versions import KeyedTable
from matinee.streaming.base import StreamJob

_DAILY_KEYS = ["model_name", "scored_date"]


class DailyAccuracyStream(StreamJob):
    """Maintains RMSE and MAE per model and UTC day. The streaming state is one small row per model and day."""

    source_table = "prediction_log"
    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        schema = "model_name string, scored_date date, scored_rows bigint, rmse_value double, mae_value double"
        self._days = KeyedTable(
            spark, f"{state_dir}/daily_accuracy", schema, _DAILY_KEYS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_predictions(stream_df).withColumn(
            "scored_date", utc_date(F.unix_seconds("scored_at"))
        )
        return compute_error_metrics(valid_df, _DAILY_KEYS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()
