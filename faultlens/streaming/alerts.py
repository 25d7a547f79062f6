"""Streaming failure notifications: score arriving drive-health frames with a fitted model.

The model is fitted in batch (multinomial naive Bayes on the labelled history,
as in the hold-out forecast); scoring a stream of frames is stateless, so each
micro-batch is a projection: complete frames are assembled into the indicator
vector, scored, and frames predicted to fail within the horizon are appended
to the notification table with the failure probability.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators.drive import INDICATORS
from faultlens.plans.forecast import assemble, drive_training_table
from faultlens.sources.tables import DRIVE_FRAMES_SCHEMA


def fit_failure_model(frames: DataFrame, horizon: float = 168.0, smoothing: float = 0.7) -> NaiveBayesModel:
    table = drive_training_table(frames, horizon)
    return NaiveBayes(modelType="multinomial", smoothing=smoothing, predictionCol="predicted").fit(table)


def alerts(frames: DataFrame, model: NaiveBayesModel, horizon: float = 168.0) -> DataFrame:
    """Frames predicted to fail within the horizon, one notification each (works on streams).

    A frame that is delivered again isn't alerted again; a stream keeps the keys of alerted frames for that.
    """
    complete = F.lit(True)
    for c in INDICATORS:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(assemble(frames.where(complete), INDICATORS))
    return (scored.where(F.col("predicted") == 1.0).dropDuplicates(["serial", "frame"])
                  .select("serial", "frame", "hours",
                          F.get(vector_to_array("probability"), 1).alias("failure_probability"),
                          F.format_string("drive %s may fail within %.0f hours (frame %.0f)",
                                          F.col("serial"), F.lit(horizon), F.col("frame")).alias("message")))


def run_alert_stream(spark: SparkSession, source: str, model: NaiveBayesModel, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Score the available frame files of the ``source`` folder, append alerts, then stop."""
    reader = spark.readStream.schema(DRIVE_FRAMES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    query = (alerts(reader.load(source), model).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
