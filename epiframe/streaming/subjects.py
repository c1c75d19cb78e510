"""Score new subjects as they arrive with a risk model that an earlier run saved."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from epiframe.operators.encoding import FeatureSpec
from epiframe.operators.logistic import score_subjects
from epiframe.schema import SUBJECT_SCHEMA
from epiframe.streaming.sinks import write_batch

SCORE_SCHEMA = "subject_id long, status string, probability double"


def stream_subject_scores(
    spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str,
    spec: FeatureSpec = FeatureSpec(), max_files: int | None = None,
) -> None:
    """Score the subjects in Parquet files under ``source`` that no earlier run has scored, then stop.

    The model is only loaded, never fitted.  Subjects with a missing predictor or a level unknown to the
    model are written as ``unscored`` and stop nothing.  A restart goes on where the checkpoint
    stands; a micro-batch that is repeated replaces its own scores.
    """
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(SUBJECT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def score(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_subjects(model, batch, spec), batch_id, output)

    query = (
        reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(score).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_subject_scores(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(output).select("subject_id", "status", "probability")
