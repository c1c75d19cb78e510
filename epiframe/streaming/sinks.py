"""The sink of streaming jobs that write each micro-batch once.

A micro-batch goes under ``batch_id=<id>`` with overwrite.  One that is replayed after
a restart carries the same id and replaces its own folder, so no batch is held twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
