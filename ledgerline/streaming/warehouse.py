"""The star-schema load driven by a stream of order lines.

Each micro-batch is loaded like a delivery batch by
:func:`ledgerline.operators.warehouse.load_batch`: invalid rows go to the
quarantine (partitioned by epoch), dimensions and facts are appended after
anti-joins against what is stored. A new customer takes the name and
segment of its earliest-received valid row, since one micro-batch may hold
several deliveries. Every step is idempotent, so a replayed epoch completes
without doubling rows. Late rows are loaded whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.warehouse import load_batch


def start_warehouse_stream(
    stream: DataFrame,
    location: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the warehouse at ``location`` from a stream of order lines."""

    def process(batch: DataFrame, epoch: int) -> None:
        load_batch(batch.sparkSession, location, batch, f"epoch-{epoch:08d}", customer_rule="earliest")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
