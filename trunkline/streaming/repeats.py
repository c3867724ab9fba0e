"""Map-side deduplication to reduce skew in stateful streaming operators."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_deduplicate(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, ahead of ``dropDuplicates``. Columns must not be nested.

    Spark deduplicates a stream only after the shuffle, so a row that a faulty producer sends millions of
    times would create a straggler task. This keeps one copy per Arrow batch of several thousand rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
