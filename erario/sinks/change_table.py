"""A merge-on-read table that upserts a batch of changes without rewriting unchanged rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from erario.schemas import build_schema
from erario.sinks.tables import PartitionedTable

_BASE_SLOT = -1
_METADATA_SCHEMA = build_schema(
    "batch_id", "slot", batch_id=LongType(), slot=IntegerType()
)


@dataclass(frozen=True)
class ChangeTable:
    """A base partition plus a ring buffer of recent batches. Reads return the latest row per key.

    When the buffer is full, it is compacted into the base partition so its `slots` can be reused.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    slots: int = 32

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with unique keys. Batches must be in order; the last may be replayed."""
        slot = batch_id % self.slots
        if batch_id and not slot:
            all_slots_df = self._stored.read_for_rewrite(range(_BASE_SLOT, self.slots))
            self._stored.rewrite(
                self._latest(all_slots_df).withColumn("slot", F.lit(_BASE_SLOT))
            )
        metadata_columns = {"batch_id": F.lit(batch_id), "slot": F.lit(slot)}
        self._stored.replace_partitions(df.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._stored.read()).select(self.schema.names)

    @property
    def _stored(self) -> PartitionedTable:
        schema = StructType([*self.schema, *_METADATA_SCHEMA])
        return PartitionedTable(self.spark, self.path, schema, "slot")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.drop(*self.keys).columns), "batch_id").alias(
            "latest"
        )
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
