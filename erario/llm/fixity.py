"""Audit web archive replicas with Merkle trees.

Records are bucketed into byte ranges by start offset, and ranges are hashed level by level up to
one root per file. Replicas with matching roots are identical. Otherwise only mismatched branches
are traversed, so the cost of the comparison is proportional to the amount of corruption.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.llm.warc import read_warc
from erario.operators.reuse import materialize
from erario.operators.skew import broadcast_if_small

_NODE_KEYS = ["archive", "node"]


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees for every archive in a set of replicas.

    Each of the `levels` has one row per `replica`, `archive` and `node`, with its `hash` and its
    `parent` on the next level. The first level holds the records and the last holds the roots.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replica_paths: Mapping[str, str],
        range_bytes: int = 2**16,
        fan_out: int = 16,
    ) -> "MerkleForest":
        """Read and hash the replicas, given a name-to-directory mapping, most trusted first."""
        if fan_out < 2:
            raise ValueError("a tree needs a fan-out of at least 2")
        scans = (
            read_warc(spark, path, with_content=False).withColumn(
                "replica", F.lit(name)
            )
            for name, path in replica_paths.items()
        )
        records = reduce(DataFrame.union, scans).withColumns(
            {
                "node": F.col("offset"),
                "parent": F.expr(f"offset div {range_bytes:d}"),
                "hash": F.concat_ws(":", "length", "digest"),
                "records": F.col("intact").cast("long"),
                "damaged": (~F.col("intact")).cast("long"),
            }
        )
        levels = [materialize(records.drop("content", "record_type"), "merkle-records")]
        max_node = levels[0].agg(F.max("parent")).first()[0] or 0
        while True:
            levels.append(
                materialize(_build_parent_level(levels[-1], fan_out), "merkle-level")
            )
            if not max_node:
                return cls(list(replica_paths), levels)
            max_node //= fan_out

    def roots(self) -> DataFrame:
        """Return the `root` hash and `records` and `damaged` counts per `archive` and `replica`."""
        root = F.col("hash").alias("root")
        return self.levels[-1].select("archive", "replica", root, "records", "damaged")

    def suspect_records(self) -> DataFrame:
        """Traverse the trees top-down and return the records in mismatched leaf ranges."""
        nodes = self.levels[-1]
        for children in reversed(self.levels[:-1]):
            is_mismatch = (F.count("*") < len(self.replicas)) | (
                F.min("hash") != F.max("hash")
            )
            mismatches = (
                nodes.groupBy(_NODE_KEYS)
                .agg(is_mismatch.alias("differs"))
                .filter("differs")
            )
            parents = materialize(
                mismatches.select(_NODE_KEYS).toDF("archive", "parent"), "mismatches"
            )
            nodes = children.join(
                broadcast_if_small(parents), ["archive", "parent"], "semi"
            )
        return nodes

    def faults(self) -> DataFrame:
        """Return replica mismatches with their `archive`, `replica`, `fault`, `offset` and `length`.

        A byte range is `damaged` if it is not a valid record or fails its digest check. A record is
        `missing` if the replica has no intact copy, `altered` if its bytes differ from the majority,
        and `moved` if only its offset differs; ties are broken by the most trusted replica. These
        three faults also include `record_id` and `url`, plus a `good_replica` and `good_offset` to
        restore from.

        All records of an absent or empty file are `missing`. Records with the same id are matched
        in offset order. Identical or empty replicas have no faults; corruption shared by all
        replicas is reported only by `roots`.
        """
        candidates = self.suspect_records()
        damaged = candidates.filter(~F.col("intact")).select(
            "archive", "replica", F.lit("damaged").alias("fault"), "offset", "length"
        )
        inconsistent = self._outvoted(candidates.filter("intact"))
        return inconsistent.unionByName(damaged, allowMissingColumns=True)

    def _outvoted(self, records: DataFrame) -> DataFrame:
        replicas = F.lit(list(self.replicas))

        def with_votes(copy: Column) -> Column:
            same_digest = F.filter(
                "copies", lambda other: other["digest"] == copy["digest"]
            )
            same_offset = F.filter(
                same_digest, lambda other: other["offset"] == copy["offset"]
            )
            priority = -F.array_position(replicas, copy["replica"])
            return F.struct(
                F.size(same_digest), F.size(same_offset), priority, copy.alias("copy")
            )

        occurrence_window = Window.partitionBy(
            "archive", "record_id", "replica"
        ).orderBy("offset")
        copy = F.struct("replica", "offset", "length", "digest", "url")
        replica_copies = F.filter(
            "copies", lambda copy: copy["replica"] == F.col("replica")
        )
        actual, expected = F.col("own"), F.col("good")
        fault = (
            F.when(actual.isNull(), "missing")
            .when(actual["digest"] != expected["digest"], "altered")
            .when(actual["offset"] != expected["offset"], "moved")
        )
        return (
            records.withColumn("occurrence", F.row_number().over(occurrence_window))
            .groupBy("archive", "record_id", "occurrence")
            .agg(F.collect_list(copy).alias("copies"))
            .withColumn("good", F.array_max(F.transform("copies", with_votes))["copy"])
            .withColumn("replica", F.explode(replicas))
            .withColumn("own", F.get(replica_copies, 0))
            .select(
                "archive",
                "replica",
                fault.alias("fault"),
                "own.offset",
                "own.length",
                "record_id",
                "good.url",
                expected["replica"].alias("good_replica"),
                expected["offset"].alias("good_offset"),
            )
            .filter(F.col("fault").isNotNull())
        )


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Build the next tree level by hashing each parent's child positions and hashes, in order."""
    children = F.sort_array(F.collect_list(F.struct("node", "hash")))
    serialized = F.transform(
        children, lambda child: F.concat_ws(":", child["node"], child["hash"])
    )
    return (
        nodes.groupBy("replica", "archive", "parent")
        .agg(
            F.sha2(F.array_join(serialized, ","), 256).alias("hash"),
            F.sum("records").alias("records"),
            F.sum("damaged").alias("damaged"),
        )
        .withColumnRenamed("parent", "node")
        .withColumn("parent", F.expr(f"node div {fan_out:d}"))
    )
