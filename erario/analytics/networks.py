"""Connected components of executing units that charge the same investment projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.codes import executing_unit
from erario.operators.components import connected_components
from erario.operators.skew import salted_join
from erario.sources.catalog import read_table
from erario.sources.usable import filter_project_rows

_UNIT, _PROJECT = "u", "p"
_UNITS_PER_SALT_BUCKET = 1_000_000


def find_connected_units(ledger: DataFrame) -> DataFrame:
    """Return each unit's connected component, with the component's unit and project counts.

    `group_id` is the smallest unit code in the component. The graph is bipartite (units to
    projects), so a project shared by many units adds one edge per unit rather than one per pair.
    """
    edges = filter_project_rows(ledger).select(
        F.concat(F.lit(_UNIT), executing_unit()), F.concat(F.lit(_PROJECT), "cui")
    )
    unit = F.when(
        F.col("node").startswith(_UNIT), F.substr("node", F.lit(len(_UNIT) + 1))
    )
    nodes = connected_components(edges.dropna()).select(
        "component", unit.alias("sec_ejec")
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("sec_ejec").alias("group_id"),
        F.count("sec_ejec").alias("group_units"),
        F.count_if(F.isnull("sec_ejec")).alias("group_projects"),
    )
    return salted_join(
        nodes.dropna(), component_stats, ["component"], _UNITS_PER_SALT_BUCKET
    ).drop("component")


def coexecuting_unit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of executing units that share projects, directly or transitively."""
    return find_connected_units(read_table(spark, data_dir, "ledger"))
