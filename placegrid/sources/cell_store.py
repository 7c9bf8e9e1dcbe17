"""Node storage partitioned by quadtree cell, with one ``cell=DEPTH-X-Y`` directory per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegrid.operators.balanced_cells import CELL_COLUMNS, BalancedCells
from placegrid.operators.ordering import top_n_per_key
from placegrid.runtime import task_count
from placegrid.sources.folders import literal_path
from placegrid.sources.stores import write_folders

_NODES_PER_FILE = 2_000_000


def partition_nodes_by_cell(nodes: DataFrame, cells: BalancedCells) -> DataFrame:
    """Add each node's ``cell`` name, repartition by output file and deduplicate the nodes.

    Duplicates of a node share a cell and a file, so a single shuffle of the wide rows also co-locates them.
    """
    file_counts = cells.loads().select(
        *CELL_COLUMNS, F.ceil(F.col("node_count") / _NODES_PER_FILE).alias("cell_files")
    )
    keyed = (
        cells.place(nodes)
        .join(F.broadcast(file_counts), list(CELL_COLUMNS))
        .select(
            *nodes.columns,
            F.concat_ws("-", *CELL_COLUMNS).alias("cell"),
            F.pmod(F.xxhash64("id"), "cell_files").alias("cell_file"),
        )
    )
    shuffled = keyed.repartition(
        task_count(nodes.sparkSession, cells.node_count, _NODES_PER_FILE),
        "cell",
        "cell_file",
    )
    return top_n_per_key(shuffled, ["cell", "cell_file", "id"], ["id"]).drop(
        "cell_file"
    )


def write_cells(nodes: DataFrame, cells: BalancedCells, path: str) -> None:
    """Write deduplicated nodes partitioned by cell, overwriting any existing output."""
    write_folders(partition_nodes_by_cell(nodes, cells), path, ["cell"])


def read_cell(
    spark: SparkSession, path: str, depth: int, cell_x: int, cell_y: int
) -> DataFrame:
    """Read the nodes of one cell. Its partition must exist."""
    return spark.read.parquet(
        f"{literal_path(path)}/cell={depth:d}-{cell_x:d}-{cell_y:d}"
    )
