"""Warehouse maintenance: compact small files and find unreferenced folders."""

from __future__ import annotations

from loadbay.schemas import PARTITIONED_TABLES
from loadbay.sources.files import Files
from loadbay.sources.partitions import cluster_by_day
from loadbay.sources.warehouse import TableVersion, Warehouse


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files left by repeated appends, without changing the table's data."""
    with warehouse.transaction() as transaction:
        df = warehouse.read(table)
        repartitioned = (
            cluster_by_day(df) if table in PARTITIONED_TABLES else df.hint("rebalance")
        )
        transaction.replace(table, repartitioned)


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """The folders of older versions and of failed jobs, which no table uses now.

    They are only listed: how long earlier states stay readable is for a retention policy to say.
    Ask while no job is running, since its folders are in no table until it ends.
    """
    fs = Files(warehouse.spark, warehouse.root)
    unused = []
    for table in sorted(warehouse.tables()):
        table_dir = f"{warehouse.root}/{table}/"
        current_version = TableVersion.after(warehouse.history(table))
        used = {
            path.removeprefix(table_dir).split("/")[0] for path in current_version.paths
        }
        if fs.exists(table_dir):
            unused += [
                table_dir + name
                for name in fs.subfolders(table_dir)
                if name not in used
            ]
    return unused
