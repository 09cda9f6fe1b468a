"""The tables of a deployment, declared before the first run and known to the catalog by name.

Tables live in a ``TableStore``.  The catalog holds one external table for each,
whose location is the folder of its newest version, so analysts can query
``<namespace>.<table>`` while jobs go on writing complete new versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from claimforge.plans import policy_job
from claimforge.plans import stages as pl
from claimforge.plans.claims_job import ENRICHED
from claimforge.schemas import ENRICHED_SCHEMA, POLICY_BRONZE_SCHEMA, POLICY_TABLE_SCHEMA
from claimforge.session import run_folder
from claimforge.sources import feeds
from claimforge.sources.tables import TableStore

#: Tables that exist before a run, with their declared columns.
DECLARED = {
    policy_job.BRONZE: POLICY_BRONZE_SCHEMA,
    policy_job.ACTIVE: POLICY_TABLE_SCHEMA,
    policy_job.INACTIVE: POLICY_TABLE_SCHEMA,
    ENRICHED: ENRICHED_SCHEMA,
}
#: Tables that only grow; the others are replaced by new versions.
APPENDED = {policy_job.BRONZE}
#: Tables that every policy run rebuilds, so a run starts with them empty.
REBUILT = {policy_job.ACTIVE, policy_job.INACTIVE}


def publish(store: TableStore, namespace: str, tables: dict[str, T.StructType] = DECLARED) -> None:
    """Point the catalog tables at what the store holds now, creating missing ones."""
    spark = store.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION '{store.path('_catalog')}'")
    for name, schema in tables.items():
        where = store.path(name) if name in APPENDED else store.current_path(name)
        table = f"`{namespace}`.`{name}`"
        if spark.catalog.tableExists(f"{namespace}.{name}"):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{where}'")
            spark.catalog.refreshTable(table)
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{where}'")


def set_up(store: TableStore, namespace: str) -> None:
    """Create missing tables with their declared columns and empty those that are rebuilt; other rows stay."""
    for name, schema in DECLARED.items():
        if name in REBUILT:
            store.reset(name, schema)
        elif name not in APPENDED:
            store.ensure(name, schema)
        elif not store.exists(store.path(name)):
            store.append(name, store.spark.createDataFrame([], schema))
    publish(store, namespace)


def table_rows(spark: SparkSession, namespace: str) -> dict[str, int]:
    """Rows of each declared table, read by name."""
    return {name: spark.table(f"`{namespace}`.`{name}`").count() for name in DECLARED}


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and sizes of the tables when a loaded deployment is set up again."""
    store, namespace = TableStore(spark, run_folder(spark, "warehouse")), f"claims_{uuid.uuid4().hex[:12]}"
    set_up(store, namespace)
    policy_job.run_policy_day(store, feeds.policy_feed(spark, data_dir), pl.DEFAULT_AS_OF)
    publish(store, namespace)
    before = table_rows(spark, namespace)
    set_up(store, namespace)
    after = table_rows(spark, namespace)
    rows = [
        (name, place, f.name, f.dataType.simpleString(), before[name], after[name])
        for name in DECLARED
        for place, f in enumerate(spark.table(f"`{namespace}`.`{name}`").schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, rows_before long, rows_after long")
