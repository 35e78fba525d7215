"""Named tables in the session catalog, changed in one step.

Rows are always written in full to a new folder first. Then one catalog change
makes them visible: a replaced table gets another location, an appended load
becomes one more partition. So a load that fails leaves the table as it was, and
readers of the old files can finish. Earlier folders stay until the owner of the
storage removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.quality import broken_rules

LOAD = "load_id"  # partition column of tables that grow by appended loads
PACKED = {"compression": "zstd"}  # of Parquet files: ids, most of what is stored, take half the space of the default


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def new_folder(spark: SparkSession, name: str, location: str | None) -> str:
    """An unused folder for the files of table ``name``, under ``location`` or the warehouse."""
    parent = (location or f"{spark.conf.get('spark.sql.warehouse.dir')}/tables").rstrip("/")
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    name: str,
    comment: str,
    properties: dict[str, str] | None = None,
    location: str | None = None,
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> DataFrame:
    """Replace (or, with ``mode="append"``, extend) table ``name`` (``db.table``)
    with ``df`` and return the whole table read back.

    An appended load is a partition of its own (column ``load_id``, left out of what
    is returned), so an append costs the size of the load.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name, location)
    df.write.format(file_format).options(**PACKED if file_format == "parquet" else {}).save(folder)
    if mode == "append":
        add_load(spark, name, folder, df.schema, file_format)
    else:
        point_table(spark, name, folder, df.schema, file_format)
    describe_table(spark, name, comment, properties)
    return spark.table(name).select(*df.columns)


def write_checked_table(
    df: DataFrame,
    name: str,
    rejected_name: str,
    rules: Mapping[str, str],
    comment: str,
    properties: dict[str, str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` that pass all ``rules``.

    The others go to ``rejected_name``, with the names of the rules they broke in
    ``broken_rules``. ``df`` is computed and written once, parted by folder.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name, location)
    judged = df.withColumn("broken_rules", broken_rules(rules)).withColumn("kept", F.size("broken_rules") == 0)
    judged.write.partitionBy("kept").options(**PACKED).parquet(folder)
    point_table(spark, rejected_name, f"{folder}/kept=false", judged.drop("kept").schema)
    describe_table(spark, rejected_name, f"rows kept out of {name}", {"quality": "rejected"})
    point_table(spark, name, f"{folder}/kept=true", df.schema)
    describe_table(spark, name, comment, properties)
    return spark.table(name)


def _create(spark: SparkSession, name: str, folder: str, schema: StructType, file_format: str, loads: bool) -> None:
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    extra, parts = (f", {LOAD} STRING", f"PARTITIONED BY ({LOAD})") if loads else ("", "")
    spark.sql(f"CREATE TABLE {name} ({columns}{extra}) USING {file_format} {parts} LOCATION {_quote(folder)}")


def _drop(spark: SparkSession, name: str) -> None:
    """Forget an external table, whose files stay."""
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table: replacing it would delete its files")
    spark.sql(f"DROP TABLE {name}")


def _types(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema]


def point_table(spark: SparkSession, name: str, folder: str, schema: StructType, file_format: str = "parquet") -> None:
    """Let ``name`` stand for the complete files in ``folder``.

    One catalog change while the columns stay the same. Only a table whose columns
    change is dropped and created anew.
    """
    if spark.catalog.tableExists(name):
        same = _types(spark.table(name).schema) == _types(schema)
        if same and spark.catalog.getTable(name).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(folder)}")
            spark.catalog.refreshTable(name)
            return
        _drop(spark, name)
    _create(spark, name, folder, schema, file_format, loads=False)


def add_load(spark: SparkSession, name: str, folder: str, schema: StructType, file_format: str = "parquet") -> None:
    """Add the complete files in ``folder`` to ``name`` as one partition, in one catalog change.

    A table that was written as a whole before becomes the first load.
    """
    loads = {uuid.uuid4().hex[:12]: folder}
    if spark.catalog.tableExists(name) and LOAD not in spark.table(name).columns:
        whole = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
        loads = {"first": whole} | loads
        _drop(spark, name)
    if not spark.catalog.tableExists(name):
        _create(spark, name, f"{folder}-loads", schema, file_format, loads=True)
    elif _types(spark.table(name).drop(LOAD).schema) != _types(schema):
        raise ValueError(f"the columns of a load differ from those of {name}")
    added = " ".join(f"PARTITION ({LOAD} = '{load}') LOCATION {_quote(place)}" for load, place in loads.items())
    spark.sql(f"ALTER TABLE {name} ADD {added}")
    spark.catalog.refreshTable(name)


def describe_table(spark: SparkSession, name: str, comment: str, properties: dict[str, str] | None = None) -> None:
    """Set the comment and the properties of a table together."""
    props = {"comment": comment, **(properties or {})}
    assignments = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assignments})")


def table_properties(df_or_spark, name: str) -> dict[str, str]:
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def table_comment(spark, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row.col_name == "Comment":
            return row.data_type
    return None
