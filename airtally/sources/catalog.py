"""Register stored tables in the Spark catalog for SQL access."""

from pyspark.sql.types import StructType

from airtally.sources.table import Table


def register(table: Table, database: str, name: str) -> None:
    """Register a table written by `Table.replace` as `database.name` in the session catalog.

    The table is external, so the catalog never owns or deletes the data. Stored table and column descriptions
    become catalog comments. Register the table again after replacing it.
    """
    spark = table.spark
    manifest = table.manifest()
    (table_location,) = table.folders()
    schema = StructType.fromJson(manifest.schema)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"

    database_location = table.path.rpartition("/")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(database_location)}"
    )
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} exists and is not an external table; choose another name"
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_quote_literal(table_location)} COMMENT {_quote_literal(manifest.notes.get('description', ''))}"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(qualified_name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
