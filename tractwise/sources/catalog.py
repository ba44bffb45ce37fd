"""External tables in the session catalog. Dropping or replacing a table never affects its files."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractwise.functions import quoted
from tractwise.session import wide_rows
from tractwise.sources.delimited import build_parse_query, get_text_read_options
from tractwise.sources.schemas import Source
from tractwise.storage import qualify_path, get_checkpoint_dir

DEFAULT_DATABASE = "tractwise"

_TEXT_LINE_SCHEMA = StructType().add("value", "string")
_LINE_TERMINATOR_KEY = "line_terminator"


def list_databases(spark: SparkSession, pattern: str = "*") -> list[str]:
    """List databases matching ``pattern``, where * is a wildcard and | separates alternatives."""
    return sorted(
        name
        for (name,) in spark.sql(f"SHOW DATABASES {_to_sql_literal(pattern)}").collect()
    )


class Database:
    """A catalog database, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str = DEFAULT_DATABASE):
        self.spark = spark
        self.name = name
        location = _to_sql_literal(
            self._location(f"{get_checkpoint_dir(spark)}/tractwise/{name}.db")
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    @cached_property
    def lines(self) -> "Database":
        """The companion database with the raw text tables backing this one's delimited tables."""
        return Database(self.spark, f"{self.name}_lines")

    def register_delimited(
        self,
        source: Source,
        folder: str,
        table: str | None = None,
        line_terminator: str | None = None,
    ) -> DataFrame:
        """Drop and re-create a table over delimited files. Its name defaults to the source name.

        Spark's CSV source would lose rows: it drops lines whose fields are all empty and always
        uses a quote character. Instead, the files are registered as an external, splittable text
        table in :attr:`lines`, and a view in this database applies the schema. If specified,
        ``line_terminator`` is the only line ending recognized; see ``LINE_TERMINATORS``.
        """
        table = table or source.name
        text_table = self.lines._qualified(table)
        self.drop(table)
        self.spark.catalog.createTable(
            text_table,
            self._location(folder),
            "text",
            _TEXT_LINE_SCHEMA,
            **get_text_read_options(line_terminator),
        )
        self.spark.sql(
            f"CREATE VIEW {self._qualified(table)} "
            f"TBLPROPERTIES ({_LINE_TERMINATOR_KEY} = {_to_sql_literal(line_terminator or 'ANY')}) "
            f"AS {build_parse_query(text_table, source)}"
        )
        return self.table(table)

    def drop(self, table: str) -> None:
        """Drop a table and any backing text table from the catalog without deleting files."""
        for name in (self._qualified(table), self.lines._qualified(table)):
            if self.spark.catalog.tableExists(name):
                table_type = self.spark.catalog.getTable(name).tableType
                if table_type == "MANAGED":
                    raise ValueError(
                        f"{name} is a managed table; dropping it would delete data."
                    )
                self.spark.sql(
                    f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}"
                )

    def line_terminator(self, table: str) -> str | None:
        """Return the line terminator table property, or None for a non-delimited table."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(table)}")
        return dict(properties.collect()).get(_LINE_TERMINATOR_KEY)

    def register_partitioned(
        self, table: str, schema: StructType, folder: str, partition_by: Sequence[str]
    ) -> DataFrame:
        """Drop and re-create a table over partitioned Parquet, and discover its partitions."""
        name = self._qualified(table)
        self.drop(table)
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))}) "
            f"LOCATION {_to_sql_literal(self._location(folder))}"
        )
        self.spark.catalog.recoverPartitions(name)
        return self.table(table)

    def partitions(self, table: str) -> DataFrame:
        """Return the table's partitions registered in the catalog, as folder names."""
        return self.spark.sql(f"SHOW PARTITIONS {self._qualified(table)}")

    def table_names(self) -> list[str]:
        """Return the sorted names of the non-temporary tables in this database."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}")
        return sorted(row.tableName for row in tables.collect() if not row.isTemporary)

    def require_tables(self, tables: Iterable[str]) -> None:
        """Raise ``LookupError`` if this database or any given table is missing from the catalog."""
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            raise LookupError(f"The catalog does not list the database {self.name}.")
        missing = sorted(set(tables) - set(self.table_names()))
        if missing:
            raise LookupError(
                f"The database {self.name} does not list {', '.join(missing)}."
            )

    def _location(self, folder: str) -> str:
        """Fully qualify a path, since the catalog resolves relative ones against the database."""
        return qualify_path(self.spark, folder)

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"


def write_partitioned(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet to a new folder.

    The rebalance hint coalesces each small partition into one file and lets adaptive query
    execution split large partitions across tasks according to their size.
    """
    with wide_rows(df.sparkSession):
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
            folder
        )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
