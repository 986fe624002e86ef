"""Warehouse layers: raw, staging and marts.

A layer is a catalog database whose tables are Parquet folders under one
root (by default the session's ``spark.sql.warehouse.dir``). Tables are
registered as external tables over their folder, so a new session, or a
restarted job, finds the same data at the same path and a rewrite never
depends on catalog state left by an earlier process.

Each publication writes a new version of the table into a folder of its own
and then points the table at it, so a result that still reads the version
before stays whole. Earlier versions stay until an administrator removes them.

Staging results are published as views in the catalog: they are recomputed
from the raw layer whenever read and never stored. They last as long as the
catalog does, which with a metastore is beyond the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.files import exists, read_marker, write_marker

RAW, STAGING, MARTS = "raw", "staging", "marts"
# Names the folder of a table's current version, in the table's own folder.
CURRENT_VERSION_FILE = "_current_version"


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as schema metadata (kept by Parquet and the catalog)."""
    if not comments:
        return df
    return df.select(
        *[
            F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c)
            for c in df.columns
        ]
    )


class Warehouse:
    """Publishes DataFrames as layer tables and reads them back."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def path(self, name: str, layer: str | None = MARTS) -> str:
        """Folder of a table; tables without a layer live at the warehouse root."""
        return f"{self.root}/{name}" if layer is None else f"{self.root}/{layer}.db/{name}"

    def current_path(self, name: str, layer: str | None = MARTS) -> str:
        """Folder of the table's current version."""
        folder = self.path(name, layer)
        marker = f"{folder}/{CURRENT_VERSION_FILE}"
        return f"{folder}/{read_marker(self.spark, marker)}" if exists(self.spark, marker) else folder

    @staticmethod
    def qualified(name: str, layer: str | None) -> str:
        return f"`{name}`" if layer is None else f"`{layer}`.`{name}`"

    def ensure_layer(self, layer: str | None) -> None:
        """Create the layer database if absent; the name is used verbatim (None: the default database)."""
        if layer is None:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{_quote(self.root)}/{layer}.db'"
        )

    def new_version(self, name: str, layer: str | None = MARTS) -> str:
        """A folder of its own for a table's next version, which nobody reads until it is made current."""
        return f"{self.path(name, layer)}/version-{uuid.uuid4().hex}"

    def make_current(
        self, version: str, name: str, layer: str | None = MARTS, comment: str | None = None, partitioned: bool = False
    ) -> DataFrame:
        """Point ``layer.name`` at a version written before, and return the stored table."""
        self.ensure_layer(layer)
        write_marker(self.spark, f"{self.path(name, layer)}/{CURRENT_VERSION_FILE}", version.rsplit("/", 1)[1])
        self._register(name, layer, comment)
        if partitioned:
            self.spark.sql(f"ALTER TABLE {self.qualified(name, layer)} RECOVER PARTITIONS")
        return self.read(name, layer)

    def publish_view(self, query: str, name: str, layer: str = STAGING) -> None:
        """Create or replace a lasting view over stored tables; it holds no data of its own."""
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name, layer)} AS {query}")

    def _register(self, name: str, layer: str | None, comment: str | None) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name, layer)}")
        self.spark.catalog.createTable(
            name if layer is None else f"{layer}.{name}",
            path=self.current_path(name, layer),
            source="parquet",
            description=comment or "",
        )

    def publish_table(
        self,
        df: DataFrame,
        name: str,
        layer: str | None = MARTS,
        comment: str | None = None,
        column_comments: Mapping[str, str] | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Replace ``layer.name`` with ``df`` and return the stored table.

        The returned DataFrame reads the written files, so later steps start
        from the stored copy rather than re-running the plan that built it.
        """
        version = self.new_version(name, layer)
        writer = with_column_comments(df, column_comments or {}).write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(version)
        return self.make_current(version, name, layer, comment, bool(partition_by))

    def append(self, df: DataFrame, name: str, layer: str = MARTS) -> DataFrame:
        """Append rows to ``layer.name``, creating it on first use; never replaces."""
        self.ensure_layer(layer)
        df.write.mode("append").format("parquet").save(self.current_path(name, layer))
        self._register(name, layer, None)
        return self.read(name, layer)

    def read(self, name: str, layer: str = MARTS) -> DataFrame:
        """Read a stored table from its folder (works from any session)."""
        return self.spark.read.parquet(self.current_path(name, layer))

    def replace_unless_empty(self, df: DataFrame, name: str, layer: str = MARTS) -> bool:
        """Replace a score table; an empty result leaves the old table untouched.

        The result is written to the checkpoint folder first so that the
        emptiness test and the write see the same rows without recomputing
        the scoring plan.
        """
        ensure_checkpoint_dir(self.spark)
        staged = df.checkpoint(eager=True)
        if staged.isEmpty():
            return False
        self.publish_table(staged, name, layer)
        return True
