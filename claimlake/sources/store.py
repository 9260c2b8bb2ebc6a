"""Where layer tables live: Parquet folders or managed catalog tables.

Both stores replace a table on every write and read it back through Spark.  A table's
address is a layer (``10_raw``, ``20_clean``, ``30_serving``) and a table name.  The
serving table can be published with a schema sidecar, ``<table>.schema.json``: the
declared schema as JSON (types, nullability and key flags), written through Spark so it
lands on the same shared storage as the table.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the session's checkpoint folder.

    ``spark.checkpoint.dir`` names a folder every executor can reach on a cluster.  Only
    where it is unset (a local session) is a private temporary folder created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="claimlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never-used folder under the work root for one run."""
    return f"{work_root(spark)}/claimlake/{purpose}-{uuid.uuid4().hex[:12]}"


class PathStore:
    """Layer tables as Parquet folders under ``<base>/<layer>/<table>.parquet``.

    Every write goes to a folder of its own, a new version of the table; Spark marks it when
    it is complete.  Readers take the last complete version, so a stop during a write leaves
    the table as it was.  Earlier versions stay until whoever runs the store removes them.
    """

    kind = "path"

    def __init__(self, base: str = "data"):
        self.base = base.rstrip("/")

    def location(self, layer: str, table: str) -> str:
        return os.path.join(self.base, layer, f"{table}.parquet")

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        versions = complete_folders(spark, self.location(layer, table))
        if not versions:
            raise FileNotFoundError(f"no complete version of {self.location(layer, table)}")
        return spark.read.parquet(versions[-1])

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        df.write.parquet(next_folder(df.sparkSession, self.location(layer, table)))

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return bool(complete_folders(spark, self.location(layer, table)))

    def sidecar_location(self, layer: str, table: str) -> str:
        return os.path.join(self.base, layer, f"{table}.schema.json")

    def prepare(self, spark: SparkSession, layers: list[str]) -> None:
        """Folders are created by the writers themselves."""


class CatalogStore:
    """Layer tables as managed tables ``<catalog>.<layer>.<table>``.

    ``catalog`` defaults to the session's current catalog.  ``location`` optionally roots
    new namespaces in a given folder; ``sidecar_base`` is where sidecars are published.
    """

    kind = "catalog"

    def __init__(self, catalog: str | None = None, location: str | None = None,
                 sidecar_base: str | None = None):
        self.catalog = catalog
        self.location_root = location.rstrip("/") if location else None
        self.sidecar_base = sidecar_base.rstrip("/") if sidecar_base else None

    def _catalog(self, spark: SparkSession) -> str:
        return self.catalog or spark.catalog.currentCatalog()

    def name(self, spark: SparkSession, layer: str, table: str) -> str:
        return f"`{self._catalog(spark)}`.`{layer}`.`{table}`"

    def prepare(self, spark: SparkSession, layers: list[str]) -> None:
        """Create the layer namespaces that are absent."""
        for layer in layers:
            stmt = f"CREATE NAMESPACE IF NOT EXISTS `{self._catalog(spark)}`.`{layer}`"
            if self.location_root:
                stmt += f" LOCATION '{self.location_root}/{layer}'"
            spark.sql(stmt)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.table(self.name(spark, layer, table))

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the table, or create it.

        In Spark's own catalog the rows first go to a folder of their own beside the table,
        which is then pointed there, so a stopped write leaves the old rows readable.  Other
        catalogs replace tables in one step themselves.  Earlier folders stay until whoever
        runs the store removes them.
        """
        spark = df.sparkSession
        name = self.name(spark, layer, table)
        if self._catalog(spark) != "spark_catalog":
            df.writeTo(name).createOrReplace()
            return
        described = spark.sql(f"DESCRIBE NAMESPACE `{self._catalog(spark)}`.`{layer}`")
        folder = next_folder(spark, f"{described.where("info_name = 'Location'").first()[1].rstrip('/')}/_{table}")
        df.write.parquet(folder)
        if not self.exists(spark, layer, table):
            spark.catalog.createTable(name.replace("`", ""), source="parquet", schema=df.schema)
        elif spark.table(name).dtypes != df.dtypes:
            raise ValueError(f"{name} has other columns than the rows to write")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return spark.catalog.tableExists(self.name(spark, layer, table).replace("`", ""))

    def sidecar_location(self, layer: str, table: str) -> str:
        if not self.sidecar_base:
            raise ValueError("a catalog store needs sidecar_base to publish schema sidecars")
        return os.path.join(self.sidecar_base, layer, f"{table}.schema.json")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _numbered_folders(spark: SparkSession, path: str) -> list[str]:
    if not _path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n for n in names if n[:8].isdigit())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders written under ``path`` by way of :func:`next_folder`, without those whose
    write has not ended."""
    return [f"{path}/{n}" for n in _numbered_folders(spark, path) if _path_exists(spark, f"{path}/{n}/_SUCCESS")]


def next_folder(spark: SparkSession, path: str) -> str:
    """A new folder under ``path`` that sorts after all others there."""
    last = _numbered_folders(spark, path)[-1:]
    return f"{path}/{int(last[0][:8]) + 1 if last else 1:08d}-{uuid.uuid4().hex[:12]}"


def write_sidecar(spark: SparkSession, schema: T.StructType, location: str) -> None:
    """Publish ``schema`` as JSON text at ``location`` (a folder with one part file)."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(location)


def read_sidecar(spark: SparkSession, location: str) -> T.StructType:
    """Read a published schema sidecar back as a ``StructType``."""
    text = "".join(r.value for r in spark.read.text(location).collect())
    return T.StructType.fromJson(json.loads(text))


# Storage modes accepted by :func:`make_store`, with their usual spellings.
STORE_MODES = {"path": "path", "local": "path", "catalog": "catalog"}


def make_store(mode: str, base: str = "data", catalog: str | None = None,
               location: str | None = None, sidecar_base: str | None = None):
    """A store for a mode name (``path`` or ``catalog``, case and spaces ignored).

    ``path`` keeps tables as Parquet folders under ``base``; ``catalog`` keeps managed
    tables in the layer namespaces of ``catalog`` (the session's current one by default).
    Any other mode raises ``ValueError``.
    """
    kind = STORE_MODES.get((mode or "").strip().lower())
    if kind == "path":
        return PathStore(base)
    if kind == "catalog":
        return CatalogStore(catalog, location=location, sidecar_base=sidecar_base or base)
    raise ValueError(f"unknown storage mode {mode!r}; expected 'path' or 'catalog'")
