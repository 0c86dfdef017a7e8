"""A warehouse of Parquet tables in one folder, with versioned rewrites.

Each table lives in `<root>/<table>/v<NNNNNN>/`. Appends add files to the
current version; a rewrite (dimension upserts, the watermark) writes the next
version, so a job never overwrites the folder it is reading. The current
version is the highest-numbered folder with a `_SUCCESS` marker, so a rewrite
that stops half way is invisible. Tables are read with their declared schemas.
The fact table is partitioned by year. Its files hold the line of a fact in place of
the row key, which is derived from it when the key is read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.config import STORED_COMPRESSION
from shoplens.operators import star

_VERSION = re.compile(r"^v(\d{6})$")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ file system
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def has_files(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p) and len(fs.listStatus(p)) > 0

    def write_record(self, path: str, text: str) -> None:
        """Write one small file; it appears under its name only when it is whole."""
        fs, target = self._fs(path)
        _, part = self._fs(f"{path.rpartition('/')[0]}/.{path.rpartition('/')[2]}.part")
        out = fs.create(part, True)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(part, target):
            raise OSError(f"cannot write {path}")

    def _versions(self, table: str) -> list[int]:
        fs, p = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory():
                fs2, marker = self._fs(f"{st.getPath().toString()}/_SUCCESS")
                if fs2.exists(marker):
                    out.append(int(m.group(1)))
        return sorted(out)

    def _version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}"

    def current_path(self, table: str) -> str | None:
        v = self._versions(table)
        return self._version_path(table, v[-1]) if v else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    # ------------------------------------------------------------ schema
    @staticmethod
    def schema(table: str) -> T.StructType:
        return T._parse_datatype_string(schemas.ALL_TABLES[table])

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(table))

    @classmethod
    def _stored_schema(cls, table: str) -> T.StructType:
        more = T._parse_datatype_string(schemas.STORED_COLUMNS[table]).fields if table in schemas.STORED_COLUMNS else []
        return T.StructType(cls.schema(table).fields + more)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        cols = []
        for f in self._stored_schema(table).fields:
            c = F.col(f.name) if f.name in df.columns else F.lit(None)
            cols.append(c.cast(f.dataType).alias(f.name))
        out = df.select(*cols)
        return star.without_keys(out) if table == "fact_sales" else out

    # ------------------------------------------------------------ read / write
    def read(self, table: str) -> DataFrame:
        """The table's current version with its declared schema (empty if absent)."""
        path = self.current_path(table)
        if path is None:
            return self.empty(table)
        stored = self.spark.read.schema(self._stored_schema(table)).parquet(path)
        return star.with_keys(stored) if table == "fact_sales" else stored

    def _writer(self, table: str, df: DataFrame):
        w = self._conform(table, df).write.option("compression", STORED_COMPRESSION)
        parts = schemas.PARTITIONS.get(table)
        return w.partitionBy(*parts) if parts else w

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to the current version (creating the first one if needed)."""
        path = self.current_path(table) or self._version_path(table, 1)
        self._writer(table, df).mode("append").parquet(path)

    def replace(self, table: str, df: DataFrame) -> None:
        """Write `df` as the table's next version; the previous one stays readable until it commits."""
        versions = self._versions(table)
        nxt = (versions[-1] + 1) if versions else 1
        self._writer(table, df).mode("errorifexists").parquet(self._version_path(table, nxt))

    # ------------------------------------------------------------ setup
    def _create_empty(self, table: str) -> None:
        """A committed first version with no data files; reads return no rows."""
        fs, p = self._fs(self._version_path(table, 1))
        fs.mkdirs(p)
        fs2, marker = self._fs(f"{self._version_path(table, 1)}/_SUCCESS")
        fs2.create(marker, True).close()

    def init(self, forecast_tables: bool = True) -> "Warehouse":
        """Create missing tables empty and seed the watermark row (id 1, null)."""
        wanted = dict(schemas.CORE_TABLES)
        if forecast_tables:
            wanted.update(schemas.FORECAST_TABLES)
        for table in wanted:
            if not self.exists(table):
                self._create_empty(table)
        control = self.read("etl_control")
        if control.where(F.col("id") == 1).limit(1).count() == 0:
            seed = self.spark.createDataFrame([(1, None)], self.schema("etl_control"))
            self.replace("etl_control", control.unionByName(seed))
        return self

    def ensure_forecast_tables(self) -> "Warehouse":
        for table in schemas.FORECAST_TABLES:
            if not self.exists(table):
                self._create_empty(table)
        return self

    def tables(self) -> list[str]:
        return [t for t in schemas.ALL_TABLES if self.exists(t)]

    # ------------------------------------------------------------ watermark
    def watermark(self):
        row = self.read("etl_control").where(F.col("id") == 1).select("last_loaded_date").first()
        return None if row is None else row[0]

    def set_watermark(self, value) -> None:
        df = self.spark.createDataFrame([(1, value)], self.schema("etl_control"))
        others = self.read("etl_control").where(F.col("id") != 1)
        self.replace("etl_control", others.unionByName(df))
