"""Materialized clean lines, written once per version of the raw inputs.

Every KPI, forecast and alert query reads the clean lines. Recomputing them
(parse, collapse copies, exact medians) inside each query would repeat two
shuffles over the raw data and multiply the plan. Instead they are written
once as a Parquet table in date order, partitioned by year, under the shared checkpoint root,
in a folder named by a fingerprint of the input files (path, size, modification
time) and the library version. Queries then scan only the columns they need,
year filters prune whole partitions and narrower date ranges skip most files.

A fresh table is written to a private folder and renamed into place, so
readers never see a half-written table and concurrent builders do not clash.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import shoplens
from shoplens.config import STORED_COMPRESSION, checkpoint_root, scratch_folder
from shoplens.operators import cleaning, star
from shoplens.sources import tables


NAMESPACE_CONF = "spark.shoplens.snapshot.namespace"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def code_digest() -> str:
    """Digest of the package's source, so a code change never reuses an old table."""
    root = os.path.dirname(os.path.abspath(shoplens.__file__))
    h = hashlib.sha256(shoplens.__version__.encode())
    for dirpath, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(dirpath, name), "rb") as fh:
                h.update(name.encode())
                h.update(fh.read())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the code and of every file under `paths`: name, size and modification time."""
    h = hashlib.sha256(code_digest().encode())
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _hadoop_fs(spark, src)
    jvm = spark.sparkContext._jvm
    return fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst))


def materialize(spark: SparkSession, build: Callable[[], DataFrame], name: str, fingerprint: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write `build()` once under <checkpoint root>/shoplens/<namespace>/<name>/<fingerprint> and read it back.

    `build` is only called when the table is not there yet.

    The namespace comes from the session setting `spark.shoplens.snapshot.namespace`
    (default `shared`); a job that must not reuse earlier tables sets its own.
    """
    namespace = spark.conf.get(NAMESPACE_CONF, "shared")
    root = f"{checkpoint_root(spark)}/shoplens/{namespace}/{name}"
    final = f"{root}/{fingerprint}"
    if not _exists(spark, f"{final}/_SUCCESS"):
        staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
        writer = build().write.mode("errorifexists").option("compression", STORED_COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        # A concurrent builder may have published first; renaming onto an existing
        # folder would nest this copy inside it, so only rename into a free path.
        published = not _exists(spark, final) and _rename(spark, staging, final)
        if not published and not _exists(spark, f"{final}/_SUCCESS"):
            raise RuntimeError(f"could not publish materialized table {final}")
    return spark.read.parquet(final)


def checkpointed(df: DataFrame, purpose: str = "stage", partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` once as Parquet in a new folder under the shared checkpoint root
    and read it back, cutting the lineage.

    Unlike an eager RDD checkpoint, which runs the plan once to count and again
    to write, this computes the plan once; the files are columnar and
    compressed, and survive the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    writer = df.write.mode("errorifexists").option("compression", STORED_COMPRESSION)
    writer.partitionBy(*partition_by or []).parquet(path)
    return spark.read.parquet(path)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines of both raw feeds in `folder`, with date_id, year and the
    time they were loaded (loaded_at), materialized."""
    paths = [tables.table_path(folder, tables.INVOICE_LINES), tables.table_path(folder, tables.SHEET_LINES)]
    fp = input_fingerprint(spark, paths)

    def build() -> DataFrame:
        frames = tables.read_raw_sources(spark, folder)
        clean = cleaning.numbered_lines(frames, stage=lambda d: checkpointed(d, "unit-costs"),
                                        rows=sum(f.count() for f in frames))
        return star.in_date_order(star.with_dates(clean).withColumn("loaded_at", F.localtimestamp()))

    stored = materialize(spark, build, "clean_lines", fp, partition_by=["year"])
    return cleaning.with_row_keys(stored).select(
        *cleaning.CLEAN_COLUMNS, "ordinal", "date_id", F.col("year").cast("int").alias("year"), "loaded_at"
    )


def product_table(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension of all clean lines, materialized beside them.

    Descriptions are needed by several small reports; reading them from a
    stored dimension (one row per product) avoids re-aggregating all history.
    """
    paths = [tables.table_path(folder, tables.INVOICE_LINES), tables.table_path(folder, tables.SHEET_LINES)]
    fp = input_fingerprint(spark, paths)
    return materialize(spark, lambda: star.dim_product(clean_table(spark, folder)), "dim_product", fp)
