"""Sinks: one named text file, CSV with a header, and side files that exist only when non-empty.

Files are replaced with an overwriting rename through the Hadoop file-system API, so a
rerun swaps the whole output in one step and never appends, on local disk and HDFS alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def _path(spark: SparkSession, p: str):
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path, path.getFileSystem(conf)


def path_exists(spark: SparkSession, p: str) -> bool:
    path, fs = _path(spark, p)
    return bool(fs.exists(path))


def _replace(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically renames ``src`` onto ``dst``, replacing a file already there."""
    jvm, conf = _hadoop(spark)
    fs_pkg = jvm.org.apache.hadoop.fs
    s, d = fs_pkg.Path(src), fs_pkg.Path(dst)
    d.getFileSystem(conf).mkdirs(d.getParent())
    fc = fs_pkg.FileContext.getFileContext(d.toUri(), conf)
    overwrite = fs_pkg.Options.Rename.OVERWRITE
    opts = jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
    opts[0] = overwrite
    fc.rename(s, d, opts)


def _delete_own(spark: SparkSession, p: str) -> None:
    """Deletes a folder that this module created in the same call."""
    path, fs = _path(spark, p)
    fs.delete(path, True)


def _under_header(body: DataFrame, header: str) -> DataFrame:
    """``header`` and then the non-null lines ``value`` of ``body``, in one partition.

    The lines stream through the task as they arrive, so its memory does not grow with them.
    """
    def put_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = True
        for batch in batches:
            if first:
                yield pa.RecordBatch.from_arrays([pa.array([header], batch.schema.field(0).type)], names=["value"])
            first = False
            yield batch.filter(batch.column(0).is_valid())

    # A null line makes sure that there is a batch even if the body is empty.
    start = body.sparkSession.range(1).select(F.lit(None).cast("string").alias("value"))
    return body.unionByName(start).repartition(1).mapInArrow(put_first, "value string")


def write_named_text(df: DataFrame, target: str, header: str | None = None, column: str = "line") -> None:
    """Writes the non-empty lines of ``column`` to exactly one file named ``target``.

    The lines are written by one task into a fresh folder beside the target, and the single
    part file is renamed over the target. A header line, if given, goes first. Only the
    last step is serial; every stage before it keeps its parallelism.
    """
    spark = df.sparkSession
    staging = f"{target}.__staging_{uuid.uuid4().hex}"
    body = df.select(F.col(column).alias("value")).where(F.length("value") > 0)
    body = body.repartition(1) if header is None else _under_header(body, header)
    body.write.mode("errorifexists").text(staging)
    path, fs = _path(spark, staging)
    parts = [st.getPath().toString() for st in fs.listStatus(path) if st.getPath().getName().startswith("part-")]
    if len(parts) == 1:
        _replace(spark, parts[0], target)
    else:
        # No rows at all: an empty file is still the named output.
        empty_path, efs = _path(spark, f"{staging}/empty")
        efs.create(empty_path).close()
        _replace(spark, f"{staging}/empty", target)
    _delete_own(spark, staging)


def write_named_texts(df: DataFrame, out_dir: str, name_column: str = "file_name", column: str = "message",
                      order: list[str] | None = None) -> list[str]:
    """Writes one text file per distinct ``name_column`` value, in a single job.

    Rows are routed by name so each name is written by one task (in ``order`` when given),
    then each single part file is renamed to ``<out_dir>/<name>``. A name with no rows gets no file, so side
    files exist only when non-empty. Returns the names written.
    """
    spark = df.sparkSession
    staging = f"{out_dir}/.staging_{uuid.uuid4().hex}"
    order = order or []
    routed = df.select(F.col(name_column).alias("_name"), F.col(column).alias("value"), *order).repartition("_name")
    if order:
        routed = routed.sortWithinPartitions("_name", *order)
    routed.select("_name", "value").write.partitionBy("_name").text(staging)
    jvm, conf = _hadoop(spark)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    path, fs = _path(spark, staging)
    written = []
    for st in fs.listStatus(path):
        folder = st.getPath()
        if not st.isDirectory() or not folder.getName().startswith("_name="):
            continue
        name = unescape(folder.getName()[len("_name="):])
        parts = [p.getPath().toString() for p in fs.listStatus(folder) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        _replace(spark, parts[0], f"{out_dir}/{name}")
        written.append(name)
    _delete_own(spark, staging)
    return sorted(written)


def write_csv(df: DataFrame, target: str) -> None:
    """Writes CSV with a header; quotes inside values are doubled, nulls left empty."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(target)


def source_file_name(source: Column | str) -> Column:
    """The last path segment of a file name or web address."""
    c = F.col(source) if isinstance(source, str) else source
    return F.regexp_extract(c, r"([^/\\]*)$", 1)

