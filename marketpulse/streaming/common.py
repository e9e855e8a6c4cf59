"""Stream sources and runners shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketpulse import session


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   schema: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``.

    ``path`` is a folder whose files arrive over time (oldest first), or a
    single Parquet file, which is read as its folder filtered to that name
    (file streams need a folder).  Extra files dropped into the folder later
    are picked up by the next trigger.  A micro-batch takes at most
    ``max_files_per_trigger`` files or, when that is not given, files up to
    about ``max_bytes_per_trigger`` bytes (at least one file).
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run(writer: DataStreamWriter, once: bool = True) -> StreamingQuery:
    """Start ``writer``; with ``once`` process what is available now and wait for it to finish."""
    if once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
        return q
    return writer.start()


def job_dirs(spark: SparkSession, job: str, *names: str) -> dict[str, str]:
    """Fresh output and checkpoint folders for one run of a streaming job."""
    root = session.fresh_dir(spark, job)
    return {name: f"{root}/{name}" for name in names}


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept by the executors while several writes use it; what a lost executor held is worked out again."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
