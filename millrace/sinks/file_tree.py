"""Writing a table of lines back out as a tree of text files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root
from millrace.sources.files import qualified_root


def write_file_tree(lines: DataFrame, dest: str) -> DataFrame:
    """Write each ``log_file`` of ``lines`` as one UTF-8 file at that path below the folder ``dest``; returns the files,
    ``log_file, relative_path``.

    A file holds its lines by ``byte_offset``, each followed by a line feed; rows equal in file and offset count
    once.  Spark names its output files itself, so they are written to a staging folder inside ``dest`` and moved from there;
    the staging folder is removed again.  One task writes a file, from sorted rows that spill when there are many.
    Files that exist already are never replaced: the job fails before it writes anything.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    files = (lines.select("log_file").distinct().withColumn("relative_path", F.regexp_replace("log_file", "^/+", ""))
             .withColumn("file_no", F.monotonically_increasing_id()).checkpoint())
    root = qualified_root(dest)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    store = hadoop_path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in files.toLocalIterator():
        if store.exists(hadoop_path(root + file.relative_path)):
            raise FileExistsError(root + file.relative_path)
    staging = f"{root}_staging-{uuid.uuid4().hex}"
    (lines.join(files, "log_file").select("file_no", "byte_offset", "line").repartition("file_no")
     .dropDuplicates(["file_no", "byte_offset"]).sortWithinPartitions("file_no", "byte_offset")
     .select("file_no", "line").write.partitionBy("file_no").text(staging))
    for file in files.toLocalIterator():
        (part,) = store.globStatus(hadoop_path(f"{staging}/file_no={file.file_no}/part-*"))
        target = hadoop_path(root + file.relative_path)
        store.mkdirs(target.getParent())
        if not store.rename(part.getPath(), target):
            raise OSError(f"couldn't move a file to {target}")
    store.delete(hadoop_path(staging), True)
    return files.select("log_file", "relative_path")


def file_digests(files: DataFrame, root: str) -> DataFrame:
    """``path, length, sha256`` of ``files`` (as returned by ``write_file_tree``), read back from below ``root``.

    A digest needs the file's bytes in one row, so files are limited to 2 GB here."""
    found = (files.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.substring("path", len(qualified_root(root)) + 1, 1 << 30).alias("relative_path"), "length",
                     F.sha2("content", 256).alias("sha256")))
    return found.join(files, "relative_path").select(F.col("log_file").alias("path"), "length", "sha256")
