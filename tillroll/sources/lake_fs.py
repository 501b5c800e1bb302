"""Directory operations on the lake through Hadoop's FileSystem API.

Paths are URIs (``file:``, ``hdfs:``, ``s3a:`` ...); the file system is the
one Spark itself uses for the path, so the same code works on a laptop and
on a cluster. Only small files and folder names pass through here, never data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (parent created if needed); True on success."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a directory tree this process created (staging or replaced output)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is no such file."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that readers see its old or its new text, never a part."""
    fs, p = _fs_path(spark, path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    fresh = hadoop.Path(p.getParent(), f"{p.getName()}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(fresh, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(fresh), fs.makeQualified(p), options)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """Entries directly under ``path``: (name, is_file, length)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isFile()), int(st.getLen())) for st in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all files below ``path``, in any subfolder."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        found.append(files.next().getPath().toString())
    return found


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, without reading the rest; None if the file is empty."""
    fs, p = _fs_path(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])
