"""File-system steps of commits, through Hadoop's FileSystem API.

Only partition directories and small marker files are touched here; table rows never
pass through the driver. Renames are metadata operations on HDFS, so swapping a day in
costs the same whatever its size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def qualify(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory() or not dirs_only
    )


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a directory holds a visible file (not starting with '_' or '.')."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, creating the parent of ``dst``; fails loudly."""
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"rename failed: {src} -> {dst}")


def move_files(spark: SparkSession, src: str, dst: str) -> None:
    """Move the files directly in ``src``, but not its folders, into ``dst``."""
    folders = set(list_children(spark, src))
    for name in list_children(spark, src, dirs_only=False):
        if name not in folders:
            rename(spark, f"{src}/{name}", f"{dst}/{name}")


def copy_tree(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a file or directory tree (used for small template files)."""
    fs, jsrc = _fs(spark, src)
    dfs, jdst = _fs(spark, dst)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(fs, jsrc, dfs, jdst, False, conf):
        raise OSError(f"copy failed: {src} -> {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging or scratch), recursively."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or journal file atomically: aside first, then renamed over the old one."""
    fs, jpath = _fs(spark, path)
    _, jtmp = _fs(spark, path + ".inprogress")
    fs.mkdirs(jpath.getParent())
    out = fs.create(jtmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(jtmp), fs.makeQualified(jpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
