"""Workspace location and file-system helpers.

Materialised extracts, feature tables and streaming checkpoints live under the
shared folder the cluster names in ``spark.checkpoint.dir``.  When a session
has none (a laptop or a unit test), a fresh temporary folder is created once
per session and registered as the checkpoint directory.

File-system calls go through Hadoop's ``FileSystem`` so that the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import SparkSession

_SESSION_ROOTS: dict[int, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        return spark.conf.get(key, None) or None
    except Exception:
        return None


def workspace_root(spark: SparkSession) -> str:
    """Return the shared root folder for this session's materialised tables."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _SESSION_ROOTS:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            root = existing.rstrip("/")
        else:
            root = tempfile.mkdtemp(prefix="demandlens-")
            spark.sparkContext.setCheckpointDir(root)
        _SESSION_ROOTS[key] = root
    return _SESSION_ROOTS[key]


def fingerprint(*parts: object) -> str:
    """Short stable digest of the inputs and parameters that define a table."""
    text = "\x1f".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


_LIBRARY_DIGEST: list[str] = []


def library_digest() -> str:
    """Digest of this package's source, so tables written by other code versions are not reused."""
    if not _LIBRARY_DIGEST:
        from pathlib import Path

        package = Path(__file__).resolve().parent
        h = hashlib.sha1()
        for source in sorted(package.rglob("*.py")):
            h.update(str(source.relative_to(package)).encode())
            h.update(source.read_bytes())
        _LIBRARY_DIGEST.append(h.hexdigest()[:12])
    return _LIBRARY_DIGEST[0]


def table_path(spark: SparkSession, data_dir: str, name: str, *params: object) -> str:
    """Folder for a derived table of ``data_dir``; parameters and code version change the folder."""
    source = data_dir.rstrip("/")
    if "://" not in source:
        source = os.path.abspath(source)
    return f"{workspace_root(spark)}/demandlens/{name}-{fingerprint(source, library_digest(), *params)}"


def lasting_path(spark: SparkSession, data_dir: str, name: str, *params: object) -> str:
    """As :func:`table_path`, but the same for every version of this package.

    For streams and tables that go on from their last state after an upgrade.
    """
    source = data_dir.rstrip("/")
    if "://" not in source:
        source = os.path.abspath(source)
    return f"{workspace_root(spark)}/demandlens/{name}-{fingerprint(source, *params)}"


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and change time of the data files at or below ``path``; none if it does not exist."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Digest of the names, sizes and change times of all data files below ``data_dir``."""
    return fingerprint(*list_files(spark, data_dir))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_marker(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> tuple[str, str]:
    """The first line of a UTF-8 file, and whether it ends with a line feed alone or after a carriage return."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        data = b""
        while b"\n" not in data and (part := bytes(stream.readNBytes(1 << 16))):
            data += part
    finally:
        stream.close()
    line = data.split(b"\n", 1)[0]
    return line.removesuffix(b"\r").decode("utf-8"), "\r\n" if line.endswith(b"\r") else "\n"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new UTF-8 file; an existing one is an error."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Vectorised UDFs in this library call helper functions of the package, so
    executors need the package itself.  It is zipped on the driver and added
    with ``addPyFile``, which distributes it with the job like ``--py-files``.
    Threads that fit models at the same time wait for one archive: Spark refuses a
    second file of the same name.
    """
    import zipfile
    from pathlib import Path

    key = id(spark.sparkContext)
    with _SHIPPING:
        if key in _SHIPPED:
            return
        package = Path(__file__).resolve().parent
        archive = Path(tempfile.mkdtemp(prefix="demandlens-lib-")) / "demandlens.zip"
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for source in sorted(package.rglob("*.py")):
                zf.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))
        _SHIPPED.add(key)
