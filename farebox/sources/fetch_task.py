"""The part of a fetch that runs inside executor tasks.

Executors may not have this package installed, so the module is pickled by
value: its functions travel with the task and need only the standard library
and pyarrow.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

FETCH_SCHEMA = "period date, file_name string, status string, bytes bigint, error string"
ABSENT_STATUSES = (403, 404)
CHUNK = 8 * 1024 * 1024


def landing_fs(landing_dir: str):
    """A file system for Python and the folder's path in it.

    Hadoop's names of object stores are turned into those that pyarrow knows.
    """
    from pyarrow import fs

    scheme, colon, rest = landing_dir.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if colon else landing_dir
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    elif scheme in ("wasb", "wasbs"):
        scheme, rest = scheme.replace("wasb", "abfs"), rest.replace(".blob.", ".dfs.", 1)
    return fs.FileSystem.from_uri(f"{scheme}:{rest}")


def fetch_one(url: str, landing_dir: str, file_name: str, timeout: float, size: int | None = None) -> int:
    """Copy one URL to ``landing_dir/file_name`` unchanged; returns the bytes written.

    A copy whose length differs from the one the server announces is an error and leaves
    nothing behind. Only if the server announces none, ``size`` is expected: an earlier check
    may have found a file that has since been corrected.
    """
    filesystem, base = landing_fs(landing_dir)
    base = base.rstrip("/")
    filesystem.create_dir(base, recursive=True)
    tmp = f"{base}/.{file_name}.{uuid.uuid4().hex}.part"
    written = 0
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            announced = resp.headers.get("Content-Length")
            with filesystem.open_output_stream(tmp) as out:
                while block := resp.read(CHUNK):
                    out.write(block)
                    written += len(block)
        expected = int(announced) if announced else size
        if expected is not None and written != expected:
            raise OSError(f"got {written} of {expected} bytes")
        filesystem.move(tmp, f"{base}/{file_name}")
    except BaseException:
        if filesystem.get_file_info(tmp).is_file:
            filesystem.delete_file(tmp)
        raise
    return written


def fetch_batches(landing_dir: str, timeout: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            out = {"period": [], "file_name": [], "status": [], "bytes": [], "error": []}
            for r in rows:
                try:
                    n = fetch_one(r["url"], landing_dir, r["file_name"], timeout, r["content_length"])
                    status, err = "landed", None
                except urllib.error.HTTPError as e:
                    n, status, err = None, ("absent" if e.code in ABSENT_STATUSES else "error"), f"HTTP {e.code}"
                except Exception as e:
                    n, status, err = None, "error", f"{type(e).__name__}: {e}"
                out["period"].append(r["period"])
                out["file_name"].append(r["file_name"])
                out["status"].append(status)
                out["bytes"].append(n)
                out["error"].append(err)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("period", pa.date32()), ("file_name", pa.string()), ("status", pa.string()), ("bytes", pa.int64()), ("error", pa.string())]
                ),
            )

    return run



cloudpickle.register_pickle_by_value(sys.modules[__name__])
