"""Makes this package importable in Spark's Python workers.

Tasks refer to the package's functions by name, so that what a worker has set up
(a tokenizer, a table of letters) serves all its later tasks. A session started
without the package on the workers' path gets it sent once.
"""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame

from crease.llm import shared_files
from crease.session import fresh_dir

ROOT = Path(__file__).resolve().parents[1]
_sent: set[str] = set()


def with_package(df: DataFrame) -> DataFrame:
    """`df`, once the workers of its session can import the package; for `DataFrame.transform`."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _sent and ROOT.is_dir():
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as archive:
            for path in sorted(ROOT.rglob("*.py")):
                archive.write(path, path.relative_to(ROOT.parent))
        folder = fresh_dir(df.sparkSession, "package")
        shared_files.make_dir(folder)
        with shared_files.open_output(f"{folder}/{ROOT.name}.zip") as out:
            out.write(data.getvalue())
        context.addPyFile(f"{folder}/{ROOT.name}.zip")
        _sent.add(context.applicationId)
    return df
