"""Operators run on executors that have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
root, folder = sys.argv[1:]
sys.path.insert(0, root)
from hearthmeter.session import build_session
from hearthmeter.llm import sequence_packing, site_style, token_archive
spark = build_session("local[2]", shuffle_partitions=2)

def importable(_):
    try:
        import hearthmeter
    except ModuleNotFoundError:
        return False
    return True

assert spark.sparkContext.parallelize([0], 1).map(importable).collect() == [False]
for job in (token_archive.archive_documents, sequence_packing.pack_documents, site_style.extract_pages):
    assert job(spark, folder).count()
print("all ran")
"""


def test_executors_need_no_package(sf0001, tmp_path):
    """The package is on the path of the driver's process alone."""
    root = str(Path(__file__).parents[2])
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not Path(p, "hearthmeter").exists())
    done = subprocess.run([sys.executable, "-c", JOB, root, sf0001], cwd=tmp_path, env={**os.environ, "PYTHONPATH": path}, capture_output=True, text=True, timeout=300)
    assert "all ran" in done.stdout, done.stderr[-3000:]
