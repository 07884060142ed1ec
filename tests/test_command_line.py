"""The command-line runner writes a job's result as Parquet."""

import os
import subprocess
import sys
import tempfile

import pytest

from kiln.__main__ import resolve
from kiln.plans import ratings


def test_resolve_names_a_job_function():
    assert resolve("plans.ratings:rating_counts") is ratings.rating_counts
    with pytest.raises(SystemExit):
        resolve("plans.ratings")


def test_runs_a_job_and_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="kiln-cli-"), "hist")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    cmd = [sys.executable, "-m", "kiln", "plans.ratings:rating_histogram", sf0001, out, "--param", "bins=5"]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    written = spark.read.parquet(out).orderBy("bin").collect()
    assert [r.bin for r in written] == [1, 2, 3, 4, 5]
    assert sum(r["count"] for r in written) == spark.read.parquet(os.path.join(sf0001, "ratings.parquet")).filter("rating IS NOT NULL").count()
