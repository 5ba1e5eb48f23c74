"""Session helpers: scratch folders, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap
import threading

import pytest

from feedkit.session import broadcast_if_small, checkpoint_root, cut_lineage, path_exists, run_folder, together


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and path_exists(spark, a)


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    assert sorted(r.x for r in cut_lineage(df).collect()) == list(range(0, 20, 2))


def test_only_sides_with_few_rows_and_bytes_are_broadcast(spark, sf001):
    small = spark.read.parquet(f"{sf001}/stopword_lines.parquet")
    assert "ResolvedHint" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString()
    rows = spark.range(1000)
    assert broadcast_if_small(rows, max_rows=999) is rows
    assert broadcast_if_small(rows, max_bytes=7_999) is rows
    # Equal rows compress to almost nothing in a file, but not in memory.
    equal = spark.range(300_000).selectExpr("'the same text' AS t", "array(1, 2) AS n")
    equal.write.parquet(f"{run_folder(spark, 'test_compressed')}/t")
    assert broadcast_if_small(equal, max_rows=10**9, max_bytes=300_000 * 13) is equal
    assert broadcast_if_small(spark.range(0)) is not None


def test_a_local_session_without_a_checkpoint_setting_gets_its_own_folder():
    conf_dir = tempfile.mkdtemp(prefix="feedkit-empty-conf-")
    code = textwrap.dedent(
        """
        from pyspark.sql import SparkSession
        from feedkit.session import checkpoint_root
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        first, second = checkpoint_root(spark), checkpoint_root(spark)
        assert first == second
        assert spark.range(3).checkpoint().count() == 3
        spark.stop()
        print("ok")
        """
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": conf_dir, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def test_actions_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)

    def rows(n):
        both.wait()  # breaks unless the other action runs, too
        return spark.range(n).count()

    assert together(spark, lambda: rows(3), lambda: rows(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 // 0, lambda: spark.range(1).count())
