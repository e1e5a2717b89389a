"""Pandas functions work when the package is not importable from the workers'
working directory (it is shipped to them)."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_pandas_functions_run_from_another_folder(scratch):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "4").getOrCreate())
        if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir({scratch!r} + "/ckpt")
        from quotemill.plans import market
        n = market.ewma_volatility(spark, {os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")!r}).count()
        print("rows", n)
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout and int(out.stdout.split("rows ")[1].split()[0]) > 0
