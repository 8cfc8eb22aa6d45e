"""Shared fixtures: a local Spark session, the test-data folders and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("market_events", "weather_events", "datasets", "dataset_signals", "signal_csv_lines", "holidays",
          "upload_batches", "upload_records")


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (SparkSession.builder.master("local[4]").appName("gridcast-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "6g")
         .getOrCreate())
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the raw tables of ``root``, registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not hasattr(v, "hour"):
        return pd.Timestamp(v).to_pydatetime()
    return v


def _same(a, b, rel=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    missing_a = a is None or (not isinstance(a, tuple) and bool(pd.isna(a)))
    missing_b = b is None or (not isinstance(b, tuple) and bool(pd.isna(b)))
    if missing_a or missing_b:
        return missing_a and missing_b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b)))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-6) -> None:
    """Same rows (matched on ``key``), same columns, values equal up to ``rel`` for numbers."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    g = got.assign(**{k: got[k].map(_norm) for k in key}).sort_values(key, kind="stable").reset_index(drop=True)
    w = want.assign(**{k: want[k].map(_norm) for k in key}).sort_values(key, kind="stable").reset_index(drop=True)
    for c in got.columns:
        bad = [i for i, (x, y) in enumerate(zip(g[c], w[c])) if not _same(x, y, rel)]
        assert not bad, f"column {c}: {len(bad)} differences, first row {g.iloc[bad[0]].to_dict()} vs {w.iloc[bad[0]].to_dict()}"
