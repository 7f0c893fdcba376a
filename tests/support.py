"""Helpers that write small tables and compare results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.cluster import BROADCAST_BYTES, TASK_ROWS
from riskframe.operators.cells import CELL_POINTS
from riskframe.schema import RISK_LEVEL_NAMES, PROBABILITY_COLUMNS, TABLE_SCHEMAS

# Force the large-data code paths: even a few dozen rows exceed the broadcast and per-task limits.
LARGE_DATA_CONF = {
    BROADCAST_BYTES.setting: 0,
    TASK_ROWS.setting: 12,
    CELL_POINTS.setting: 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def sum_shuffle_metric(df, metric):
    """Execute ``df`` and sum a metric over its shuffle exchanges. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
    return total


def to_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema from dicts or column-ordered tuples."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match in any row order. Null and NaN are distinct."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(pa.int64())
            expected_col = expected_col.cast(pa.int64())
        assert actual_col.type == expected_col.type, name
        assert (
            actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        ), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(result, sql, data_dir):
    assert_same_rows(result, run_sql(sql, data_dir))


def f1_by_class(y_true, y_pred):
    true_mask, pred_mask = (
        np.array([labels == level for level in RISK_LEVEL_NAMES])
        for labels in (y_true, y_pred)
    )
    return (
        2
        * (true_mask & pred_mask).sum(1)
        / np.maximum(1, true_mask.sum(1) + pred_mask.sum(1))
    )


def weighted_auc(y_true, probabilities):
    total = 0.0
    for level, scores in zip(RISK_LEVEL_NAMES, np.asarray(probabilities).T):
        is_level = np.asarray(y_true == level)
        concordance = np.sign(scores[is_level, None] - scores[~is_level])
        total += is_level.mean() * (concordance.mean() + 1) / 2
    return total


def assert_valid_predictions(predictions: pd.DataFrame):
    """Assert that probabilities form a distribution and the prediction is its first argmax."""
    probabilities = predictions[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (probabilities >= 0).all()
    np.testing.assert_allclose(probabilities.sum(1), 1, rtol=1e-12)
    assert list(predictions.predicted_level) == [
        RISK_LEVEL_NAMES[i] for i in probabilities.argmax(1)
    ]


def assert_better_than_chance(predictions: pd.DataFrame):
    y_true = predictions.true_level
    majority_baseline = np.full(len(y_true), y_true.mode()[0])
    macro_f1 = f1_by_class(y_true, predictions.predicted_level).mean()
    assert macro_f1 > f1_by_class(y_true, majority_baseline).mean()
    assert weighted_auc(y_true, predictions[list(PROBABILITY_COLUMNS)]) > 0.75
