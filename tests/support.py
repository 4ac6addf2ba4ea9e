"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import csv
import io
import json
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quern.learning.features import polynomial_term_indices
from quern.learning.settings import LogisticSetting

BASE_TIME = datetime(2025, 2, 3, tzinfo=UTC)

CATALOG_SCHEMA = "entry_id bigint, kind string, real_name string, ascii_name string, zip_code int, letter string"
MESSAGES_SCHEMA = (
    "msg_seq bigint, device_id string, topic string, payload string, ts timestamp"
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the arbitrary ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result's rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), [f"{v + 0.0:.6e}" for v in row if isinstance(v, float)]


def _values_match(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual_rows = sorted(rows_of(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalise_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalise_type(data_type.value_type)}>"
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).replace(" not null", "")
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result's column names, types and rows match the DuckDB query output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, _normalise_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows(actual, rows_of(expected))


def make_frame(payload: dict | str | bytes) -> bytes:
    """Serialise a JSON object, text or bytes payload and prepend a schema-registry header."""
    text = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
    return b"\0\0\0\0\7" + (text if isinstance(text, bytes) else text.encode())


def make_vote_frame(
    option: str | None, topic: str | None = None, **event: object
) -> bytes:
    """Build a vote message envelope with a schema-registry header."""
    return make_frame({"Event": {"Option": option, **event}, "CityTopic": topic})


def read_csv_rows(output_dir: Path) -> list[dict[str, str]]:
    """Read rows from CSV part files in file order, without using Spark."""
    return [
        row
        for part in sorted(output_dir.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def get_physical_plan(result: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def fit_reference_logistic(
    points: np.ndarray, labels: np.ndarray, setting: LogisticSetting
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression on the first ``len(labels)`` points using proximal gradient descent.

    Returns the weights of the standardised terms (intercept first) and the predicted probability for every point.
    """
    term_indices = polynomial_term_indices(
        points.shape[1], setting.degree, setting.interaction_only
    )
    terms = np.column_stack([points[:, term].prod(axis=1) for term in term_indices])
    num_train = len(labels)
    stddevs = terms[:num_train].std(axis=0)
    scaled = (terms - terms[:num_train].mean(axis=0)) / np.where(
        stddevs > 0, stddevs, np.inf
    )
    design = np.column_stack([np.ones(len(points)), scaled])
    sample_weights = setting.c * (
        num_train / (2 * np.bincount(labels)[labels])
        if setting.balanced
        else np.ones(num_train)
    )
    step_size = (
        4
        / np.linalg.norm(design[:num_train] * np.sqrt(sample_weights)[:, None], 2) ** 2
    )
    shrinkage = step_size * (np.arange(design.shape[1]) > 0)
    weights, max_delta = np.zeros(design.shape[1]), 1
    while max_delta > 1e-8:
        updated = (
            weights
            - step_size
            * (
                sample_weights
                * (1 / (1 + np.exp(-(design[:num_train] @ weights))) - labels)
            )
            @ design[:num_train]
        )
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - shrinkage * setting.l1_share, 0
        )
        updated /= 1 + shrinkage * (1 - setting.l1_share)
        weights, max_delta = updated, np.abs(updated - weights).max()
    return weights, 1 / (1 + np.exp(-design @ weights))
