"""Fixture for reading the sample corpus as Python tuples."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    def read_rows(table_name, *columns):
        rows = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_rows
