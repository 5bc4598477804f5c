import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the sample data folder, which contains 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads selected columns of a sample table as tuples, without Spark."""

    def read_rows(table, *columns):
        return list(
            zip(
                *pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows
