import pytest

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(scope="session")
def table(frame):
    """Return a factory for multi-partition DataFrames with extra columns to test name collisions."""

    def create_df(rows, ddl="doc_id long, text string"):
        df = frame(list(rows), ddl).repartition(3)
        extra_cols = [
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ]
        return df.selectExpr("*", *extra_cols)

    return create_df
