import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
