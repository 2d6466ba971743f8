import pytest


@pytest.fixture()
def table(spark):
    """Builds a DataFrame from rows and a schema; an empty list gives an empty table."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
