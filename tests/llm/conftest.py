import pytest


@pytest.fixture
def save(spark, tmp_path):
    """Writes tables as Parquet under one folder and returns the folder."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
