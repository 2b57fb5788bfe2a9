"""Reading by declared schema, required columns and exported text tables."""

import tempfile

import pytest

from promiseflow.schemas import MissingColumnError
from promiseflow.sources.tables import read_table


def test_missing_required_column_names_table_and_column(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{data_dir}/sf0.001/fol_data.parquet").drop("fol_in_days")
    df.write.parquet(f"{folder}/fol_data.parquet")
    with pytest.raises(MissingColumnError, match="fol_data.*fol_in_days"):
        read_table(spark, folder, "fol_data")


def test_headers_are_standardised_on_read(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{data_dir}/sf0.001/fol_data.parquet").toDF("CCR-ID", " Fol In Days ")
    df.write.parquet(f"{folder}/fol_data.parquet")
    got = read_table(spark, folder, "fol_data")
    assert got.columns == ["ccr_id", "fol_in_days"] and got.count() == df.count()
