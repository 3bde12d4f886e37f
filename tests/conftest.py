import pytest
from pyspark.sql import SparkSession

from tarn import Lake
from tests.support.exports import (
    generate_edge_case_tables,
    get_sample_export,
    write_export,
)
from tests.support.spark import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake whose path contains characters that need URI escaping."""
    return Lake(spark, str(tmp_path / "the lake+1"))


@pytest.fixture(scope="session")
def exports(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": get_sample_export("sf0.01"),
        "odd": write_export(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }
