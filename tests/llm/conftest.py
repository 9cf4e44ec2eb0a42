import pytest

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions, which covers all partition boundary cases with far fewer Python tasks."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, "3")
    yield
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
