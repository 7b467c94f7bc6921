import pytest

from ticklake.session import session_builder
from ticklake.sources.lake import Lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("ticklake tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large, fractional UTC offset to catch any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
