import pytest

from shoalmesh.session import session_settings


@pytest.fixture
def as_if_huge(spark, large_scale_strategies):
    """Configure the session so that small corpora exercise the large-scale code paths."""
    with session_settings(spark, {"spark.shoalmesh.bucketFanOut": "3"}):
        yield
