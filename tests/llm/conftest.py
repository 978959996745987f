import pytest

from peerscope import session
from tests.helpers import create_isolated_session


@pytest.fixture
def cutting(spark):
    """Return a session that splits groups of more than 12 rows and disables automatic broadcast joins."""
    return create_isolated_session(
        spark,
        {session.HOT_GROUP_ROWS_KEY: 12, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
