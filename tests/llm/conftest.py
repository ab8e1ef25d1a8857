import pytest

from tabaudit.llm.counting import BLOCK_BYTES_SETTING, FAN_BITS_SETTING
from tabaudit.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session that simulates a huge corpus: many blocks, multi-stage fan-out, hot keys and no broadcasts."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "16000")
    session.conf.set(FAN_BITS_SETTING, "2")
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    return session
