import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from rivulet.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()
