import os

import pytest

from retainly import session
from retainly.session import scratch_dir, scratch_scope
from retainly.sources.io import write_parquet


@pytest.fixture
def own_folder(monkeypatch, tmp_path):
    """A checkpoint folder that no other job writes to."""
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: str(tmp_path / "stages"))
    return tmp_path / "stages"


def test_a_failed_job_leaves_no_tables_and_inner_scopes_end_first(spark):
    names = []
    try:
        with scratch_scope(spark):
            names.append(scratch_dir(spark, "outer"))
            write_parquet(spark.range(1), names[0])
            with scratch_scope(spark):
                names.append(scratch_dir(spark, "inner"))
                write_parquet(spark.range(1), names[1])
            assert os.path.exists(names[0]) and not os.path.exists(names[1])
            raise RuntimeError
    except RuntimeError:
        pass
    assert not os.path.exists(names[0])
