"""Recommended settings and the command line."""

import pytest

from chaosledger import __main__ as cli
from chaosledger.session import ADVISORY_PARTITION_BYTES, recommended_conf


def test_partitions_follow_input_size():
    conf = recommended_conf(input_bytes=10 * ADVISORY_PARTITION_BYTES + 1, cores=4)
    assert conf["spark.sql.shuffle.partitions"] == "11"
    assert recommended_conf(input_bytes=1, cores=8)["spark.sql.shuffle.partitions"] == "8"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.shuffle.partitions" not in recommended_conf()


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
    with pytest.raises(SystemExit):
        cli.main(["_clean", "/nowhere"])
