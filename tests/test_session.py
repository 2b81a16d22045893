import pytest

from eodlake.files import path_exists
from eodlake.session import discarding_intermediates, materialize


def test_intermediates_go_once_the_work_that_reads_them_is_stored(spark):
    kept = materialize(spark.range(3))
    with discarding_intermediates():
        outer = materialize(spark.range(4)).inputFiles()[0]
        with discarding_intermediates():
            inner = materialize(spark.range(5)).inputFiles()[0]
        assert path_exists(spark, outer) and not path_exists(spark, inner)
    assert not path_exists(spark, outer)
    assert kept.count() == 3


def test_intermediates_go_after_a_failure(spark):
    with pytest.raises(ValueError), discarding_intermediates():
        file = materialize(spark.range(4)).inputFiles()[0]
        raise ValueError
    assert not path_exists(spark, file)
