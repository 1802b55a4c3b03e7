"""Force small test inputs through the code paths used for large datasets."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from spintally.operators import skew
from spintally.session import configured


@contextmanager
def treated_as_huge(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and lower the hot-key threshold."""
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, configured(spark, no_broadcast):
        patch.setattr(skew, "LEAST_HOT_ROWS", 5)
        yield
