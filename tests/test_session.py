"""Library defaults apply only to settings that the session has not already configured."""

import pytest

from stockledger.session import apply_plan_settings

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


@pytest.mark.parametrize(
    "chosen, expected",
    [
        (None, "false"),
        (VECTORED_READS, "true"),
        (f"spark.hadoop.{VECTORED_READS}", None),
    ],
)
def test_vectored_reads_are_disabled_unless_explicitly_enabled(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(chosen, "true")
    apply_plan_settings(session)
    assert session.conf.get(VECTORED_READS, None) == expected
