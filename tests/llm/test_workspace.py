"""Test how operators affect the configuration of the caller's Spark session."""

from unittest.mock import patch

from kpiloom.llm.workspace import SESSION_SETTINGS, STEP_SETTINGS, Workspace


def test_preconfigured_session_is_not_modified(spark, configure):
    configure(SESSION_SETTINGS)
    with patch.object(type(spark.conf), "set", side_effect=AssertionError):
        assert Workspace(spark, "test").save(spark.range(3), "rows").count() == 3


def test_temporary_step_settings_are_reverted(spark):
    original_conf = {key: spark.conf.get(key, None) for key in STEP_SETTINGS}
    Workspace(spark, "test").save(spark.range(3), "rows")
    assert None in original_conf.values()
    assert {key: spark.conf.get(key, None) for key in STEP_SETTINGS} == original_conf
