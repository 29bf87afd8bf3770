"""Where jobs store their output: below the session's shared checkpoint folder."""

from __future__ import annotations

from marketlens.session import DEFAULT_CONF, durable_root, new_run_folder


def test_durable_root_follows_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert durable_root(spark) == root.rstrip("/")


def test_each_run_gets_its_own_folder(spark):
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b
    assert a.startswith(durable_root(spark) + "/job/") and b.startswith(durable_root(spark) + "/job/")


def test_library_settings_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled", "spark.sql.ansi.enabled"):
        assert spark.conf.get(key) == DEFAULT_CONF[key]
