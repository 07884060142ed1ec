"""Session settings and the shared work folder."""

from kiln import session


def test_recommended_settings_use_utc_and_adaptive_execution():
    conf = session.RECOMMENDED_CONF
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.sql.adaptive.enabled"] == "true"


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    assert session.work_path(spark, "streams", "x").startswith(root + "/streams/x")
    a, b = session.fresh_work_path(spark, "load"), session.fresh_work_path(spark, "load")
    assert a != b and a.startswith(root)
