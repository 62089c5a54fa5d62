from shoplens import config


def test_output_folders_follow_session_settings(spark, tmp_path):
    ckpt = config.checkpoint_dir(spark)
    assert ckpt
    assert config.output_root(spark).endswith("/shoplens")
    first = config.dataset_root(spark, "/data/a/sf1")
    second = config.dataset_root(spark, "/data/b/sf1")
    assert first != second and first.rsplit("/", 1)[1].startswith("sf1-")
    spark.conf.set(config.OUTPUT_DIR_KEY, str(tmp_path / "out"))
    try:
        assert config.output_root(spark) == str(tmp_path / "out")
        assert config.table_path(spark, "/data/a/sf1", "x").startswith(str(tmp_path / "out") + "/sf1-")
        assert config.stream_checkpoint(spark, "/data/a/sf1", "y").endswith("/checkpoints/y")
    finally:
        spark.conf.unset(config.OUTPUT_DIR_KEY)
