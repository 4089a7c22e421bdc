"""Where jobs place checkpoints and outputs."""

from ladderlake.session import checkpoint_root, fresh_dir


def test_outputs_go_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = fresh_dir(spark, "report"), fresh_dir(spark, "report")
    assert first.startswith(f"{root}/ladderlake/report/") and second.startswith(f"{root}/ladderlake/report/")
    assert first != second
