"""Work folders: a run deletes only tables that it wrote itself."""

import os

import pytest

from fraudscope.session import remove_finished, work_path


def test_only_own_tables_are_removed(spark):
    folder = work_path(spark, "steps", fresh=True)
    for name in ("first", "second"):
        spark.range(3).write.parquet(f"{folder}/{name}")
    remove_finished(spark, folder, "first")
    assert os.listdir(folder.removeprefix("file:")) == ["second"]
    for other, name in ((work_path(spark, "steps"), "first"), (folder, ".."), (folder, ""), (folder, "second/x")):
        with pytest.raises(ValueError):
            remove_finished(spark, other, name)
    assert spark.read.parquet(f"{folder}/second").count() == 3
