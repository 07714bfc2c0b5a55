"""Staged views clean up their scratch directories."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rollbook.errors import RollbookError
from rollbook.plans.views import StagedView
from rollbook.workspace import get_checkpoint_root


def list_scratch_folders(spark):
    return {file.parent for file in Path(get_checkpoint_root(spark)).rglob("*.parquet")}


def test_staged_view_supports_replace_and_append_and_cleans_up_on_exit(spark):
    initial_dirs = list_scratch_folders(spark)
    with StagedView(spark, "notes") as view:
        view.replace(spark.range(2))
        view.replace(spark.table("notes").withColumn("note", lit("old")))
        view.append(spark.range(7, 8))
        with pytest.raises(Exception, match="made to fail"):
            view.replace(spark.sql("SELECT int(raise_error('made to fail')) AS id"))
        assert sorted(spark.table("notes").collect()) == [
            (0, "old"),
            (1, "old"),
            (7, None),
        ]
        assert len(list_scratch_folders(spark) - initial_dirs) == 2

    assert list_scratch_folders(
        spark
    ) == initial_dirs and not spark.catalog.tableExists("notes")
    with pytest.raises(RollbookError, match="nothing is staged"):
        view.append(spark.range(1))
