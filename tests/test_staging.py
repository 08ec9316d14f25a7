"""Staged tables are removed when a job has finished with them, and its result stays readable."""

from __future__ import annotations

import glob

from recflow.plans import training
from recflow.session import checkpoint_root
from recflow.sources.staging import materialize, materialize_result, temporary_tables


def staged(spark) -> set[str]:
    return set(glob.glob(f"{checkpoint_root(spark)}/recflow/staged/*/*"))


def test_tables_go_at_the_end_of_their_block(spark):
    before = staged(spark)
    lasting = materialize(spark.range(3))
    with temporary_tables():
        inside = materialize_result(lambda: materialize(spark.range(5)).filter("id > 1"), "result")
        assert inside.count() == 3 and len(staged(spark) - before) == 2
    assert lasting.count() == 3 and len(staged(spark) - before) == 1


def test_training_leaves_no_copy_of_its_input(spark, small_dir):
    before = staged(spark)
    error = training.prediction_rmse(spark, small_dir)
    factors = training.als_fit(spark, small_dir)
    view = training.als_batch_view(spark, small_dir)
    assert staged(spark) == before
    assert error.first().n > 0 and factors.count() > 0 and view.count() > 0
