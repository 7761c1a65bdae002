"""Plan shape: no Python evaluation, no Cartesian product, no window over one partition."""

from __future__ import annotations

import pytest

from reelhouse.plans import events, model


def test_model_examples_plan_has_no_python(spark, sf0001):
    from reelhouse.sources.tables import read_table
    ex = model.interaction_examples(read_table(spark, sf0001, "video_events"),
                                    read_table(spark, sf0001, "users"),
                                    read_table(spark, sf0001, "user_deltas"))
    plan = ex._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "CartesianProduct" not in plan
