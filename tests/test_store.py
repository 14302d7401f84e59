"""Tables kept in the shared folder."""

from __future__ import annotations

import gc
import weakref

from screenwise.sources.store import materialize


def test_plans_of_earlier_rounds_are_let_go(spark):
    gc.disable()  # or Python might happen to look for cycles by itself
    try:
        rows = spark.range(3)
        first = weakref.ref(rows._jdf)
        for _ in range(2):
            rows = materialize(rows.select("id"))
        assert first() is None
    finally:
        gc.enable()
    assert rows.count() == 3
