"""The waiting curve of abnormal screenings against one worked out by hand."""

from __future__ import annotations

import pytest

from screenwise.operators.waiting import follow_up_survival


def test_screenings_still_waiting_count(spark):
    screening = spark.createDataFrame([
        (1, "2025-05-01", "Abnormal"), (2, "2025-05-01", "Positive"), (3, "2025-05-12", "Abnormal"), (4, "2025-05-01", "Abnormal"), (5, "2025-05-01", "Abnormal"),
        (6, "2025-05-01", "Negative"), (7, "unknown", "Abnormal"), (8, "2025-07-01", "Abnormal"), (9, "2025-05-30", "Abnormal"), (10, "2025-05-01", "Abnormal"),
    ], "screening_id long, screening_date string, result string")
    follow_up = spark.createDataFrame([
        (1, "2025-05-11"), (1, "2025-05-20"), (2, "2025-05-11"), (4, "2025-05-31"), (4, "2025-04-01"),  # after 10, 10 and 30 days
        (5, None), (5, "2025-04-30"), (6, "2025-05-02"), (10, "2025-06-20"), (99, "2025-05-02"),  # 5: unknown; 10: still waiting then
    ], "screening_id long, follow_up_date string")
    found = [tuple(r) for r in follow_up_survival({"screening": screening, "follow_up": follow_up}, "2025-06-01").collect()]
    # At risk after 10 days: 1, 2, 3 (waits 20), 4 and 10; after 30: 4 and 10.
    assert found == [(10, 5, 2, pytest.approx(0.6)), (30, 2, 1, pytest.approx(0.3))]
