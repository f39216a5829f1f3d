import math
import random
from datetime import date, datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from tablecook.queries.monitoring import TRAINING_END_DATE, learn_activity_duration
from tests.support import data_folders, run_sql

AS_OF = datetime(2024, 3, 10, 18)


def march_datetime(day, hour=0):
    return datetime(2024, 3, 1) + timedelta(days=day - 1, hours=hour)


def make_daily_run(day, **overrides):
    return {
        "slice_start": march_datetime(day),
        "slice_end": march_datetime(day + 1),
        "started_at": march_datetime(day + 1),
        **overrides,
    }


def failed(day, **overrides):
    return make_daily_run(
        day, **{"slice_state": "FAILED", "status": "failedExecution", **overrides}
    )


@pytest.mark.parametrize("data_dir", data_folders(), ids=lambda folder: folder.name)
def test_duration_model_outperforms_linear_baseline_on_holdout(spark, data_dir):
    attempts_pdf = run_sql(
        f"""
        SELECT DISTINCT attempt_id, activity, ln(1 + row_count) AS x, ln(epoch(ended_at - started_at)) AS y,
               started_at < '{TRAINING_END_DATE}' AS is_past
        FROM activity_runs
        WHERE status = 'Succeeded' AND activity IN ('copy', 'merge') AND row_count >= 0 AND ended_at > started_at
        """,
        data_dir,
    ).df()
    baseline_coeffs = {
        activity: np.polyfit(train_pdf.x, train_pdf.y, 1)
        for activity, train_pdf in attempts_pdf[attempts_pdf.is_past].groupby(
            "activity"
        )
    }
    holdout_rows = list(attempts_pdf[~attempts_pdf.is_past].itertuples())
    predictions = dict(
        learn_activity_duration(spark, str(data_dir))
        .select("attempt_id", "predicted_seconds")
        .collect()
    )
    assert predictions.keys() == {row.attempt_id for row in holdout_rows}
    model_error = sum(
        abs(math.log(predictions[row.attempt_id]) - row.y) for row in holdout_rows
    )
    assert model_error < sum(
        abs(np.polyval(baseline_coeffs[row.activity], row.x) - row.y)
        for row in holdout_rows
    )
