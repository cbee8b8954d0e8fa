"""Laws of the text jobs: CSV round trip and stable line keys, on the small tables and made-up lines."""

from __future__ import annotations

import math

from pixclass.operators.samples import eligible_condition, eligible_samples, labeled_csv_lines


def test_csv_job_fails_on_bad_lines_unless_asked_to_drop(spark, tmp_path):
    import pytest

    from pixclass.plans import holdout

    folder = tmp_path / "mixed"
    folder.mkdir()
    good = [f"{3 + i % 2}," + ",".join(str(float((i % 2) * 50 + j + i % 7)) for j in range(16)) for i in range(400)]
    # a header and a quoted field, made up for the test
    (folder / "part-0.csv").write_text("\n".join(["label,i00,i01"] + good + ['4,"1",2']) + "\n")
    with pytest.raises(ValueError, match="2 lines"):
        holdout.balanced_holdout_csv(spark, str(folder), "naive_bayes")
    row = holdout.balanced_holdout_csv(
        spark, str(folder), "naive_bayes", model_path=str(tmp_path / "m"), on_error="drop"
    ).collect()[0]
    assert row.positives + row.negatives > 0
