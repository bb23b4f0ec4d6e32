"""The learned column-role model, judged on the roles that operators named in held-out files."""

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.role_model import LABELS, held_out_accuracy
from rosterflow.plans.ingest import column_role_model


@pytest.mark.parametrize("where, least", [("sf0.1", 40), ("odd", 1)])
def test_held_out_accuracy(spark, data_root, where, least):
    scored = column_role_model(spark, f"{data_root}/{where}").cache()
    row = held_out_accuracy(scored).first()
    assert row["columns"] >= least
    assert row["accuracy"] >= 0.9
    assert scored.where(~F.col("predicted_role").isin(*LABELS)).count() == 0
    assert scored.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    scored.unpersist()
