"""The claim model: its split, its laws, and a reloaded copy."""

import math
import os
import random

import pytest
from riskloom.plans import claim_outcomes as co
from riskloom.plans.common import report_path
from tests.conftest import data_root


@pytest.fixture(scope="module")
def disputes(spark):
    """Claims invented for the test: one word decides how the dispute ends."""
    rng = random.Random(2)
    words = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(900):
        won = rng.random() < 0.3
        text = rng.choices(words, k=rng.randint(3, 200)) + ["receipt" if won else "parcel"]
        rng.shuffle(text)
        status = rng.choice(["open", "under_review"]) if i % 5 == 0 else "won" if won else rng.choice(["lost", "accepted"])
        rows.append((f"d{i}", status, " ".join(text)))
    rows += rows[:30] + [("empty", "won", None), ("blank", "lost", ""), ("none", "open", None), (None, "won", "word1")]
    return spark.createDataFrame(rows, "dispute_id string, dispute_status string, claim_text string")


def test_one_outcome_only(spark, disputes):
    assert co.fit_claim_model(co.settled_cases(disputes.where("dispute_status <> 'won'")).where("role = 'train'")) is None
    assert co.settled_cases(disputes.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_feed(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = co.claim_outcome_model(spark, base).collect()
    ids = spark.read.parquet(f"{base}/disputes.parquet").select("dispute_id").distinct().count()
    assert len(rows) == ids and all(0 <= row.win_score <= 1 for row in rows)
    assert {row.role for row in rows} == {"train", "test", "open"}
    assert spark.read.parquet(report_path(spark, base, "claim_outcome_model", "test_figures")).first().roc_auc is not None
