"""One key holding a third of the rows: results stay whole and exact."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.clean import Order, deduplicate
from strata.operators.features import add_record_id, percentile_ranks
from strata.operators.ranking import order_statistics, top_k_per_group
from strata.operators.versions import latest_version

N = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented rows: group "hot" and the value 1.5 each take a third of them.
    rnd = random.Random(17)
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        group = "hot" if hot else f"g{rnd.randrange(50)}"
        value = 1.5 if hot else round(rnd.uniform(0, 10), 2)
        rows.append((i, i % 2_000 if not hot else 7, group, value, float(i)))
    return spark.createDataFrame(rows, "id long, rid long, g string, v double, t double").repartition(8), rows


def test_deduplicating_a_hot_key_keeps_its_first_row(skewed):
    df, rows = skewed
    out = deduplicate(df, ["g", "v"], (Order("id"),))
    hot = out.filter(F.col("g") == "hot").collect()
    assert len(hot) == 1 and hot[0]["id"] == 0
    assert out.count() == len({(g, v) for _, _, g, v, _ in rows})


def test_latest_version_of_a_hot_reading(skewed):
    df, rows = skewed
    out = latest_version(df.select("rid", "g", "v", "t"), "rid", "t")
    hot = out.filter(F.col("rid") == 7).first()
    expected = max(r[4] for r in rows if r[1] == 7)
    assert hot["t"] == expected and out.count() == len({r[1] for r in rows})


def test_top_k_within_a_hot_group(skewed):
    df, rows = skewed
    top = top_k_per_group(df, ["g"], [F.col("t").desc()], 5, salt_cols=["id"], salts=16)
    got = [r["id"] for r in top.filter(F.col("g") == "hot").orderBy("position").collect()]
    assert got == sorted((r[0] for r in rows if r[2] == "hot"), reverse=True)[:5]


def test_ranks_and_medians_with_a_hot_value(skewed):
    df, rows = skewed
    ranks = percentile_ranks(df, "g", ["v"], ["pv"]).filter(F.col("g") == "hot")
    assert ranks.agg(F.min("pv"), F.max("pv")).first() == (0.0, 0.0)
    med = order_statistics(df, "v", ["g"], [("m", 0.5, "lower")]).filter(F.col("g") == "hot").first()
    assert med["m"] == 1.5 and med["rows"] == N // 3


def test_record_ids_stay_gap_free_with_a_hot_key(skewed):
    df, _ = skewed
    ids = [r["record_id"] for r in add_record_id(df, ["v", "id"], ranges=8).collect()]
    assert sorted(ids) == list(range(1, N + 1))
