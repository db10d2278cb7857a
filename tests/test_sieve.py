"""Compare pre-deduplication with a brute-force implementation on synthetic rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col

from airtally.operators import sieve
from airtally.sources.scratch import materialize
from tests.builders import create_df, collect_sorted_rows


@pytest.mark.parametrize("broadcast", [True, False])
def test_pre_deduplicate_keeps_unique_top_ranked_row_or_all_rows_per_key(
    spark, as_if_large, monkeypatch, settings, broadcast
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_BITMAPS", 100 * broadcast)
    rng = random.Random(5)
    keys = [(str(n), "single") for n in range(200)] + [
        ("a", None),
        (None, "a"),
        (None, None),
        ("", ""),
    ]
    keys += [
        (str(rng.randrange(15_000)), rng.choice(["", None])) for _ in range(40_000)
    ]
    rows = [(*key, rng.choice("abcd"), n) for n, key in enumerate(keys)]
    rows += [("crowded", "", "ab"[n == 0], n) for n in range(3 * sieve.HOT_KEY_ROWS)]
    rows_by_key = defaultdict(list)
    expected_resolved = []
    expected_unresolved = []
    for row in rows:
        rows_by_key[row[:2]].append(row)
    for group in rows_by_key.values():
        ranks = [rank for _, _, rank, _ in group]
        if ranks.count(max(ranks)) == 1 and len(group) < sieve.HOT_KEY_ROWS:
            expected_resolved.append(
                (*group[ranks.index(max(ranks))], sorted(set(ranks)))
            )
        else:
            expected_unresolved += group

    input_df = materialize(
        create_df(spark, "x string, y string, file string, n long", rows).coalesce(1)
    )
    (result,) = sieve.pre_deduplicate(
        sieve.DedupCandidates(input_df, ["x", "y"], col("file"), array("file"))
    )
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    assert sorted(collect_sorted_rows(result.settled), key=repr) == sorted(
        expected_resolved, key=repr
    )
    assert sorted(collect_sorted_rows(result.contested), key=repr) == sorted(
        expected_unresolved, key=repr
    )
