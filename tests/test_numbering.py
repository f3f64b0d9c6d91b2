import collections

from folioforge.operators.numbering import exclusive_running_max, exclusive_running_sum, row_numbers


def _brute_offsets(rows):
    """Exclusive running sum of v per g in k order, computed in Python."""
    by_group = collections.defaultdict(list)
    for g, k, v in rows:
        by_group[g].append((k, v))
    want = {}
    for g, items in by_group.items():
        total = 0
        for k, v in sorted(items):
            want[(g, k)] = total
            total += v or 0
    return want


def test_running_sum_matches_brute_force_with_a_hot_group(spark):
    # One group holds most rows so it spans several range partitions; values
    # include nulls and one group key is null.
    rows = [("hot", k, (k * 7) % 5 if k % 11 else None) for k in range(3000)]
    rows += [("cold", k, k) for k in range(5)] + [(None, k, 2) for k in range(4)]
    df = spark.createDataFrame(rows, "g string, k int, v long")
    got = exclusive_running_sum(df, "v", order=["k"], groups=["g"], partitions=7).collect()
    assert len(got) == len(rows)
    assert {(r.g, r.k): r.offset for r in got} == _brute_offsets(rows)


def test_running_sum_without_groups_is_a_global_prefix_sum(spark):
    rows = [(k, k % 3) for k in range(500)]
    df = spark.createDataFrame(rows, "k int, v long")
    got = exclusive_running_sum(df, "v", order=["k"], partitions=5).collect()
    want = _brute_offsets([(None, k, v) for k, v in rows])
    assert {r.k: r.offset for r in got} == {k: o for (_, k), o in want.items()}


def test_row_numbers_count_from_one_per_group(spark):
    rows = [("a", 5), ("a", 1), ("b", 9), ("a", 3), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, k int")
    got = {(r.g, r.k): r.row_no for r in row_numbers(df, order=["k"], groups=["g"]).collect()}
    assert got == {("a", 1): 1, ("a", 3): 2, ("a", 5): 3, ("b", 2): 1, ("b", 9): 2}


def test_empty_input_gives_empty_output(spark):
    df = spark.createDataFrame([], "g string, k int, v long")
    assert exclusive_running_sum(df, "v", order=["k"], groups=["g"]).count() == 0


def test_running_max_sees_all_earlier_rows(spark):
    rows = [(k, (k * 37) % 101 if k % 5 else None) for k in range(400)]
    df = spark.createDataFrame(rows, "k int, v long")
    got = {r.k: r.max_before for r in exclusive_running_max(df, "v", order=["k"], partitions=6).collect()}
    assert got == {k: max((v for _, v in rows[:k] if v is not None), default=None) for k, _ in rows}
