"""Rankings, top-n with ties and top members."""

from starspark.operators.ranking import max_member, rank_desc, top_n_with_ties


def test_rank_desc_shares_ranks_on_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 7), ("d", 5), ("e", 5)], "k string, v long")
    got = {r.k: r.r for r in rank_desc(df, "v", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}


def test_top_n_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 10), ("b", 9), ("c", 9), ("d", 8), ("e", 8), ("f", 8), ("g", 1), ("h", None)],
                               "k string, v long")
    assert sorted(r.k for r in top_n_with_ties(df, "v", 4).collect()) == ["a", "b", "c", "d", "e", "f"]
    assert sorted(r.k for r in top_n_with_ties(df, "v", 1).collect()) == ["a"]
    assert sorted(r.k for r in top_n_with_ties(df, "v", 50).collect()) == list("abcdefg")


def test_max_member_breaks_ties_by_smallest_member_and_ignores_null(spark):
    df = spark.createDataFrame([("x", "b", 5), ("x", "a", 5), ("x", "c", None), ("y", "z", 1), ("y", "q", 0)],
                               "cell string, member string, n long")
    got = {r.cell: (r.top, r.n_top) for r in max_member(df, ["cell"], "member", "n", "top", "n_top").collect()}
    assert got == {"x": ("a", 5), "y": ("z", 1)}
