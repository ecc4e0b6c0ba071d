import datetime as dt

from fleetsnap.operators.hierarchy import top_parents


def test_chains_cycles_orphans_and_self_links(spark):
    d = dt.date(2025, 4, 1)
    edges = [(d, "a", None), (d, "b", "a"), (d, "c", "b"), (d, "d", "c"),  # chain to a
             (d, "s", "s"),                                               # self link
             (d, "o", "zz"),                                              # parent absent
             (d, "p", "o"),                                               # under an orphan
             (d, "x", "y"), (d, "y", "x"),                                # two-node cycle
             (d, "t", "x")]                                               # leads into a cycle
    df = spark.createDataFrame(edges, "D date, N string, P string")
    got = {r.N: (r.TOP, r.DEPTH, r.ORPHAN, r.CYCLE) for r in top_parents(df, "D", "N", "P").collect()}
    assert got["a"] == ("a", 0, False, False)
    assert got["d"] == ("a", 3, False, False)
    assert got["s"] == ("s", 0, False, False)
    assert got["o"] == ("o", 0, True, False)
    assert got["p"] == ("o", 1, True, False)
    assert got["x"] == (None, None, False, True)
    assert got["t"] == (None, None, False, True)
