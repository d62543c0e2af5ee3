"""The generic operators on a small made-up table with open key sets."""

from docspread.operators import discover as D
from docspread.session import configure


def parsed(spark, docs, groups):
    configure(spark)
    df = spark.createDataFrame(list(zip(range(len(docs)), groups, docs)), "id long, g string, t string")
    return df.selectExpr("id", "g", "t", "try_parse_json(t) AS _doc")


DOCS = ['{"a":1,"sub":{"x":1,"y":{"z":2}},"arr":[{"n":"p","v":1},{"n":"q","w":2}]}',
        '{"b":2,"sub":{"x":3},"arr":[null,{"v":5}]}', "{bad", None]
GROUPS = ["g1", "g2", "g1", None]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_discovery_operators(spark):
    p = parsed(spark, DOCS, GROUPS)
    assert rows(D.list_groups(p, "g"), "group_value") == [("g1",), ("g2",)]
    assert rows(D.discover_keys(p, "g"), "group_value", "key", "rows") == [
        ("g1", "a", 1), ("g1", "arr", 1), ("g1", "sub", 1), ("g2", "arr", 1), ("g2", "b", 1), ("g2", "sub", 1)]
    assert rows(D.discover_nested_keys(p, ["sub"]), "section", "key", "rows") == [("sub", "x", 2), ("sub", "y", 1)]
    assert rows(D.discover_array_keys(p, "arr", "n"), "key", "rows") == [("arr..v", 1), ("arr.p.v", 1), ("arr.q.w", 1)]
    leaves = rows(D.discover_leaf_paths(p, "t"), "label", "rows")
    assert leaves == [("a", 1), ("arr", 2), ("b", 1), ("sub.x", 2), ("sub.y.z", 1)]
