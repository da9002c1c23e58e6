"""Items beaten by others of their group, on made-up rows."""

from riverbed.operators.best_value import with_beaten_by


def test_ties_groups_and_repeats(spark):
    rows = [(1, "a", 90, 10.0), (2, "a", 90, 10.0), (3, "a", 90, 12.0), (4, "a", 95, 12.0), (5, "a", 80, 9.0),
            (6, "a", 80, 50.0), (7, "b", 1, 99.0)]
    df = spark.createDataFrame(rows, "id int, kind string, points int, price double")
    got = {r.id: r.beaten_by for r in with_beaten_by(df, df, "kind", "points", "price").collect()}
    assert got == {1: 0, 2: 0, 3: 3, 4: 0, 5: 0, 6: 5, 7: 0}
    assert with_beaten_by(df.limit(0), df.limit(0), "kind", "points", "price").count() == 0
