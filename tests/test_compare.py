from presswork.plans.compare import compare_tables

SCHEMA = "id string, text string, words int"


def _differences(spark, left, right):
    row = compare_tables("t", spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)).first()
    return row.left_rows, row.right_rows, row.only_left, row.only_right


def test_rows_that_differ_only_in_blanks_or_borders_of_texts_are_told_apart(spark):
    same = [("a", "x", 1), ("a", "x", 1), (None, None, None)]
    assert _differences(spark, same, list(reversed(same))) == (3, 3, 0, 0)
    assert _differences(spark, same, same[1:]) == (3, 2, 1, 0)
    assert _differences(spark, [("a", None, 1)], [("a", "", 1)]) == (1, 1, 1, 1)
    assert _differences(spark, [("ab", "c", 1)], [("a", "bc", 1)]) == (1, 1, 1, 1)
    assert _differences(spark, [("a", "1:b", 1)], [("a1:", "b", 1)]) == (1, 1, 1, 1)
    assert _differences(spark, [("a", "x", 1)], [("a", "x", None)]) == (1, 1, 1, 1)
    assert _differences(spark, [], []) == (0, 0, 0, 0)


def test_comparing_tables_does_not_shuffle_their_texts(spark, capsys):
    rows = spark.createDataFrame([("a", "x", 1)], SCHEMA)
    compare_tables("t", rows, rows).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(" in line]
    assert exchanges and not any("text#" in line for line in exchanges)
