"""Layouts of nested documents; all documents are made up for the test."""

from pyspark.sql import functions as F

from fleetsnap.operators.documents import layout, layout_changes


def test_fields_that_come_go_or_change(spark):
    docs = [("2025-04-01", '{"A": {"x": 1, "y": "a", "z": 2}}'), ("2025-04-01", '{"A": {"x": null}}'), ("2025-04-02", '{"B": {"x": 1}}'),
            ("2025-04-02", '{"A": {"x": 1.25, "y": 7, "w": null}}'), ("2025-04-02", None)]
    table = spark.createDataFrame(docs, "d string, j string").select(F.to_date("d").alias("CALC_DT"), F.parse_json("j").alias("DOC"))
    found = {(r.CALC_DT.day, r.FIELD): (r.DOC_COUNT, r.CHANGE) for r in layout_changes(layout(table, "DOC", ["A"], ["CALC_DT"])).collect()}
    assert found == {(1, "x"): (2, None), (1, "y"): (1, None), (1, "z"): (1, None), (2, "x"): (1, "RETYPED"),
                     (2, "y"): (1, "RETYPED"), (2, "w"): (1, "NEW"), (2, "z"): (None, "GONE")}


def test_documents_are_aggregated_whole(spark):
    docs = spark.createDataFrame([(1, '{"A": {"it\'s": 1, "x.y": "a"}}'), (1, '{"A": {"x.y": 2}}'), (2, '{"A": {}}')], "d int, j string")
    found = layout(docs.select("d", F.parse_json("j").alias("DOC")), "DOC", ["A"], ["d"])
    assert "variant_explode" not in found._jdf.queryExecution().toString()  # not one row for each field
    assert {(r.d, r.FIELD, r.DOC_COUNT, r.TYPE) for r in found.collect()} == {(1, "it's", 1, "BIGINT"), (1, "x.y", 2, "VARIANT")}
