"""Population bodies whose data array holds more than plain records."""

from pyspark.sql import functions as F

from statlake.sources.population import data_array


def test_every_array_counts_and_odd_elements_stay_apart(spark):
    bodies = ['{"data":[1,2]}', '{"data":[{"ID Year":2020,"Population":5.0},7,{"ID Year":"2021","Population":null}]}',
              '{"data":[]}', '{"data":{"a":1}}', '{"error":"x"}', "no json", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "k int, body string").select("k", data_array("body").alias("d"))
    found = {r.k: r.d for r in rows.select("k", F.transform("d", lambda r: F.struct(r["ID Year"], r["Population"])).alias("d")).collect()}
    assert [None if found[k] is None else len(found[k]) for k in range(7)] == [2, 3, 0, None, None, None, None]
    assert [tuple(r) for r in found[1]] == [(2020, 5), (None, None), (2021, None)]
