"""Estimated positions of incidents, on made-up rows."""

from riverbed.plans.incidents import incident_location_repair

INCIDENTS = "incident_number string, offense_code int, district string, lat double, long double, reporting_area string, street string"


def test_each_basis(spark, tmp_path):
    rows = [("p1", 1, "A", 10.0, 20.0, "7", "ELM"), ("p2", 1, "A", 20.0, 40.0, "7", "OAK"), ("p2", 1, "A", 20.0, 40.0, "7", "OAK"),
            ("p3", 1, "A", 50.0, 60.0, " ", "ELM"), ("p4", 1, None, 70.0, 80.0, "7", "ELM"), ("p5", 1, " ", 70.0, 80.0, "7", "ELM"),
            ("area", 1, "A", None, None, "7", "ELM"), ("street", 1, "A", -1.0, -1.0, " ", "ELM"), ("street", 1, "A", -1.0, -1.0, None, "ELM"),
            ("far", 1, "A", 91.0, 0.0, "8", "ELM"), ("bare", 1, "A", float("nan"), 0.0, None, None),
            ("lost", 1, "B", None, 3.0, "7", "ELM"), ("nowhere", 1, None, None, None, "7", "ELM"), ("blank", 1, " ", None, None, "7", "ELM")]
    spark.createDataFrame(rows, INCIDENTS).write.parquet(f"{tmp_path}/incidents.parquet")
    got = sorted((r.incident_number, r.basis, r.lat, r.long) for r in incident_location_repair(spark, str(tmp_path)).collect()
                 if not r.incident_number.startswith("p"))
    third = (50.0 / 3, 100.0 / 3)
    assert got == [("area", "area", *third), ("bare", "district", 25.0, 40.0), ("blank", "none", None, None),
                   ("far", "district", 25.0, 40.0), ("lost", "none", None, None), ("nowhere", "none", None, None),
                   ("street", "street", 30.0, 40.0), ("street", "street", 30.0, 40.0)]
