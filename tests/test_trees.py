import pytest


def test_names_compare_exactly(spark):
    # Made-up park names that differ only by case, a trailing blank or an accent.
    rows = [
        (1, 1, 2015, "Parc X"), (2, 2, 2016, "Parc X "), (3, 3, 2015, "parc x"),
        (4, 4, 2016, "parc x"), (5, 5, 2015, ""), (6, 6, 2016, ""), (7, 7, 2015, None),
        (8, 8, 2016, None), (9, 9, 2015, "É"), (10, 10, 2015, "Z"), (11, 11, 2016, "  "),
    ]
    df = spark.createDataFrame(rows, "record_id long, emp_no long, survey_year int, nom_parc string")
    from ratelens.operators.relational import present
    from pyspark.sql import functions as F

    both = (
        df.where(present("nom_parc"))
        .groupBy("nom_parc")
        .agg(F.countDistinct("survey_year").alias("n"))
        .where("n = 2")
        .collect()
    )
    assert [r.nom_parc for r in both] == ["parc x"]
    ordered = [r.nom_parc for r in df.where(present("nom_parc")).select("nom_parc").distinct().orderBy("nom_parc").collect()]
    assert ordered == ["  ", "Parc X", "Parc X ", "Z", "parc x", "É"]
