import os

from pyspark.sql import functions as F

from ratelens.sources.text_files import read_csv_table, read_lines, read_rating_files


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "lines")
    os.makedirs(folder)
    # Made-up files large enough to be read in several splits.
    for name, n in [("a.txt", 3000), ("b.txt", 10)]:
        _write(os.path.join(folder, name), "".join(f"{name}-{i}\n" for i in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for r in got:
        assert r.value == f"{os.path.basename(r.file_name)}-{r.line_no}"
    assert len(got) == 3010


def test_header_lines_are_dropped(spark, tmp_dir):
    path = os.path.join(tmp_dir, "h.txt")
    _write(path, "id,name\n1,x\nid,name\n2,y\n")
    assert [r.value for r in read_lines(spark, path, drop_header=True).orderBy("line_no").collect()] == ["1,x", "2,y"]


def test_latin1_csv_with_quoted_comma(spark, tmp_dir):
    path = os.path.join(tmp_dir, "parks.csv")
    # Made-up rows: an accented name, a quoted comma and an empty field.
    _write(path, 'id,Nom_parc\n1,"Parc Émile, nord"\n2,\n3,Zoo\n', encoding="latin-1")
    rows = read_csv_table(spark, path, encoding="ISO-8859-1").orderBy("id").collect()
    assert [r.Nom_parc for r in rows] == ["Parc Émile, nord", None, "Zoo"]
    empty = os.path.join(tmp_dir, "empty.csv")
    _write(empty, "id,Nom_parc\n")
    assert read_csv_table(spark, empty).count() == 0


def test_rating_files(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ratings.dat")
    _write(path, "1::10::5::978300760\n2::20::x::978300760\n\n3::30::1::978300761\n")
    good, bad = read_rating_files(spark, path)
    assert sorted((r.line_no, r.user_id, r.rating) for r in good.collect()) == [(1, 1, 5.0), (4, 3, 1.0)]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3]
