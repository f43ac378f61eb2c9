"""CSV files: wrong field counts, inferred types, published headers."""

from tallyflow.plans import segments
from tallyflow.sources.tables import columns_by_header, read_csv


def test_rows_with_a_wrong_field_count_are_dropped(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,z\n1,2,3\n4,5\n6,7,8,9\n10,11,12\n")
    setting = "spark.sql.csv.parser.columnPruning.enabled"
    before = spark.conf.get(setting)
    kept = read_csv(spark, str(tmp_path / "a.csv"), schema="x int, y int, z int", drop_malformed=True).select("x")
    assert [r.x for r in kept.collect()] == [1, 10] and spark.conf.get(setting) == before


def test_types_are_inferred_on_request(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,code,name\n1,2.5,ash\n2,3.0,oak\n")
    path = str(tmp_path / "a.csv")
    assert [kind for _, kind in read_csv(spark, path, infer=True).dtypes] == ["int", "double", "string"]
    assert [kind for _, kind in read_csv(spark, path).dtypes] == ["string"] * 3


def test_columns_are_found_by_header(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`House Number` int, PHYSICALID int, other int")
    assert columns_by_header(df, ["physical_id", "house_number"]).first().asDict() == {"physical_id": 2, "house_number": 1}


def test_trend_from_published_files(spark, tmp_path):
    (tmp_path / "tickets").mkdir()
    (tmp_path / "tickets/1.csv").write_text('Street Name,Issue Date,House Number,Violation County,Note\n'
                                            'Quay  St,05/01/2016,101,NY,"two\nlines"\n')
    (tmp_path / "tickets/2.csv").write_text("House Number,Street Name,Issue Date,Violation County\n103,QUAY ST,05/01/2016,NY\n")
    (tmp_path / "streets.csv").write_text("BOROCODE,PHYSICALID,FULL_STREE,ST_LABEL,L_LOW_HN,L_HIGH_HN,R_LOW_HN,R_HIGH_HN\n"
                                          "1,77,QUAY ST,,101,199,100,198\n")
    first, second = (segments.published_files(spark, str(tmp_path / "tickets" / name), str(tmp_path / "streets.csv"))
                     for name in ("1.csv", "2.csv"))
    rows = segments.segment_violation_trend(first[0].unionByName(second[0]), first[1]).collect()
    assert [(r.physical_id, r.c2015, r.c2016) for r in rows] == [(77, 0, 2)]
