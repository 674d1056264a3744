import pytest

from aerodim.plans.datasets import AIRLINE, PLANE, ROUTE
from aerodim.sources.csv import read_csv_by_header, read_csv_by_position, read_spec_csv_by_header, write_csv
from aerodim.sources.sinks import save_table


def _write_text(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_header_binding_by_name_across_reordered_files(spark, scratch):
    # Route files made up for the test.
    _write_text(spark, f"{scratch}/a", ["airline,src_airport,dest_airport,stops,rank",
                                        '"L1","AAA","BBB",0,7', '"L2",,"CCC",,'])
    _write_text(spark, f"{scratch}/b", ["rank,stops,dest_airport,src_airport,airline",
                                        '9,1,"ZZZ","YYY","L3"'])
    cols = (("airline", "STRING"), ("src_airport", "STRING"), ("dest_airport", "STRING"), ("stops", "INT"))
    df = read_csv_by_header(spark, [f"{scratch}/a", f"{scratch}/b"], cols, pass_through=True)
    got = sorted(tuple(r) for r in df.collect())
    assert df.columns == ["airline", "src_airport", "dest_airport", "stops", "rank"]
    assert got == [("L1", "AAA", "BBB", 0, "7"), ("L2", None, "CCC", None, None), ("L3", "YYY", "ZZZ", 1, "9")]


def test_missing_required_header_column_is_an_error(spark, scratch):
    _write_text(spark, f"{scratch}/p", ["Name,IATA Code", '"747","B74"'])
    with pytest.raises(ValueError, match="icao_code"):
        read_spec_csv_by_header(spark, f"{scratch}/p", PLANE)


def test_plane_headers_renamed_case_insensitively(spark, scratch):
    _write_text(spark, f"{scratch}/p", ["name,iata code,ICAO CODE", '"Boeing 747","744","B744"'])
    assert [tuple(r) for r in read_spec_csv_by_header(spark, f"{scratch}/p", PLANE).collect()] == [
        ("Boeing 747", "744", "B744")]


def test_headerless_first_line_is_data_and_codes_stay_text(spark, scratch):
    _write_text(spark, f"{scratch}/h1", ['1,"A",,"007","1E2",,"X","Y"', '2,"B",,"B2",,,"X","Y"'])
    _write_text(spark, f"{scratch}/h2", ['3,"C",,"C3",,,"X","Y"', '4,"D",,"D4",,,"X","Y"'])
    df = read_csv_by_position(spark, [f"{scratch}/h1", f"{scratch}/h2"], AIRLINE)
    got = sorted((r.airline_id, r.iata, r.icao) for r in df.collect())
    assert got == [(1, "007", "1E2"), (2, "B2", None), (3, "C3", None), (4, "D4", None)]


def test_csv_round_trip_keeps_spaces_quotes_and_tokens(spark, scratch):
    # Made-up values for the test: padding, quotes, commas, \N and non-ASCII text.
    rows = [(1, " lead", "trail ", 'a "q", b', "\\N", "Élan"), (2, None, "", " ", "x", "東京")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d string, e string")
    write_csv(df, f"{scratch}/out")
    cols = (("id", "BIGINT"), ("a", "STRING"), ("b", "STRING"), ("c", "STRING"), ("d", "STRING"), ("e", "STRING"))
    back = sorted(tuple(r) for r in read_csv_by_header(spark, f"{scratch}/out", cols).collect())
    assert back == [(1, " lead", "trail ", 'a "q", b', "\\N", "Élan"), (2, None, None, " ", "x", "東京")]


def test_unknown_format_or_mode_fails_before_writing(spark, scratch):
    df = spark.range(3)
    with pytest.raises(ValueError):
        save_table(df, f"{scratch}/j", file_format="json")
    with pytest.raises(ValueError):
        save_table(df, f"{scratch}/j", mode="merge", file_format="parquet")
    save_table(df, f"{scratch}/j", file_format="parquet")
    assert spark.read.parquet(f"{scratch}/j").count() == 3


def test_route_spec_passes_undeclared_columns(spark, scratch):
    header = ",".join([*ROUTE.column_names, "rank"])
    _write_text(spark, f"{scratch}/r", [header, '"L",1,"A",2,"B",3,"Y",0,"738 320",5'])
    df = read_spec_csv_by_header(spark, f"{scratch}/r", ROUTE)
    assert df.columns[-1] == "rank" and df.first()["rank"] == "5"
