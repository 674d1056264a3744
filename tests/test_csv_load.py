import datetime as dt

import pytest

from aerodim.plans.datasets import AIRLINE, AIRPORT, PLANE, ROUTE
from aerodim.plans.load import IncrementalLoad, csv_batch

DAY = dt.date(2024, 5, 1)
# Files made up for the test: two good records and one with a field missing.
FILES = {
    "airline": (AIRLINE, ['1,"Blue Air",,"BA","BLU","BLUE","X","Y"', '2,"Red",,"RD","RED",,"Y","N"', '3,"short"']),
    "airport": (AIRPORT, ['1,"A","C","X","AAA","AAAA",1.5,2.5,10,"1","E","Europe/Paris","airport","s"',
                          '2,"B","C","X","BBB","BBBB",1.5,2.5,\\N,"1","E","Europe/Paris","airport","s"', '3,"short"']),
    "plane": (PLANE, ["Name,IATA code,ICAO code", '"B747","744","B744"', '"A320","320","A320"', '"short"']),
    "route": (ROUTE, [",".join([*ROUTE.column_names, "line", "dataset", "problem", "_id_rule", "_version_rank"]),
                      '"L",1,"A",2,"B",3,,0,"738",a,b,c,d,e', '"L",1,"A",2,"C",3,,0,"738",a,b,c,d,e', '"short"']),
}


@pytest.mark.parametrize("name", FILES)
def test_folder_of_csv_files_loads_into_gold(spark, scratch, name):
    spec, lines = FILES[name]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in")
    loader = IncrementalLoad(spark, spec, f"{scratch}/out")
    report, = loader.run(csv_batch(spark, f"{scratch}/in", spec, DAY))
    assert (report.silver_rows, report.reject_rows, report.quarantined_lines, report.load_date) == (2, 0, 1, DAY)
    gold = loader.layers.gold.read()
    assert gold.count() == 2
    if name == "route":  # undeclared columns keep their names and values, whatever they are called
        assert tuple(gold.select("line", "dataset", "problem", "_id_rule", "_version_rank").first()) == tuple("abcde")
