"""One spelling for each city."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

from shopspark.plans import cleaning, places
from shopspark.session import job_dir
from shopspark.sources.folders import table_path


def _key(city):
    plain = "".join(c for c in unicodedata.normalize("NFD", city) if not unicodedata.category(c).startswith("M")).lower()
    return re.sub(r"[\W_]+", " ", plain).strip() or (city,)


def test_spellings_of_a_city(spark):
    # Made-up counts of spellings.
    rows = [("São D'Oeste", 2), ("Sao D Oeste ", 5), ("Sao D-Oeste", 5), ("--", 1), ("'", 9), ("", 1), ("Rio 2", 1), ("Rio", 3), ("RIO", 3)]
    got = {r.city: r.unified_city for r in places.unify_cities(spark.createDataFrame(rows, "city string, row_count long")).collect()}
    best = "Sao D Oeste "
    assert got == {"São D'Oeste": best, best: best, "Sao D-Oeste": best, "--": "--", "'": "'", "": "", "Rio 2": "Rio 2", "Rio": "RIO", "RIO": "RIO"}


def test_tables_are_written_with_unified_names(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.city: (r.row_count, r.unified_city) for r in places.unify_city_names(spark, folder).collect()}
    raw = cleaning.read_raw_tables(spark, folder, ["shop_customers", "sellers", "geolocation"])
    before = {name: cleaning.CLEANERS[name][0](raw[cleaning.CLEANERS[name][1][0]]) for name in places.CITY_COLUMNS}
    cities = {name: Counter(r[0] for r in df.select(places.CITY_COLUMNS[name]).collect()) for name, df in before.items()}
    counts, groups = sum(cities.values(), Counter()), defaultdict(list)
    missing = {name: c.get(None, 0) for name, c in cities.items()}
    del counts[None]
    for city, n in counts.items():
        groups[_key(city)].append((-n, city))
    assert got == {city: (n, min(groups[_key(city)])[1]) for city, n in counts.items()}
    for name, column in places.CITY_COLUMNS.items():
        written = spark.read.parquet(table_path(job_dir(spark, "unified-cities", folder), cleaning.CLEANED_NAMES[name]))
        assert written.columns == before[name].columns
        want = Counter()
        for city, n in cities[name].items():
            want[None if city is None else got[city][1]] += n
        assert Counter(r[0] for r in written.select(column).collect()) == want and want[None] == missing[name]
