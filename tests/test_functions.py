import datetime as dt
import random

import pytest

from shopspark.functions import nan_to_null, parse_timestamp, title_case, upper_case, whole_days


def _python_title(s):
    """Brute-force title case: first letter of each run of letters upper, rest lower."""
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def test_title_case_examples(spark):
    cases = {
        "credit_card": "Credit_Card",
        "CREDIT_CARD": "Credit_Card",
        "Credit card": "Credit Card",
        "d'oeste": "D'Oeste",
        "mogi-guacu": "Mogi-Guacu",
        "4o centenario": "4O Centenario",
        "ÁGUA BOA": "Água Boa",
        "x-açu  ": "X-Açu  ",
        "Travel_Jewellery": "Travel_Jewellery",
        "ßtraße": "ßtraße",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got[None] is None
    for k, v in cases.items():
        assert got[k] == v


def test_title_case_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcXYZ éÉçÇãÕ-'_09 ."
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    for r in df.select("s", title_case("s").alias("t")).collect():
        assert r["t"] == _python_title(r["s"])
        assert len(r["t"]) == len(r["s"])


def test_upper_case(spark):
    df = spark.createDataFrame([("sp",), ("Rj",), (None,)], "s string")
    assert [r[0] for r in df.select(upper_case("s")).collect()] == ["SP", "RJ", None]


def test_parse_timestamp_valid_and_null(spark):
    df = spark.createDataFrame([("2021-01-04 10:00:05",), (None,)], "s string")
    rows = df.select(parse_timestamp("s").alias("t")).collect()
    assert rows[0]["t"] == dt.datetime(2021, 1, 4, 10, 0, 5)
    assert rows[1]["t"] is None
    assert df.select(parse_timestamp("s").alias("t")).schema["t"].dataType.typeName() == "timestamp_ntz"


@pytest.mark.parametrize("bad", ["2021-02-30 10:00:00", "2021-1-04 10:00:00", "04/01/2021", "2021-01-04"])
def test_parse_timestamp_rejects_malformed(spark, bad):
    df = spark.createDataFrame([(bad,)], "s string")
    with pytest.raises(Exception):
        df.select(parse_timestamp("s")).collect()


def test_whole_days_are_elapsed_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 3, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(whole_days("a", "b")).first()[0] == 1


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1.0, "NaN"), (float("nan"), "x"), (None, None)], "v double, s string")
    rows = nan_to_null(df).collect()
    assert [r["v"] for r in rows] == [1.0, None, None]
    assert rows[0]["s"] == "NaN"


def test_title_case_keeps_the_length_of_dotted_capital_i(spark):
    row = spark.createDataFrame([("xİa",)], "s string").select(title_case("s").alias("t"), title_case(title_case("s")).alias("again")).first()
    assert row.t == row.again == "Xia"
