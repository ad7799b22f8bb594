"""Column rules on small hand-made rows, including odd ones."""

import datetime
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from refinery.functions import band, decode_flag, has_date_shape, initial, parse_date, parse_double, parse_int, repair_date, round_half_away


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_date_shape(spark):
    cases = {
        "2023-12-31": True,
        "2024-01-15": True,
        "1999-09-09": True,
        "invalid-date": False,
        "2023/12/31": False,
        "2010-05-111": False,
        "2023-13-01": True,
        "2023-02-30": True,
        "": True,
        "2023-12-31\n": False,
        "2016-01-21 ": False,
        "٢٠٢٣-١٢-٣١": False,
        None: None,
    }
    got = dict(_one_col(spark, list(cases)).select("v", has_date_shape("v").alias("f")).collect())
    assert got == cases


def test_date_repair(spark):
    cases = {"2010-05-111": "2010-05-11", "2011-01-25 ": "2011-01-25", "2020-01-01": "2020-01-01", "bad": "bad", "": "", None: None, "31.12.2019x": "31.12.2019"}
    got = dict(_one_col(spark, list(cases)).select("v", repair_date("v").alias("r")).collect())
    assert got == cases


def test_parse_int(spark):
    cases = {"0901": 901, " 12 ": 12, "7.0": 7, "-7.9": -7, "+5": 5, "99.5": 99, "1,200": None, "12a": None, "": None, "n/a": None,
             "2147483647": 2147483647, "2147483648": None, "99999999999": None, "-2147483648": -2147483648, " 00014357243 ": 14357243, None: None}
    got = dict(_one_col(spark, list(cases)).select("v", parse_int("v").alias("i")).collect())
    assert got == cases


def test_parse_double(spark):
    cases = {"4332.89": 4332.89, " -13933.72 ": -13933.72, "1e2": 100.0, "1.5E-3": 0.0015, ".5": 0.5, "1.234,56": None, "EUR 100": None,
             "12 500.00": None, "--": None, "Infinity": None, "NaN": None, "1.5d": None, "": None, None: None}
    got = dict(_one_col(spark, list(cases)).select("v", parse_double("v").alias("d")).collect())
    assert got == cases


def test_parse_date(spark):
    import datetime as dt

    cases = {"2025-01-31": dt.date(2025, 1, 31), " 2025-01-31 ": dt.date(2025, 1, 31), "2025-2-5": dt.date(2025, 2, 5), "2023-13-01": None,
             "2023-02-30": None, "2025/01/31": None, "31.12.2019": None, "0901": None, "2010": None, "": None, "unknown": None, None: None}
    got = dict(_one_col(spark, list(cases)).select("v", parse_date("v").alias("d")).collect())
    assert got == cases


def test_initial_and_flag(spark):
    init = {"Yes": "Y", "no": "n", " Yes": " ", "Maybe": "M", "": "", None: None, "Österreich": "Ö"}
    assert dict(_one_col(spark, list(init)).select("v", initial("v")).collect()) == init
    flags = {"Y": True, "N": False, "y": None, "Yes": None, " Y": None, "Maybe": None, "": None, None: None}
    assert dict(_one_col(spark, list(flags)).select("v", decode_flag("v")).collect()) == flags


def test_size_band(spark):
    cases = {-1: "S", 0: "S", 99: "S", 100: "M", 999: "M", 1000: "L", 4782: "L", None: "L"}
    assert dict(_one_col(spark, list(cases), "int").select("v", band("v")).collect()) == cases


def _exact(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round_half_away_on_exact_binary_value(spark):
    rng = random.Random(7)
    values = [2.675, -2.675, 0.125, -0.125, 1.005, 0.015, 0.005, 0.0049999, 1e-7, 2.0**52 + 0.5, 123456789.125, 0.0, -0.0]
    values += [rng.uniform(-1e6, 1e6) for _ in range(2000)]
    values += [round(rng.uniform(0, 1e5), 3) for _ in range(2000)]
    values += [rng.uniform(0, 1e3) * rng.choice([0.9312, 0.0879, 1.0125, 0.00624222]) for _ in range(2000)]
    values += [math.ldexp(rng.uniform(1, 2), e) for e in range(-40, 56) for _ in range(20)]
    values += [math.nextafter(h, to) for _ in range(500) for h in [(rng.randrange(2 ** rng.randrange(1, 50)) + 0.5) / 100] for to in (0, h, math.inf)]
    rows = _one_col(spark, values, "double").select("v", round_half_away("v").alias("r")).collect()
    for v, r in rows:
        want = _exact(v) if abs(v) < 2.0**52 else v
        assert r == want or (math.isclose(r, want, abs_tol=0) and r == 0), (v, r, want)
    nulls = _one_col(spark, [None, float("nan")], "double").select(round_half_away("v").alias("r")).collect()
    assert nulls[0]["r"] is None and math.isnan(nulls[1]["r"])


def test_rounding_runs_as_compiled_code(spark, capsys):
    spark.range(1).select(round_half_away(F.col("id") / 7)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000, "the JVM only interprets longer methods"


def test_casts_never_throw_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    junk = ["x", "1e999", "9" * 60, "-", "#N/A", "2025-99-99"]
    df = _one_col(spark, junk).select(parse_int("v"), parse_double("v"), parse_date("v"), F.col("v"))
    assert df.count() == len(junk)


def test_white_space_around_numbers_and_dates_is_read_without_trimming(spark):
    space = " \t\n\r\x0b\x0c"
    texts = [f"{before}{text}{after}" for text in ("7.5", "2024-2-29") for before in ("", *space, space) for after in ("", *space, space)]
    rows = _one_col(spark, texts).select("v", parse_int("v").alias("i"), parse_double("v").alias("d"), parse_date("v").alias("t"), parse_date(repair_date("v")).alias("r"))
    for v, i, d, t, _ in rows.collect():
        assert (i, d, t) == ((7, 7.5, None) if "7.5" in v else (None, None, datetime.date(2024, 2, 29)))
    assert "trim(" not in rows._jdf.queryExecution().optimizedPlan().toString()
