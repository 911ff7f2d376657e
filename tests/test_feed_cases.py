"""Parsing of landed CSV lines and JSON responses, on lines and bodies made up
for the test (header, blank and damaged lines included)."""

import datetime as dt

import pytest

from daybook.sources import candles as SC
from daybook.sources import responses as SR

LANDED = dt.datetime(2018, 11, 25)
D1 = dt.date(2018, 11, 20)


def lines(spark, texts, file_name="dump.csv", landed_at=LANDED, start_id=0):
    rows = [(start_id + i, "harbor", "BTC/USD", file_name, landed_at, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows,
        "line_id long, venue string, pair string, file_name string, landed_at timestamp_ntz, line_no int, line string",
    )


def test_csv_candle(spark):
    df = lines(spark, ["timestamp,open,high,low,close,volume,trades", "", "1542672000,4820.5,5100,4237,4385.25,88.125,9731"])
    (bar,) = SC.read_bars_csv(df).collect()
    assert (bar["date"], bar["close"], bar["volume"], bar["trades"]) == (D1, 4385.25, 88.125, 9731)


def test_csv_five_fields_keep_the_close(spark):
    (bar,) = SC.read_bars_csv(lines(spark, ["1542672000,61,64.5,58,59.75"])).collect()
    assert bar["close"] == 59.75 and bar["volume"] is None and bar["trades"] is None


def test_csv_lenient_fields(spark):
    df = lines(
        spark,
        [
            "  1542672000,1,1,1,17,12.5,12.0\r",  # spaces, a count written as 12.0, carriage return
            "1542758400,1,1,1,nan,1,1",  # nan close: no bar
            '1542844800,1,1,1,"18",1,1',  # quoted close: no bar
            "1542931200,1,1,1,19,,x",  # empty volume and a bad count become NULL
            "junk",
            "1543017600,1,1",  # too short
        ],
    )
    bars = {b["date"]: b for b in SC.read_bars_csv(df).collect()}
    assert set(bars) == {D1, dt.date(2018, 11, 23)}
    assert bars[D1]["trades"] == 12 and bars[D1]["volume"] == 12.5
    assert bars[dt.date(2018, 11, 23)]["volume"] is None and bars[dt.date(2018, 11, 23)]["trades"] is None
    reasons = sorted(r["reason"] for r in SC.candle_line_rejects(df).collect())
    assert reasons == ["bad_close", "bad_close", "short", "short"]


def test_csv_bad_timestamp(spark):
    df = lines(spark, ["2018-11-20,1,1,1,17,1,1", "inf,1,1,1,17,1,1"])
    assert SC.read_bars_csv(df).count() == 0
    assert sorted(r["reason"] for r in SC.candle_line_rejects(df).collect()) == ["bad_ts", "bad_ts"]


def test_csv_last_valid_line_wins(spark):
    df = lines(spark, ["1542672000,1,1,1,100,1,1", "1542675600,1,1,1,101,1,1", "1542679200,1,1,1,bad,1,1"])
    (bar,) = SC.read_bars_csv(df).collect()
    assert bar["close"] == 101.0


def test_csv_later_file_wins(spark):
    old = lines(spark, ["1542672000,1,1,1,100,1,1"], file_name="a.csv", landed_at=LANDED)
    new = lines(spark, ["1542672000,1,1,1,200,1,1"], file_name="b.csv", landed_at=LANDED + dt.timedelta(days=1), start_id=10)
    (bar,) = SC.read_bars_csv(old.unionByName(new)).collect()
    assert bar["close"] == 200.0


def responses(spark, bodies, fetched=dt.datetime(2018, 11, 22, 12)):
    rows = [(i, "harbor", "BTC/USD", fetched + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "response_id long, venue string, pair string, fetched_at timestamp_ntz, body string"
    )


CANDLE = '[1542672000,"4820.5","5100","4237","4385.25","4601.9","88.125",9731]'


def test_json_candle_takes_volume_not_vwap(spark):
    df = responses(spark, ['{"error":[],"result":{"XXBTZUSD":[' + CANDLE + '],"last":1542672000}}'])
    (bar,) = SR.read_bars_json(df).collect()
    assert (bar["date"], bar["close"], bar["volume"], bar["trades"]) == (D1, 4385.25, 88.125, 9731)


def test_json_pair_key_after_last(spark):
    df = responses(spark, ['{"error":[],"result":{"last":1542672000,"XBTUSD":[' + CANDLE + "]}}"])
    assert SR.read_bars_json(df).count() == 1


def test_json_error_is_quarantined(spark):
    df = responses(spark, ['{"error":["EGeneral:Too many requests"],"result":{}}', '{"error":[],"result":{"last":1}}'])
    assert SR.read_bars_json(df).count() == 0
    assert [r["response_id"] for r in SR.rejected_responses(df).collect()] == [0]


def test_json_bad_candle_spoils_only_itself(spark):
    body = '{"error":[],"result":{"P":[' + CANDLE + ',"oops",[1542758400,"1","1","1","","1","1",1]]}}'
    bars = SR.read_bars_json(responses(spark, [body])).collect()
    assert [b["date"] for b in bars] == [D1]


def test_json_text_that_looks_like_a_candle_is_none(spark):
    # Made up for the test: the second element is a string holding an array.
    body = '{"error":[],"result":{"P":[' + CANDLE + ',"[1542758400,1,1,1,7,1,1,1]"]}}'
    assert [b["date"] for b in SR.read_bars_json(responses(spark, [body])).collect()] == [D1]


def test_json_newest_response_wins_and_open_day_is_left_out(spark):
    first = '{"error":[],"result":{"P":[[1542672000,"1","1","1","100","1","1",1]]}}'
    second = '{"error":[],"result":{"P":[[1542672000,"1","1","1","101","1","1",1],[1542844800,"1","1","1","102","1","1",1]]}}'
    df = responses(spark, [first, second])
    bars = {b["date"]: b["close"] for b in SR.read_bars_json(df, complete_only=True).collect()}
    # Fetched on 2018-11-22 13:00, the 22nd is still open.
    assert bars == {D1: 101.0}


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Honolulu", "Asia/Tokyo"])
def test_bar_dates_do_not_depend_on_session_zone(spark, zone):
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        (bar,) = SC.read_bars_csv(lines(spark, ["1542672000,1,1,1,17,1,1"])).collect()
        assert bar["date"] == D1
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_hourly_files_give_the_whole_day(spark):
    start = 1542672000  # 2018-11-20
    first = lines(spark, [f"{start + 3600 * k},1,1,1,{10 + k},{v},{k}" for k, v in ((2, 5), (0, 2), (1, ""))], "a.csv")
    again = lines(spark, [f"{start + 3600 * k},1,1,1,{20 + k},7,1" for k in (2, 3)], "b.csv", LANDED + dt.timedelta(days=1))
    half_hours = lines(spark, [f"{start + s},1,1,1,99,100,1" for s in (0, 3600, 5400)], "c.csv", LANDED + dt.timedelta(days=2))
    daily = lines(spark, [f"{start + 86400 * k},1,1,1,98,100,1" for k in (0, 1)], "d.csv", LANDED + dt.timedelta(days=2))
    one = lines(spark, [f"{start},1,1,1,97,100,1"] * 2, "e.csv", LANDED + dt.timedelta(days=2))
    landed = first.union(again).union(half_hours).union(daily).union(one)
    assert [tuple(r)[2:] for r in SC.hourly_to_daily(landed).collect()] == [(D1, 23.0, 16.0, 3, 4, 3)]


def test_hours_that_start_late_are_compared_with_their_neighbours(spark):
    near = lines(spark, [f"{1542672000 + s},1,1,1,5,1,1" for s in (3500, 3700, 7300)], "near.csv")  # 200 seconds apart
    late = lines(spark, [f"{1542672000 + 3600 * k + 1799},1,1,1,6,1,1" for k in (0, 1, 5)], "late.csv")
    assert [tuple(r)[2:] for r in SC.hourly_to_daily(near.union(late)).collect()] == [(D1, 6.0, 3.0, 3, 3, 3)]


def test_hourly_lines_are_dealt_out_before_they_are_grouped(spark):
    """A task that groups what it reads holds its whole piece of the input."""
    plan = SC.hourly_to_daily(lines(spark, ["1542672000,1,1,1,17"]))._jdf.queryExecution().executedPlan().toString()
    steps = [step for line in reversed(plan.splitlines()) for step in ("Scan", "Exchange", "Aggregate") if step in line.split("(")[0].split("[")[0]]
    after_scans = [b for a, b in zip(steps, steps[1:]) if a == "Scan"]
    assert after_scans == ["Exchange", "Exchange"]
