"""The calendar dimension's size and named rows."""

from stratus.functions.calendar import date_dimension


def test_calendar(spark):
    cal = date_dimension(spark)
    assert cal.count() == 32872
    assert cal.filter("weekend_flag = 1").count() == 9392
    rows = {r.time_key_id: r for r in cal.filter(
        "time_key_id in (20100101, 20100103, 20240103, 20240106, 20240229, 20241230, 20991231)").collect()}
    expect = {
        20100101: ("January", "enero", "Friday", "Viernes", 53, 0),
        20100103: ("January", "enero", "Sunday", "Domingo", 53, 1),
        20240103: ("January", "enero", "Wednesday", "Miercoles", 1, 0),
        20240106: ("January", "enero", "Saturday", "Sabado", 1, 1),
        20240229: ("February", "febrero", "Thursday", "Jueves", 9, 0),
        20241230: ("December", "diciembre", "Monday", "Lunes", 1, 0),
        20991231: ("December", "diciembre", "Thursday", "Jueves", 53, 0),
    }
    for key, want in expect.items():
        r = rows[key]
        assert (r.month_name, r.month_nombre, r.day_name, r.day_nombre, r.week, r.weekend_flag) == want
