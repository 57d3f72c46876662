"""Column expressions for calendar attributes and fiscal periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date holidays, in MMdd format.
HOLIDAYS = {
    "americanholiday": ("0101", "0704", "1225", "1226"),
    "austrianholiday": ("0101", "0106", "0501", "0815", "1101", "1208", "1225", "1226"),
    "canadianholiday": ("0101", "0701", "1225", "1226"),
}

# Business seasons as (name, start, end), with inclusive MMdd bounds. All other days are "Normal".
SEASONS = (
    ("Winter break", "0101", "0106"),
    ("Summer break", "0701", "0831"),
    ("Christmas season", "1115", "1225"),
    ("Winter break", "1226", "1231"),
)


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the 21 date dimension attributes for a date, in column order."""
    month_day = F.date_format(date, "MMdd")
    week_start = F.trunc(date, "week")
    iso_year = F.extract(F.lit("YEAROFWEEK"), date)
    seasons = [
        F.when(month_day.between(start, end), name) for name, start, end in SEASONS
    ]
    return {
        "year": F.year(date),
        "month": F.month(date),
        "monthname": F.date_format(date, "MMMM"),
        "day": F.dayofmonth(date),
        "dayofyear": F.dayofyear(date),
        "weekdayname": F.date_format(date, "EEEE"),
        "calendarweek": F.weekofyear(date),
        "formatteddate": F.date_format(date, "dd. MM. yyyy"),
        "quartal": F.date_format(date, "'Q'Q"),
        "yearquartal": F.date_format(date, "yyyy/'Q'Q"),
        "yearmonth": F.date_format(date, "yyyy/MM"),
        "yearcalendarweek": F.format_string("%04d/%02d", iso_year, F.weekofyear(date)),
        "weekend": F.when(F.weekday(date) >= 5, "Weekend").otherwise("Weekday"),
        **{
            name: F.when(month_day.isin(*days), "Holiday").otherwise("No holiday")
            for name, days in HOLIDAYS.items()
        },
        "period": F.coalesce(*seasons, F.lit("Normal")),
        "cwstart": week_start,
        "cwend": F.date_add(week_start, 6),
        "monthstart": F.trunc(date, "month"),
        "monthend": F.last_day(date),
    }


def month_number(date: Column | str) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month with the given `month_number`."""
    return F.add_months(F.expr("DATE '1970-01-01'"), month_index)


def fiscal_year(date: Column | str, year_end_month: Column) -> Column:
    """Return the calendar year in which the date's fiscal year ends."""
    return F.year(date) + (F.month(date) > year_end_month).cast("int")
