"""Calendar fields, week bounds, localized names and relative dates as ``Column``s.

Conventions: ``week_start``/``week_end`` are Sunday-to-Saturday weeks;
``iso_week_*`` are Monday-to-Sunday.  ``week_of_year`` is the ISO 8601 week
number.  Anything relative to "today" takes an explicit ``as_of`` date so runs
are reproducible; pass ``F.current_date()`` for the live clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names Monday..Sunday and month names January..December, per language.
DAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "de": ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag"],
    "nl": ["maandag", "dinsdag", "woensdag", "donderdag", "vrijdag", "zaterdag", "zondag"],
    "fr": ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"],
    "es": ["lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"],
    "it": ["lunedì", "martedì", "mercoledì", "giovedì", "venerdì", "sabato", "domenica"],
    "pt": ["segunda-feira", "terça-feira", "quarta-feira", "quinta-feira", "sexta-feira", "sábado", "domingo"],
    "pl": ["poniedziałek", "wtorek", "środa", "czwartek", "piątek", "sobota", "niedziela"],
    "da": ["mandag", "tirsdag", "onsdag", "torsdag", "fredag", "lørdag", "søndag"],
    "sv": ["måndag", "tisdag", "onsdag", "torsdag", "fredag", "lördag", "söndag"],
    "tr": ["Pazartesi", "Salı", "Çarşamba", "Perşembe", "Cuma", "Cumartesi", "Pazar"],
    "cs": ["pondělí", "úterý", "středa", "čtvrtek", "pátek", "sobota", "neděle"],
    "fi": ["maanantai", "tiistai", "keskiviikko", "torstai", "perjantai", "lauantai", "sunnuntai"],
}
MONTH_NAMES = {
    "en": ["January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November", "December"],
    "de": ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
           "September", "Oktober", "November", "Dezember"],
    "nl": ["januari", "februari", "maart", "april", "mei", "juni", "juli", "augustus",
           "september", "oktober", "november", "december"],
    "fr": ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
           "septembre", "octobre", "novembre", "décembre"],
    "es": ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
           "septiembre", "octubre", "noviembre", "diciembre"],
    "it": ["gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno", "luglio", "agosto",
           "settembre", "ottobre", "novembre", "dicembre"],
    "pt": ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto",
           "setembro", "outubro", "novembro", "dezembro"],
    "pl": ["styczeń", "luty", "marzec", "kwiecień", "maj", "czerwiec", "lipiec", "sierpień",
           "wrzesień", "październik", "listopad", "grudzień"],
    "da": ["januar", "februar", "marts", "april", "maj", "juni", "juli", "august",
           "september", "oktober", "november", "december"],
    "sv": ["januari", "februari", "mars", "april", "maj", "juni", "juli", "augusti",
           "september", "oktober", "november", "december"],
    "tr": ["Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran", "Temmuz", "Ağustos",
           "Eylül", "Ekim", "Kasım", "Aralık"],
    "cs": ["leden", "únor", "březen", "duben", "květen", "červen", "červenec", "srpen",
           "září", "říjen", "listopad", "prosinec"],
    "fi": ["tammikuu", "helmikuu", "maaliskuu", "huhtikuu", "toukokuu", "kesäkuu", "heinäkuu",
           "elokuu", "syyskuu", "lokakuu", "marraskuu", "joulukuu"],
}
# Abbreviated names where a language has a fixed convention.
SHORT_DAY_NAMES = {
    "en": ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"],
    "de": ["Mo", "Di", "Mi", "Do", "Fr", "Sa", "So"],
}
SHORT_MONTH_NAMES = {
    "en": ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"],
    "de": ["Jan", "Feb", "Mär", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"],
}


def as_date(value) -> Column:
    """A ``Column`` date from a Column, ``datetime.date`` or 'yyyy-MM-dd' text."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def day_of_month(d: Column) -> Column:
    return F.dayofmonth(d)


def day_of_year(d: Column) -> Column:
    return F.dayofyear(d)


def day_of_week(d: Column, isoweek: bool = True) -> Column:
    """ISO: Monday 1 .. Sunday 7; otherwise Sunday 1 .. Saturday 7."""
    return (F.weekday(d) + 1) if isoweek else F.dayofweek(d)


_PART_FUNCS = {
    "year": F.year, "quarter": F.quarter, "month": F.month, "day": F.dayofmonth,
    "dayofmonth": F.dayofmonth, "dayofyear": F.dayofyear, "doy": F.dayofyear,
    "dayofweek": F.dayofweek, "dow": F.dayofweek, "week": F.weekofyear,
    "hour": F.hour, "minute": F.minute,
}


def date_part(datepart: str, d: Column) -> Column:
    """A named calendar field; names Spark's ``date_part`` rejects are mapped."""
    part = datepart.lower()
    if part in _PART_FUNCS:
        return _PART_FUNCS[part](d)
    return F.date_part(F.lit(part), d)


def week_start(d: Column) -> Column:
    """The Sunday on or before the date."""
    d = d.cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(d: Column) -> Column:
    """The Saturday on or after the date."""
    return F.date_add(week_start(d), 6)


def week_of_year(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d)


def iso_week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    d = d.cast("date")
    return F.date_sub(d, F.weekday(d))


def iso_week_end(d: Column) -> Column:
    """The Sunday on or after the date."""
    return F.date_add(iso_week_start(d), 6)


def iso_week_of_year(d: Column) -> Column:
    return F.weekofyear(d)


def iso_year_week(d: Column) -> Column:
    """ISO week label 'YYYY-Www' using the ISO week-numbering year."""
    year = F.extract(F.lit("YEAROFWEEK"), d.cast("date"))
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def _names(table: dict, language: str) -> Column:
    if language not in table:
        raise ValueError(f"no names for language {language!r}")
    return F.array(*[F.lit(n) for n in table[language]])


def day_name(d: Column, short: bool = True, language: str = "en") -> Column:
    """Day name in ``language``; short names exist for 'en' and 'de'."""
    table = SHORT_DAY_NAMES if short else DAY_NAMES
    return F.element_at(_names(table, language), F.weekday(d) + 1)


def month_name(d: Column, short: bool = True, language: str = "en") -> Column:
    """Month name in ``language``; every month, December included, has a name."""
    table = SHORT_MONTH_NAMES if short else MONTH_NAMES
    return F.element_at(_names(table, language), F.month(d))


def convert_timezone(ts: Column, target_tz: str, source_tz: str = "UTC") -> Column:
    """Wall-clock time in ``source_tz`` shown as wall-clock time in ``target_tz``."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), ts.cast("timestamp_ntz"))


def n_days_ago(n: int, d) -> Column:
    return F.date_sub(as_date(d), n)


def n_days_away(n: int, d) -> Column:
    return F.date_add(as_date(d), n)


def yesterday(d) -> Column:
    return n_days_ago(1, d)


def tomorrow(d) -> Column:
    return n_days_away(1, d)


def n_weeks_ago(n: int, as_of) -> Column:
    """Monday starting the week that holds ``as_of`` minus ``n`` weeks."""
    return F.trunc(F.date_sub(as_date(as_of), 7 * n), "week")


def n_weeks_away(n: int, as_of) -> Column:
    return F.trunc(F.date_add(as_date(as_of), 7 * n), "week")


def last_week(as_of) -> Column:
    return n_weeks_ago(1, as_of)


def next_week(as_of) -> Column:
    return n_weeks_away(1, as_of)


def n_months_ago(n: int, as_of) -> Column:
    """First day of the month ``n`` months before the month of ``as_of``."""
    return F.trunc(F.add_months(as_date(as_of), -n), "month")


def n_months_away(n: int, as_of) -> Column:
    return F.trunc(F.add_months(as_date(as_of), n), "month")


def last_month(as_of) -> Column:
    return n_months_ago(1, as_of)


def next_month(as_of) -> Column:
    return n_months_away(1, as_of)


def last_month_name(as_of, short: bool = True, language: str = "en") -> Column:
    return month_name(last_month(as_of), short, language)


def next_month_name(as_of, short: bool = True, language: str = "en") -> Column:
    return month_name(next_month(as_of), short, language)


def last_month_number(as_of) -> Column:
    return F.month(last_month(as_of))


def next_month_number(as_of) -> Column:
    return F.month(next_month(as_of))


def months_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def periods_since(col: Column, period: str, as_of) -> Column:
    """Whole periods from ``col`` to ``as_of``, counted as boundaries crossed."""
    now = as_date(as_of)
    d = col.cast("date")
    if period == "day":
        return F.datediff(now, d)
    if period == "week":
        return (F.datediff(F.trunc(now, "week"), F.trunc(d, "week")) / 7).cast("int")
    if period == "month":
        return (months_index(now) - months_index(d)).cast("int")
    if period == "quarter":
        return ((F.year(now) * 4 + F.quarter(now)) - (F.year(d) * 4 + F.quarter(d))).cast("int")
    if period == "year":
        return (F.year(now) - F.year(d)).cast("int")
    raise ValueError(f"unknown period {period!r}")


def round_timestamp(ts: Column) -> Column:
    """Nearest midnight; noon rounds up."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(12), ts)).cast("timestamp_ntz")
