"""SQL expressions for laying dates, seasons and arrival days."""

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_UNBOUNDED_SEASON = 2**32


def iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid.

    A plain cast is too lenient: it would parse ``2011`` as the first of January.
    """
    return f"IF({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"


def lay_start() -> str:
    """Return the earliest possible laying date of a brood's first egg."""
    return f"least({iso_date('laydate_min')}, {iso_date('laydate_observed')})"


def lay_end() -> str:
    """Return the latest possible laying date of a brood's first egg."""
    return f"greatest({iso_date('laydate_max')}, {iso_date('laydate_observed')})"


def event_date(start: str, end: str) -> str:
    """Format the ISO interval ``start/end``, even for a single day; null if either is null."""
    return f"concat(string({start}), '/', string({end}))"


def day_of_year(date: str) -> str:
    """Return the 1-based day of the year."""
    return f"dayofyear({date})"


def day_in_season(date: str, season: str = "breedingseason") -> str:
    """Return the day of the year if the date falls in the season's year, otherwise null."""
    return f"IF(year({date}) = {season}, {day_of_year(date)}, NULL)"


def decade(season: str = "breedingseason") -> str:
    """Return the first year of the season's decade."""
    return f"({season} - pmod({season}, 10))"


def first_season() -> str:
    """Return a location record's start season, or a sentinel before all seasons if it is null."""
    return f"coalesce(startseason, -{_UNBOUNDED_SEASON})"


def last_season() -> str:
    """Return a location record's end season, or a sentinel after all seasons if it is null."""
    return f"coalesce(endseason, {_UNBOUNDED_SEASON})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
