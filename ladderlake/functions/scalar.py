"""Scalar expressions: win rates, tier labels, display names and calendar keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apex tiers from highest to lowest.
TIER_NAMES = ("CHALLENGER", "GRANDMASTER", "MASTER")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def win_rate(wins: "Column | str" = "wins", losses: "Column | str" = "losses") -> Column:
    """wins / (wins + losses) as an unrounded double from 0 to 1.

    Null when either count is null or no game was played, rather than an error
    or NaN, so the rate simply drops out of averages.
    """
    w, lo = _c(wins), _c(losses)
    return F.try_divide(w.cast("double"), (w + lo).cast("double"))


def tier_label(league: "Column | str" = "league") -> Column:
    """The tier name of a league: the league name in upper case."""
    return F.upper(_c(league))


def display_name(game_name: "Column | str" = "gameName", tag_line: "Column | str" = "tagLine") -> Column:
    """``gameName#tagLine`` exactly as given; null when either part is null."""
    return F.concat(_c(game_name), F.lit("#"), _c(tag_line))


def points_or_zero(points: "Column | str" = "leaguePoints") -> Column:
    """League points with a missing value read as 0, as collection does."""
    return F.coalesce(_c(points), F.lit(0).cast("bigint"))


def percentage(part: "Column | str", total: "Column | str") -> Column:
    """(part / total) * 100, dividing first as the published shares always have."""
    return (_c(part).cast("double") / _c(total).cast("double")) * F.lit(100.0)


def tier_score(tier: "Column | str" = "tier") -> Column:
    """3 for CHALLENGER, 2 for GRANDMASTER, 1 for MASTER, null otherwise; larger is higher."""
    t = _c(tier)
    return (
        F.when(t == TIER_NAMES[0], F.lit(3))
        .when(t == TIER_NAMES[1], F.lit(2))
        .when(t == TIER_NAMES[2], F.lit(1))
    )


def floor_div(value: "Column | str", divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    v = _c(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def utc_date(ts: "Column | str") -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_c(ts)), _MICROS_PER_DAY).cast("int"))


def local_date(ts: "Column | str", time_zone: "Column | str") -> Column:
    """The calendar date of a timestamp in the IANA time zone held by ``time_zone``.

    Pass ``F.lit("Asia/Seoul")`` for a fixed zone.
    """
    return utc_date(F.from_utc_timestamp(_c(ts), _c(time_zone)))


def month_start(ts: "Column | str") -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: "Column | str") -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
