"""Declared schemas for the landed tables and the records derived from them.

Tables are always read with these schemas instead of inferring one: inference
costs an extra pass and silently changes types when a column is all null.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEAGUES = _struct(("league", StringType()), ("tier_order", IntegerType()), ("entry_cap", IntegerType()))

PLATFORMS = _struct(("platform", StringType()), ("region", StringType()), ("time_zone", StringType()))

PLAYER_SNAPSHOTS = _struct(
    ("snapshot_id", LongType()),
    ("platform", StringType()),
    ("collected_at", TimestampType()),
    ("tier", StringType()),
    ("summonerName", StringType()),
    ("puuid", StringType()),
    ("leaguePoints", LongType()),
    ("rank", StringType()),
    ("wins", LongType()),
    ("losses", LongType()),
)

LADDER_PAYLOADS = _struct(
    ("fetch_id", LongType()),
    ("run_id", LongType()),
    ("platform", StringType()),
    ("league", StringType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

ACCOUNT_LOOKUPS = _struct(
    ("lookup_id", LongType()),
    ("run_id", LongType()),
    ("puuid", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

SNAPSHOT_MANIFEST = _struct(
    ("path", StringType()),
    ("run_id", LongType()),
    ("platform", StringType()),
    ("scheduled_at", TimestampType()),
    ("layout", StringType()),
)

SNAPSHOT_FILES = _struct(
    ("path", StringType()),
    ("modificationTime", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

OBJECT_VERSIONS = _struct(
    ("version_id", LongType()),
    ("platform", StringType()),
    ("written_at", TimestampType()),
    ("object_name", StringType()),
    ("content", BinaryType()),
)

TABLES = {
    "leagues": LEAGUES,
    "platforms": PLATFORMS,
    "player_snapshots": PLAYER_SNAPSHOTS,
    "ladder_payloads": LADDER_PAYLOADS,
    "account_lookups": ACCOUNT_LOOKUPS,
    "snapshot_manifest": SNAPSHOT_MANIFEST,
    "snapshot_files": SNAPSHOT_FILES,
    "outage_payloads": LADDER_PAYLOADS,
    "object_versions": OBJECT_VERSIONS,
}

# One ladder entry inside a league response body; other fields are ignored.
LADDER_ENTRY = _struct(
    ("puuid", StringType()),
    ("leaguePoints", LongType()),
    ("rank", StringType()),
    ("wins", LongType()),
    ("losses", LongType()),
)


def as_written(record: StructType) -> StructType:
    """``record`` as JSON may hold it: a whole number can have a decimal point, as in 1500.0."""
    return _struct(*[(f.name, DoubleType() if f.dataType == LongType() else f.dataType) for f in record])


LEAGUE_BODY = _struct(("entries", ArrayType(as_written(LADDER_ENTRY))))

# The two display-name fields of an account response body.
ACCOUNT_BODY = _struct(("gameName", StringType()), ("tagLine", StringType()))

# A raw player record as written to and read from snapshot documents.
RAW_RECORD = _struct(
    ("tier", StringType()),
    ("summonerName", StringType()),
    ("puuid", StringType()),
    ("leaguePoints", LongType()),
    ("rank", StringType()),
    ("wins", LongType()),
    ("losses", LongType()),
)

TIER_SUMMARY = _struct(
    ("snapshot_id", LongType()),
    ("tier", StringType()),
    ("averageWinRate", DoubleType()),
    ("averageLeaguePoints", DoubleType()),
    ("numberOfPlayers", LongType()),
)

BACKFILL_SUMMARY = _struct(
    ("platform", StringType()),
    ("collected_date", DateType()),
    ("snapshot_id", LongType()),
    ("tier", StringType()),
    ("averageWinRate", DoubleType()),
    ("averageLeaguePoints", DoubleType()),
    ("numberOfPlayers", LongType()),
)

GATE_VERDICT = _struct(
    ("path", StringType()),
    ("layout", StringType()),
    ("length", LongType()),
    ("records", LongType()),
    ("failed_check", StringType()),
)

FLAT_ENTRY = _struct(
    ("fetch_id", LongType()),
    ("run_id", LongType()),
    ("platform", StringType()),
    ("league", StringType()),
    ("fetched_at", TimestampType()),
    ("pos", IntegerType()),
    ("puuid", StringType()),
    ("leaguePoints", LongType()),
    ("rank", StringType()),
    ("wins", LongType()),
    ("losses", LongType()),
)

ACCOUNTS = _struct(
    ("puuid", StringType()),
    ("gameName", StringType()),
    ("tagLine", StringType()),
    ("lookup_id", LongType()),
    ("fetched_at", TimestampType()),
)

NAME_HISTORY = _struct(
    ("puuid", StringType()),
    ("gameName", StringType()),
    ("tagLine", StringType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
    ("is_current", BooleanType()),
    ("lookups", LongType()),
)
