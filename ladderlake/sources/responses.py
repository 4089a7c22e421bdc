"""Landed API responses parsed into typed columns.

League responses and account lookups land as rows holding the HTTP status and
the raw body text.  Bodies are parsed once, inside the JVM: a body counts only
when it is strict JSON, and fields are read by name with absent or null
values giving null.  A landed row may be stored more than once; copies are
exact, so de-duplication keeps any one of them, after parsing, so the shuffle
carries the compact parsed entries rather than the raw text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ladderlake.frames import evaluate_once
from ladderlake.functions import is_strict_json, strict_object, typed_record
from ladderlake.schemas import ACCOUNT_BODY, LADDER_ENTRY, LEAGUE_BODY, as_written


def parse_league_payloads(payloads: DataFrame, keep_invalid_body: bool = False) -> DataFrame:
    """Add ``body_valid`` and the typed ``entries`` array to each landed league response.

    ``entries`` is null unless the status is 200 and the body is strict JSON;
    then it is the body's entries array in order, empty when the key is absent.
    With ``keep_invalid_body`` a ``body`` column keeps the text of status-200
    bodies that are not valid JSON (null otherwise), for quarantine.
    Copies are kept; see :func:`read_league_payloads`.
    """
    read = evaluate_once(
        payloads.select("fetch_id", "run_id", "platform", "league", "fetched_at", "landed_at", "status", "body"),
        _object=strict_object("body", LEAGUE_BODY),
    )
    # Only bodies that are no object need the longer check: other JSON values are valid too.
    checked = evaluate_once(read, body_valid=F.when(F.col("_object").isNotNull(), True).otherwise(is_strict_json("body")))
    # One element that is no object voids the typed array; the others are then parsed one by one.
    entry = as_written(LADDER_ENTRY)
    texts = F.from_json(F.col("body"), "struct<entries:array<string>>")["entries"]
    written = F.coalesce(F.col("_object")["entries"], F.transform(texts, lambda e: F.from_json(e, entry)))
    # An element that is no object is an entry without any field.
    typed = F.transform(written, lambda e: typed_record(F.coalesce(e, F.from_json(F.lit("{}"), entry)), LADDER_ENTRY))
    entries = F.when(
        (F.col("status") == 200) & F.col("body_valid"), F.coalesce(typed, F.array().cast(ArrayType(LADDER_ENTRY)))
    )
    parsed_rows = evaluate_once(checked, entries=entries).drop("_object")
    if keep_invalid_body:
        return parsed_rows.withColumn("body", F.when((F.col("status") == 200) & ~F.col("body_valid"), F.col("body")))
    return parsed_rows.drop("body")


def read_league_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct fetch with its status, body validity and typed entries.

    Copies of a fetch are exact copies, so a hash-based ``distinct`` removes
    them; it keeps map-side combining and avoids sorting on both sides of the
    shuffle, which keeping one row per id would need.
    """
    return parse_league_payloads(payloads).distinct()


def fetches_by_run(payloads: DataFrame) -> DataFrame:
    """Distinct fetches, partitioned by run, flagged with ``run_aborted``.

    A run is aborted when any of its status-200 bodies is not valid JSON.  A
    run fetches each league once, so a run is a handful of rows and cannot be
    a hot key; partitioning by it once serves the de-duplication and the
    per-run flag, and every body is parsed exactly once.
    """
    parsed = parse_league_payloads(payloads).repartition("run_id").distinct()
    broken = F.max((F.col("status") == 200) & ~F.col("body_valid")).over(Window.partitionBy("run_id"))
    return parsed.withColumn("run_aborted", broken)


def successful_fetches(parsed: DataFrame) -> DataFrame:
    """Fetches with status 200 and a strict JSON body: the only ones that list entries."""
    return parsed.where((F.col("status") == 200) & F.col("body_valid"))


def live_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches of runs that collection does not abort (see :func:`fetches_by_run`)."""
    return fetches.where(~F.col("run_aborted"))


def parse_account_lookups(lookups: DataFrame) -> DataFrame:
    """Add ``gameName`` and ``tagLine`` to each landed lookup.

    Both are the body's fields when the status is 200 and the body is a strict
    JSON object, null otherwise; text is kept exactly, without trimming or
    normalisation.  Copies are kept; see :func:`read_accounts`.
    """
    read = evaluate_once(
        lookups.select("lookup_id", "run_id", "puuid", "fetched_at", "status", "body"),
        _account=F.when(F.col("status") == 200, strict_object("body", ACCOUNT_BODY)),
    )
    return read.select(
        "lookup_id", "run_id", "puuid", "fetched_at", "status",
        "_account.gameName", "_account.tagLine", F.col("_account").isNotNull().alias("body_ok"),
    )


def read_accounts(lookups: DataFrame) -> DataFrame:
    """One row per distinct lookup with the display name and tag of successful ones."""
    return parse_account_lookups(lookups).drop("body_ok").distinct()


# Reference SQL (DuckDB): one row per distinct lookup with the parsed name fields.
ACCOUNT_LOOKUPS_CTE = """
acc AS (SELECT DISTINCT lookup_id, run_id, puuid, fetched_at, status,
               CASE WHEN ok THEN json_extract_string(body, '$.gameName') END AS gameName,
               CASE WHEN ok THEN json_extract_string(body, '$.tagLine') END AS tagLine, ok
        FROM (SELECT *, coalesce(status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok
              FROM account_lookups))"""

READ_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_LOOKUPS_CTE}
SELECT lookup_id, run_id, puuid, fetched_at, status, gameName, tagLine FROM acc
"""
