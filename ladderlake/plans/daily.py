"""The daily entry point: collect, write raw documents, gate, then publish.

1. Collect raw records of the runs of which something new has landed, and write one
   raw document per run; a run that collects nothing keeps its earlier document.
2. Judge expected documents (the landed manifest plus the documents written by
   collection).  Verdicts are kept, so only documents that are new or were written
   again are read.
3. Publish the documents that pass and are not published yet, each in place of its own
   earlier version.  A document that fails keeps what was published of it before.

The result has one row per expected document, with its verdict and whether this version
of it is published.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ladderlake.operators.monitoring import run_platforms
from ladderlake.operators.quality import CHECKS, document_features, require_quality, verdict_columns
from ladderlake.plans.collect import collect_raw_snapshots, write_raw_snapshots
from ladderlake.plans.publish import DOCUMENTS, PublishTargets, passing_records, publish, write_reports
from ladderlake.sinks.releases import Releases
from ladderlake.sources.documents import list_objects
from ladderlake.sources.responses import fetches_by_run, parse_account_lookups

#: Logs under the target root: how much of each run was collected, and a verdict for each version of a document.
COLLECTED, VERDICTS = "raw-data/collected-runs", "quality/verdicts"

_RUN = StructType([StructField("run_id", LongType()), StructField("responses", LongType())])

_VERSION = StructType([
    StructField("path", StringType()), StructField("modificationTime", TimestampType()), StructField("length", LongType()),
])

VERDICT = StructType([
    *_VERSION.fields, StructField("layout", StringType()), StructField("records", LongType()), StructField("failed_check", StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether an earlier run has left documents under ``path``."""
    try:
        return not spark.read.format("text").load(path).isEmpty()
    except AnalysisException:
        return False


def _same_version(left: DataFrame, right: DataFrame, *more: str):
    """Join condition: equal path, time and length, and equal ``more`` columns."""
    same = [left[name].eqNullSafe(right[name]) for name in ("modificationTime", "length", *more)]
    condition = left["path"] == right["path"]
    for equal in same:
        condition = condition & equal
    return condition


def _contents(stored: DataFrame, chosen: DataFrame) -> DataFrame:
    """The stored objects that ``chosen`` names, read without touching older contents.

    Only a filter on the time reaches the listing before it reads contents, so the
    earliest time of the chosen objects limits what is read.
    """
    since, untimed = chosen.agg(F.min("modificationTime"), F.count_if(F.col("modificationTime").isNull())).first()
    recent = stored if untimed or since is None else stored.where(F.col("modificationTime") >= F.lit(since))
    return recent.join(chosen.select("path").distinct(), "path", "left_semi")


def landed_runs(payloads: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per run how many responses have landed, copies aside."""
    fetched = payloads.select("run_id", F.lit("league").alias("kind"), F.col("fetch_id").alias("id"))
    looked_up = lookups.select("run_id", F.lit("account").alias("kind"), F.col("lookup_id").alias("id"))
    return fetched.union(looked_up).distinct().groupBy("run_id").agg(F.count("*").alias("responses"))


def judge_documents(spark: SparkSession, expected: DataFrame, stored: DataFrame, tables: Releases, logs: dict) -> DataFrame:
    """Expected documents with ``modificationTime, length, records, failed_check`` of the version that is stored.

    Versions without a verdict are judged now; their verdicts are kept in one step with ``logs``.
    """
    listing = stored.select("path", "modificationTime", "length")
    known = tables.read_log(VERDICTS, VERDICT)
    versions = expected.select("path", "layout").distinct().join(listing, "path")
    unjudged = versions.join(known, _same_version(versions, known, "layout"), "left_anti").checkpoint()
    if not unjudged.isEmpty():
        features = document_features(_contents(stored, unjudged)).drop("length")
        judged = unjudged.join(features, "path").select("path", "modificationTime", "layout", *verdict_columns())
        logs = {**logs, VERDICTS: judged.select(*VERDICT.fieldNames())}
    if logs:
        tables.publish({}, F.lit(None), spark.createDataFrame([], "key string"), logs)
    known = tables.read_log(VERDICTS, VERDICT).distinct()
    found = expected.join(listing, "path", "left")
    failed = F.when(found["length"].isNull(), CHECKS[0]).otherwise(known["failed_check"])
    return found.join(known, _same_version(found, known, "layout"), "left").select(
        *[found[name] for name in found.columns], known["records"], failed.alias("failed_check")
    )


def daily_ladder_run(
    spark: SparkSession,
    payloads: DataFrame,
    lookups: DataFrame,
    leagues: DataFrame,
    manifest: DataFrame,
    files: DataFrame,
    targets: PublishTargets,
    layout: str = "lines",
    block_on_failure: bool = False,
) -> DataFrame:
    """Run one daily cycle; see the module description.

    With ``block_on_failure`` any failing document stops the run before
    anything is published (the verdicts are still kept); otherwise each
    failing document is held back on its own.
    """
    tables = Releases(spark, targets.root)
    landed, done = landed_runs(payloads, lookups), tables.read_log(COLLECTED, _RUN)
    runs = landed.join(done, ["run_id", "responses"], "left_anti").select(*_RUN.fieldNames()).checkpoint()
    logs = {} if runs.isEmpty() else {COLLECTED: runs}
    raw_dir = f"{targets.root}/raw-data/league_data"
    wrote = False
    if logs:
        fetches = fetches_by_run(payloads.join(runs, "run_id", "left_semi"))
        named = parse_account_lookups(lookups.join(runs, "run_id", "left_semi"))
        wrote = write_raw_snapshots(spark, collect_raw_snapshots(fetches, named, leagues), raw_dir, layout=layout)

    expected = manifest.select("path", "run_id", "platform", "layout")
    stored = files.select("path", "modificationTime", "length", "content")
    if wrote or _exists(spark, raw_dir):
        fresh = list_objects(spark, raw_dir)
        fresh_expected = (
            fresh.select("path", F.regexp_extract("path", r"/doc=(-?\d+)/", 1).cast("bigint").alias("run_id"))
            .join(run_platforms(payloads), "run_id", "left")
            .select("path", "run_id", "platform", F.lit(layout).alias("layout"))
        )
        expected = expected.unionByName(fresh_expected)
        stored = stored.unionByName(fresh)

    judged = judge_documents(spark, expected, stored, tables, logs).checkpoint()
    if block_on_failure:
        require_quality(judged)
    published = tables.read(DOCUMENTS, _VERSION)
    passing = judged.where(F.col("failed_check").isNull())
    due = passing.join(published, _same_version(passing, published), "left_anti").checkpoint()
    if not due.isEmpty():
        records = passing_records(due, _contents(stored, due))
        publish(spark, records, targets, due.select("path"), due.select(*_VERSION.fieldNames()).distinct())
    elif not tables.live().isEmpty():
        # An earlier run may have stopped between publishing and its reports.
        write_reports(spark, targets)
    return judged.select(
        "path", "run_id", "platform", "layout", "length", "records", "failed_check",
        F.col("failed_check").isNull().alias("published"),
    )
