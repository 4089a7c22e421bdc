"""Secrets in texts, told apart from examples by who else uses the same value.

A credential that appears under several owners or in very many repositories is a
documentation example or a copied snippet; one that only a few repositories of its
owner hold looks live.  Exact copies of a document say nothing about a value, so
they count as one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.frames import evaluate_once
from ladderlake.llm.spans import describe, locate, overlaps
from ladderlake.llm.storage import saved

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Runs of 20 or more characters holding a letter and a digit, as random keys do.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Random strings change between small letters, capitals and digits at least once in so many characters.
MAX_RUN = 3
KINDS = ("assign", "access", "hex", "opaque")
#: A value in more repositories than this is an example, also under a single owner.
MAX_REPOSITORIES = 100


def _tagged(spans: Column, kind: str, value) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(value(s["value"])).alias("secret"),
        ),
    )


def _looks_random(value: Column) -> Column:
    """Whether a string mixes its characters as random keys do, unlike paths, names and dates."""
    letters = F.regexp_replace(value, "[+/_-]+", "")
    runs = F.length(F.regexp_replace(letters, "[a-z]+|[A-Z]+|[0-9]+", "x"))
    return runs * MAX_RUN >= F.length(letters)


def find_candidates(documents: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Per document its candidate secrets: ``doc_id, owner, repository, content, base, opaque``.

    ``base`` holds assignments, access keys and long hexadecimal strings;
    ``opaque`` holds other random-looking strings outside those.
    ``content`` is the same for exact copies of a text.
    """
    hits = {
        "assign": F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(0)),
        "access": F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
        "hex": F.regexp_extract_all("text", F.lit(HEX), F.lit(0)),
        "opaque": F.regexp_extract_all("text", F.lit(OPAQUE), F.lit(0)),
    }
    texts = documents.select(
        "doc_id",
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    assigned = lambda hit: F.regexp_extract(hit, ASSIGN, 2)
    found = evaluate_once(texts, **hits).select(
        "doc_id",
        "owner",
        "repository",
        F.xxhash64("text").alias("content"),
        F.concat(
            _tagged(
                F.filter(locate(F.col("text"), F.col("assign"), ASSIGN), lambda s: F.length(assigned(s["value"])) >= 8),
                "assign",
                assigned,
            ),
            _tagged(locate(F.col("text"), F.col("access"), ACCESS), "access", lambda v: v),
            _tagged(locate(F.col("text"), F.col("hex"), HEX), "hex", lambda v: v),
        ).alias("base"),
        _tagged(
            F.filter(locate(F.col("text"), F.col("opaque"), OPAQUE), lambda s: _looks_random(s["value"])), "opaque", lambda v: v
        ).alias("others"),
    )
    return found.select(
        "doc_id",
        "owner",
        "repository",
        "content",
        "base",
        F.filter("others", lambda s: ~overlaps(s, F.col("base"))).alias("opaque"),
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Per secret value, in how many repositories and under how many owners it occurs.

    Of exact copies of a document only the first counts, by owner and repository.
    Each step sums before it shuffles, so a value copied everywhere costs no
    more than a rare one.  Documents without an owner count as one owner.
    """
    secrets = F.array_distinct(F.concat("base", "opaque")["secret"])
    uses = candidates.select("content", F.struct("owner", "repository").alias("place"), F.explode(secrets).alias("secret"))
    originals = uses.groupBy("secret", "content").agg(F.min("place").alias("place")).select("secret", "place.*").distinct()
    by_owner = originals.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def scan_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 1,
    max_repositories: int = MAX_REPOSITORIES,
) -> DataFrame:
    """Secrets of every document, with corpus-wide ownership deciding what looks live.

    Values held by at most ``max_owners`` owners in at most ``max_repositories``
    repositories count as live, others as examples.  ``spans`` lists every assignment, access key and hexadecimal
    string, and those opaque strings that look live.  A null text is read as
    empty; repeated rows each get a result; an empty table gives no rows.
    """
    candidates = saved(find_candidates(documents, owner, repository), "secret-candidates")
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    verdicts = ownership(candidates).select("secret", live.alias("live"))
    used = candidates.select("doc_id", F.explode(F.array_distinct(F.concat("base", "opaque")["secret"])).alias("secret"))
    per_document = (
        used.distinct()
        .join(verdicts, "secret")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("live"), F.col("secret"))).alias("live"),
            F.count_if(~F.col("live")).alias("n_example"),
        )
    )
    live = F.coalesce("live", F.array().cast("array<bigint>"))
    added = F.filter("opaque", lambda s: F.array_contains(live, s["secret"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return candidates.join(per_document, "doc_id", "left").select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.concat("base", added)).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )
