"""Personal data in texts, with labelers that vote and learn how far to trust each other.

E-mail and IP addresses, card numbers and phone numbers follow fixed rules.
Other numbers may or may not identify a person.  Three labelers judge every
candidate: one by its form, one by known prefixes and domains, one by the words
before it.  Expectation-maximisation estimates from their agreement how reliable
each is, and the resulting labels train a naive Bayes classifier of single spans by
their shape, the words before them and the gazetteer.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.frames import evaluate_once
from ladderlake.llm.spans import describe, locate, overlaps
from ladderlake.llm.storage import saved

# In a marked text, \x01 stands for a single separator inside a number or domain.
# Marked texts need no nested repeats, so very long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+\x01-]))[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]+\x01[A-Za-z0-9\x01-]+"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9][0-9\x01]*[0-9]"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Digit groups with separators, such as national phone, tax and account numbers.
NUMBER = r"(?<![\w+.-])[0-9]{2,6}(?:[ .-][0-9]{2,6}){1,4}(?![\w-])"
KINDS = ("email", "ip", "card", "phone", "number")

#: Words that announce personal data.
CUES = r"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|card|account|iban|ssn|passport|address|id)\b[^\n]{0,20}$"
#: Words that announce numbers of things.
OTHER_CUES = r"(?i)\b(?:order|invoice|item|part|model|version|serial|ticket|page|room|case|total|code)\b[^\n]{0,20}$"
#: Characters before a candidate that the context labeler reads.
CONTEXT = 40
#: Mail domains of persons, card issuers' first digits and common country codes.
GAZETTEER = r"(?i)@(?:gmail|yahoo|hotmail|outlook|mail\d*)\.|^[3-6][0-9 -]{11,}$|^\+(?:1|33|34|44|49)\D"
#: Groupings of national phone, tax and account numbers.
FORMS = r"^(?:[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -][0-9]{4}){2,3})$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    doubled = lambda i: digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)
    terms = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(i % 2 == 0, doubled(i)).otherwise(digit(i)))
    return F.aggregate(terms, F.lit(0), lambda done, term: done + term) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(length.between(12, 19), _passes_luhn(value)).otherwise(False)
    return length.between(9, 15) if kind in ("phone", "number") else F.lit(True)


def find_candidates(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id, base, others``: spans by fixed rules, and other numbers outside them."""
    text = F.translate(F.coalesce("text", F.lit("")), "\x01", "\x02")
    mark = lambda at, of: F.regexp_replace("text", rf"(?<=[{of}])[{at}](?=[{of}])", "\x01")
    # Texts without the characters that a kind needs are not searched for it.
    needs = lambda test, value: F.when(test, value).otherwise("")
    texts = evaluate_once(
        documents.select("doc_id", text.alias("text")).withColumn("digits", F.col("text").rlike("[0-9]")),
        domains=needs(F.contains("text", F.lit("@")), mark(".", "A-Za-z0-9-")),
        numbers=needs(F.col("digits"), mark(" -", "0-9")),
        plain=needs(F.col("digits"), F.col("text")),
    )
    searched = {
        "email": ("domains", EMAIL),
        "ip": ("plain", IP),
        "card": ("numbers", CARD),
        "phone": ("plain", PHONE),
        "number": ("plain", NUMBER),
    }
    hits = {kind: F.regexp_extract_all(column, F.lit(pattern), F.lit(0)) for kind, (column, pattern) in searched.items()}
    found = evaluate_once(texts, **hits)

    def spans(kind: str) -> Column:
        column, pattern = searched[kind]
        located = F.transform(
            locate(F.col(column), F.col(kind), pattern),
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).alias("value"),
                F.substring(
                    F.col("text"), F.greatest(s["start"] + 1 - CONTEXT, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))
                ).alias("before"),
            ),
        )
        return F.filter(located, lambda s: _valid(kind, s["value"]))

    base = found.select("doc_id", F.concat(*map(spans, KINDS[:4])).alias("base"), spans("number").alias("others"))
    return base.withColumn("others", F.filter("others", lambda s: ~overlaps(s, F.col("base"))))


def _votes(span: Column) -> Column:
    """For, against or undecided (1, -1, 0) by form, gazetteer and context."""
    form = F.when((span["kind"] != "number") | span["value"].rlike(FORMS), 1).otherwise(-1)
    known = F.when(span["value"].rlike(GAZETTEER), 1).otherwise(0)
    context = F.when(span["before"].rlike(CUES), 1).when(span["before"].rlike(OTHER_CUES), -1).otherwise(0)
    return F.concat_ws(",", form, known, context)


def estimate_labels(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Chance that a candidate is personal data, for each pattern of votes.

    ``patterns`` counts candidates by votes.  Expectation-maximisation with
    independent labelers starts from the majority vote, where context counts twice.
    """
    votes = {pattern: tuple(map(int, pattern.split(","))) for pattern in patterns}
    chance = {pattern: 1 / (1 + math.exp(-2 * (sum(v) + v[2]))) for pattern, v in votes.items()}
    total = sum(patterns.values())
    # The majority vote also settles how many candidates are personal data: only reliabilities are learned.
    share = (sum(n * chance[pattern] for pattern, n in patterns.items()) + 1) / (total + 2)
    # Each labeler is held to be right more often than not, with the weight of a fifth of the candidates.
    lean = 0.2 * total + 1
    right = {1: (0.2 * lean, 0.8 * lean), 0: (0.5 * lean, 0.5 * lean), -1: (0.8 * lean, 0.2 * lean)}
    for _ in range(rounds):
        seen = {(labeler, vote): list(right[vote]) for v in votes.values() for labeler, vote in enumerate(v)}
        sums = [1.5 * lean, 1.5 * lean]
        for pattern, n in patterns.items():
            for label, part in ((0, 1 - chance[pattern]), (1, chance[pattern])):
                sums[label] += n * part
                for labeler, vote in enumerate(votes[pattern]):
                    seen[labeler, vote][label] += n * part
        for pattern, v in votes.items():
            odds = math.log(share / (1 - share))
            for labeler, vote in enumerate(v):
                no, yes = seen[labeler, vote]
                odds += math.log(yes / sums[1]) - math.log(no / sums[0])
            chance[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def _features(span: Column) -> Column:
    """What the classifier sees of a span: its shape, the two words before it and the gazetteer's vote."""
    shape = F.regexp_replace(F.regexp_replace(span["value"], "[0-9]", "9"), r"[^9 .()+-]+", "a")
    before = F.array_remove(F.split(F.lower(span["before"]), r"[^\p{L}]+"), "")
    word = lambda back: F.coalesce(F.get(before, F.size(before) - back), F.lit(""))
    return F.array(
        F.concat(F.lit("shape "), shape),
        F.concat(F.lit("last "), word(1)),
        F.concat(F.lit("second "), word(2)),
        F.concat(F.lit("known "), span["value"].rlike(GAZETTEER).cast("string")),
    )


def classify_spans(spans: DataFrame, labelled: DataFrame) -> DataFrame:
    """``spans`` with ``score``, the log odds that a span is personal data.

    Both have an array ``features``; ``labelled`` also has ``chance``, the label.  Each
    feature adds the log ratio of its smoothed shares among personal and other spans.
    """
    yes, no = labelled.agg(F.sum("chance"), F.sum(1 - F.col("chance"))).first()
    yes, no = (yes or 0.0) + 1, (no or 0.0) + 1
    share = lambda amount, total: (F.coalesce(F.sum(amount), F.lit(0.0)) + 0.5) / total
    ratios = (
        labelled.select(F.explode("features").alias("feature"), "chance")
        .groupBy("feature")
        .agg(F.log(share(F.col("chance"), yes) / share(1 - F.col("chance"), no)).alias("ratio"))
    )
    added = spans.select("*", F.explode("features").alias("feature")).join(ratios, "feature", "left")
    keys = [name for name in spans.columns if name != "features"]
    return added.groupBy(*keys).agg((F.coalesce(F.sum("ratio"), F.lit(0.0)) + math.log(yes / no)).alias("score"))


def find_personal_data(documents: DataFrame, min_chance: float = 0.5) -> DataFrame:
    """Personal data of every document.

    ``spans`` lists all e-mail and IP addresses, card and phone numbers, and
    those other numbers that the trained classifier gives at least
    ``min_chance``.  A null text is read as empty; repeated rows each get a
    result; an empty table gives no rows.
    """
    describe_span = lambda s: s.withField("votes", _votes(s)).withField("features", _features(s)).dropFields("value", "before")
    found = saved(
        find_candidates(documents).select(
            "doc_id", F.transform("base", describe_span).alias("base"), F.transform("others", describe_span).alias("others")
        ),
        "personal-data",
    )
    candidates = found.select(F.explode(F.concat("base", "others")).alias("s")).select("s.*")
    # There are at most 27 patterns of votes.
    labels = estimate_labels({row["votes"]: row["count"] for row in candidates.groupBy("votes").count().collect()})
    chances = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair]) if labels else F.lit(None).cast("map<string,double>")
    labelled = candidates.withColumn("chance", chances[F.col("votes")])
    others = found.select("doc_id", F.explode("others").alias("s")).distinct().select("doc_id", "s", "s.features")
    added = (
        classify_spans(others, labelled)
        .filter(F.col("score") >= math.log(min_chance / (1 - min_chance)))
        .groupBy("doc_id")
        .agg(F.collect_list("s").alias("added"))
    )
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    mine = F.filter("others", lambda s: F.coalesce(F.array_contains("added", s), F.lit(False)))
    return found.join(added, "doc_id", "left").select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.concat("base", mine)).alias("spans"),
    )
