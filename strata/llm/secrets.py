"""Credentials in documents, and how many owners across the corpus hold each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row
from strata.sources.shared import stored

# What is searched for, in the order in which spans at one place are listed.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Links are found too, so that no value is sought inside them, except for a user's
# part and for parameters whose names speak of credentials.
LINK = (r"(?<![\w.-])(?:[A-Za-z][A-Za-z0-9+-]*+://(?![^\s/@]*+@)|(?:[A-Za-z0-9-]++\.){1,9}[A-Za-z]{2,}(?::[0-9]+)?/)"
        r"[A-Za-z0-9/._~:#@!$*+=%-]*")
PARAMETER = (r"[?&;](?![\w-]{0,40}(?i:key|sig|signature|token|secret|auth|password|credential)=)"
             r"[A-Za-z0-9_.-]+=[A-Za-z0-9+/_.~%:-]*")
BARE = r"[A-Za-z0-9+/_-]{20,}"
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "live": f"{LINK}|{PARAMETER}|://|{BARE}",
}
MOST_OWNERS = 2
LEAST_ASSIGNED = 6     # characters of an assigned value
LEAST_CHARACTERS = 8   # different ones in a bare value
LEAST_RANDOM = 16      # characters of a bare value outside plain words and numbers
MOST_IN_A_RUN = 3.5    # letters of one case or digits in a row, on average, in a random value

# Parts of paths and hyphenated names: words, numbers, and the likes of utf8 and 1080p.
PLAIN_PART = r"(?<![A-Za-z0-9])(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+[a-z]{0,2})(?![A-Za-z0-9])"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, and the lengths of the texts between them."""
    found = F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m.alias("matches"),
        F.when(F.size(m) > 0, F.transform(F.split(text, pattern, -1), F.length)).alias("between")))[0]


def _generated(match: Column) -> Column:
    """Whether a bare value looks random: its characters change between cases and digits more often than in names."""
    core = F.regexp_replace(F.regexp_replace(match, PLAIN_PART, ""), "[+/_-]", "")
    runs = F.regexp_count(core, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+"))
    return (match.rlike(f"^{BARE}$") & (F.length(core) >= LEAST_RANDOM) & core.rlike("[0-9]") & core.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(core, ""))) >= LEAST_CHARACTERS)
            & (core.rlike("^([0-9a-f]+|[0-9A-F]+)$") | (F.length(core) <= runs * MOST_IN_A_RUN)))


def _holds(kind: Column, match: Column) -> Column:
    """Whether an assigned value is long enough, and a bare one looks generated."""
    return (F.when(kind == "assign", F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= LEAST_ASSIGNED)
            .when(kind == "live", _generated(match)).otherwise(True))


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source",
                 repository_column: str = "doc_id", most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row per document with the places of likely credentials in its text.

    ``assign``, ``access`` and ``hex`` spans are what the patterns find; ``live``
    ones are bare values that look generated.  Every value (of an assignment,
    what is assigned) is hashed and counted over the whole corpus: in how many
    repositories it occurs, and of how many owners, whatever pattern found it.
    One that more than ``most_owners`` hold is copied: an example that people
    pass on, no credential of theirs.

    Text is read once and never shuffled; only matches are.  A value in a large
    part of the documents is counted per task first, and its matches can be
    split over tasks when they meet its counts.

    Columns: the id; ``spans`` (structs of ``start``, ``rank`` in ``PATTERNS``,
    ``kind`` and ``end``, sorted; in code points, end exclusive) without copied
    ``live`` ones; ``judged``, all spans with ``copied``, ``repositories`` and
    ``owners`` of their values; and ``n_copied``, the places where a copied value
    begins.  NULL texts count as empty, NULL owners as one owner.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    kinds = F.filter(F.array(*(_matches(text, kind, p) for kind, p in PATTERNS.items())), lambda k: F.size(k["matches"]) > 0)
    rows = stored(with_row(scanned(docs), F.col(id_column).alias("id"), F.col(owner_column).alias("owner"),
                           F.col(repository_column).alias("repository"), kinds.alias("kinds")), "matches")

    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    match = (rows.select("row", "owner", "repository", F.explode("kinds").alias("k"))
             .select("row", "owner", "repository", "k.kind", F.posexplode(F.arrays_zip("k.matches", "k.between")).alias("at", "m"))
             .where("m.matches is not null")
             .withColumn("end", F.sum(F.length("m.matches") + F.col("m.between")).over(before))
             .where(_holds(F.col("kind"), F.col("m.matches"))))
    value = F.when(F.col("kind") == "assign", F.regexp_extract("m.matches", ASSIGNMENT, 2)).otherwise(F.col("m.matches"))
    match = stored(match.select("row", "owner", "repository", "kind", (F.col("end") - F.length("m.matches")).alias("start"), "end",
                                (F.col("end") - F.length(value)).alias("value_start"), F.sha2(value, 256).alias("value")), "spans")

    held = (match.select("value", "owner", "repository").distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    every = match.select("row", "kind", "start", "end", "value_start", "value").join(stored(held, "owners"), "value")

    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    copied = F.col("owners") > most_owners
    span = F.struct("start", rank.alias("rank"), "kind", "end", copied.alias("copied"), "repositories", "owners")
    spans = every.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("judged"),
                                     F.size(F.collect_set(F.when(copied, F.col("value_start")))).cast("long").alias("n_copied"))
    judged = F.coalesce("judged", F.array().cast(spans.schema["judged"].dataType))
    own = F.filter("judged", lambda s: (s["kind"] != "live") | ~s["copied"])
    return (rows.select("row", "id").join(spans, "row", "left").withColumn("judged", judged)
            .select(F.col("id").alias(id_column),
                    F.transform(own, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "kind", "end")))).alias("spans"),
                    "judged", F.coalesce("n_copied", F.lit(0)).alias("n_copied")))
