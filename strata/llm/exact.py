"""Exact copies of documents, found by naming blocks and then pairs of names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import scanned, with_row, without_rows
from strata.sources.shared import stored

BLOCK_CHARS = 1 << 10


def sha256(block: Column) -> Column:
    return F.unhex(F.sha2(block, 256))


def _named(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with ``name``: the place of its ``keys`` in the sorted order of all
    that occur, so equal keys, and only they, get equal integers.

    Only distinct keys are sorted.  A key that a large part of the rows holds
    is one row there, and the join can split its rows over several tasks.
    """
    order = df.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    names = stored(order.withColumn("name", F.monotonically_increasing_id()), "names")
    same = [df[k].eqNullSafe(names[k]) for k in keys]
    on = same[0]
    for more in same[1:]:
        on = on & more
    return df.join(names, on).drop(*(names[k] for k in keys)).drop(*keys)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                block_chars: int = BLOCK_CHARS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: the group of identical texts that it belongs to.

    Each text is cut into blocks of ``block_chars`` characters.  The sorted
    order of all distinct blocks gives each an integer name.  In each later
    round, neighbouring names within a document are paired and the pairs named
    likewise, until a document is down to one name.  Texts are equal when they got
    it in the same round and it is the same.  Rounds grow with the logarithm of
    the longest text, and only documents of several names take part.

    Blocks are sorted by their ``digest``.  The blocks of each digest are compared
    first; where they aren't all the same, their text is sorted too, so no two
    different blocks ever share a name.

    Columns: ``row`` (see :func:`strata.llm.storage.with_row`), the id,
    ``text_sha256``, ``keep_id``, ``group_size``, ``kept``.  The largest id
    stays, of rows that repeat it one.  NULL texts count as empty; a NULL id is
    lower than any other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    blocks = F.when(text == "", F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    docs = scanned(docs)
    rows = stored(with_row(docs, F.col(id_column).alias("id"), F.sha2(text, 256).alias("text_sha256"),
                           F.ceil(F.length(text) / block_chars).cast("int").alias("n")), "rows")

    pieces = (with_row(docs, blocks.alias("blocks")).select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "block"))
              .withColumn("digest", digest(F.col("block"))))
    several = pieces.groupBy("digest").agg(F.min("block").alias("least"), F.max("block").alias("most")).where("least <> most")
    several = stored(several.select("digest", F.lit(True).alias("several")), "shared-digests")
    symbols = pieces.join(several, "digest", "left").select("row", "n", "at", "digest", F.when(F.col("several"), F.col("block")).alias("block"))
    symbols = stored(_named(stored(symbols, "blocks"), "digest", "block"), "symbols")
    rounds = max(0, (rows.agg(F.max("n")).first()[0] or 1) - 1).bit_length()
    whole = symbols.where("n = 1").select("row", F.lit(0).alias("round"), "name")
    for i in range(1, rounds + 1):
        pairs = (symbols.where("n > 1").groupBy("row", F.ceil(F.col("n") / 2).cast("int").alias("n"),
                                                F.floor(F.col("at") / 2).cast("int").alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right")))
        symbols = stored(_named(stored(pairs, "pairs"), "left", "right"), "symbols")
        whole = whole.union(symbols.where("n = 1").select("row", F.lit(i).alias("round"), "name"))

    member = stored(whole.join(rows.drop("n"), "row"), "members")
    groups = stored(member.groupBy("round", "name")
                    .agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")), "groups")
    return (member.join(groups, ["round", "name"])
            .select("row", F.col("id").alias(id_column), "text_sha256", F.col("keep.id").alias("keep_id"),
                    "group_size", (F.col("keep.row") == F.col("row")).alias("kept")))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row, that of the largest id, of each group of identical texts."""
    docs = scanned(docs)
    return without_rows(docs, copy_groups(docs, id_column, text_column).where("not kept"))
