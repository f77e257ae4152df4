"""Removal of lines that many documents share, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from curelens.llm.components import stored

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def _version() -> Column:
    """Tells apart rows that repeat a ``doc_id`` with another text."""
    return F.xxhash64("text")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z as a-z."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is fast but also changes other letters; a line of single-byte characters has none.
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_bitmaps(documents: DataFrame, least_chars: int = 20, least_documents: int = 3) -> DataFrame:
    """Which lines each document loses, as bitmaps.

    Lines whose key has ``least_chars`` code points and occurs in ``least_documents``
    documents are lost everywhere but in the largest ``doc_id`` that holds them.  Returns
    ``doc_id``, ``version`` (a hash of the text) and ``dropped``: a map from the number of a
    block of 64 lines to its bits, with blocks that lose nothing left out.  Documents that
    keep all their lines have no row.  Rows without a ``doc_id`` count as one document that
    comes before all others.

    128-bit hashes of the keys are dealt out by range with the document as second sort key,
    so a line that a third of all documents hold is spread over many tasks.  Each task sorts
    its range by key, document and position, passes on the first occurrence in each document
    and reduces those to one row for each key before they are joined up.
    """
    lines = documents.select("doc_id", _version().alias("version"), F.posexplode(_lines()).alias("position", "line"))
    lines = lines.select("doc_id", "version", "position", line_key(F.col("line")).alias("key"))
    lines = lines.filter(F.length("key") >= least_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "position")
    ranged = stored(lines, "lines").repartitionByRange("h1", "h2", "doc_id")
    in_document = Window.partitionBy("h1", "h2", "doc_id").orderBy("position")
    first = ranged.withColumn("occurrence", F.row_number().over(in_document)).filter("occurrence = 1")
    shared = first.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
    shared = shared.filter(F.col("documents") >= least_documents).select("h1", "h2", "last")
    lost = ranged.join(shared, ["h1", "h2"]).filter(~F.col("doc_id").eqNullSafe(F.col("last")))
    bit = F.expr("shiftleft(1L, position % 64)")
    blocks = lost.groupBy("doc_id", "version", F.expr("position div 64").cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def kept_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply :func:`drop_bitmaps` to the documents it was made from.

    Returns ``doc_id``, ``text`` (the remaining lines, joined by line feeds), ``n_lines``
    before dropping and ``n_dropped``.  A null or empty text is one empty line.
    """
    left = documents.select("doc_id", _version().alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    same = left.doc_id.eqNullSafe(bitmaps.doc_id) & (left.version == bitmaps.version)
    joined = left.join(bitmaps, same, "left").select(left.doc_id, "text", "dropped")

    def stays(_: Column, position: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, position % 64) == 0

    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(_lines(), stays), "\n"))
    lost = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return joined.select("doc_id", text.alias("text"), F.size(_lines()).cast("long").alias("n_lines"),
                         F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"))
