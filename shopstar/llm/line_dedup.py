"""Removal of lines that many documents share, such as menus and licences.

Every line is reduced to a key (white space stripped, A-Z lower-cased) and
hashed.  Hashes found in many documents name the lines to drop; what goes back
to a document is only the places of those lines, so its text is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.columns import unused_name
from shopstar.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: So many of the most frequent lines are looked up in a broadcast table.  Any
#: other line then stands in less than this part of all documents' lines.
HOT_LINES = 1000

_LINE, _DOC = ["line_a", "line_b"], ["doc_a", "doc_b"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Plain ASCII text takes the fast way; elsewhere only A-Z may change.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _hashes(names: list[str], *values: Column) -> list[Column]:
    """A 128-bit hash in two columns."""
    return [F.xxhash64(*values).alias(names[0]), F.xxhash64(F.lit(names[1]), *values).alias(names[1])]


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at ``places`` (sorted): the stretches between them, in order."""
    after = F.coalesce(places, F.array().cast("array<int>"))

    def stretch(i: Column) -> Column:
        first = F.coalesce(F.get(after, i - 1) + 1, F.lit(0))
        return F.slice(lines, first + 1, F.coalesce(F.get(after, i), F.size(lines)) - first)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(after)), stretch))


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop each line whose key stands in at least ``min_documents`` documents.

    Returns the columns of ``docs`` with what is left of the text in
    ``text_col``, and ``n_lines`` (before dropping) and ``n_dropped``, which
    replace columns of these names.

    Lines end at ``\\n`` only.  Keys of under ``min_chars`` code points are
    never dropped.  A null or empty text is one empty line and gives an empty
    text.  A line that repeats inside one document counts once; so do rows that
    are equal in id and text.  A text of any length is read whole.  An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc = _hashes(_DOC, F.col(id_col).cast("string"), text)
    exploded = docs.select(*doc, F.posexplode(F.split(text, "\n")).alias("place", "line"))
    keyed = exploded.select(*_DOC, "place", line_key(F.col("line")).alias("key")).filter(F.char_length("key") >= min_chars)
    lines = materialize(keyed.select(*_DOC, "place", *_hashes(_LINE, F.col("key"))), "lines")

    counts = lines.groupBy(*_LINE).agg(F.count_distinct(*_DOC).alias("documents"))
    shared = materialize(counts.filter(F.col("documents") >= min_documents), "shared-lines")
    hot = F.broadcast(shared.orderBy(F.desc("documents"), *_LINE).limit(HOT_LINES).select(*_LINE))
    dropped = lines.join(hot, _LINE, "left_semi").unionByName(
        lines.join(hot, _LINE, "left_anti").join(shared.select(*_LINE), _LINE, "left_semi")
    )
    places = dropped.groupBy(*_DOC).agg(F.sort_array(F.collect_set("place")).alias("places"))

    row = unused_name(docs, "row")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias(row), *doc, F.split(text, "\n").alias("lines"))
    joined = whole.join(places.hint("merge"), _DOC, "left")
    new = {
        text_col: F.array_join(_without(F.col("lines"), F.col("places")), "\n"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("places"), F.lit(0)).cast("long"),
    }
    kept = [c for c in docs.columns if c == text_col or c.lower() not in new]
    return joined.select(
        *[new[c].alias(c) if c == text_col else F.col(f"{row}.`{c}`") for c in kept],
        *[new[c].alias(c) for c in ("n_lines", "n_dropped")],
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that at least 10 documents share; a digest of what is left."""
    left = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
