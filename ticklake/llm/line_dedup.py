"""Removing passages that repeat across documents, by windows of three consecutive lines.

A line ends at a line break or the end of a sentence, so a passage is found inside a longer
paragraph too. Long lines are cut after words of one length, so copies are cut alike wherever
they begin, and three lines fit inside most passages of 50 words. Every window of three lines
is hashed; where a window's text occurs more than once anywhere, all but its first occurrence
are covered. Covered positions are merged, and merged passages of at least ``min_words`` words
go. Only built-in DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter passages are stock phrases that unrelated documents share by chance.
MIN_WORDS = 20
_LINE_END = r"(?<=[\n.!?])"
#: Lines of more bytes are cut again: behind words of eight characters, or at the marks of scripts that write without blanks.
LONG_LINE = 80
_CUT, _WIDE_END = r"(?<=\s\S{8} )", r"(?<=[…。！？])"


def _pieces(text: Column) -> Column:
    """The lines of a text, each with what ends it: joined, they are the text."""
    wide = lambda line: F.octet_length(line) > 2 * F.length(line)
    cut = lambda line: F.when(F.octet_length(line) <= LONG_LINE, F.array(line)).when(wide(line), F.split(line, _WIDE_END)).otherwise(F.split(line, _CUT))
    return F.flatten(F.transform(F.split(text, _LINE_END), cut))


def _hash(line: Column) -> Column:
    """The hash of a line without the blanks around it; null for a line of one or two bytes, its end included."""
    return F.when(F.octet_length(line) > 2, F.xxhash64(F.btrim(line)))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``windows``: first lines (from 0) of the windows that an earlier place holds too.

    Places are ordered by ``doc_id``, then by position. Empty lines and
    lone characters don't count, and rows without an id are not looked at.
    """
    lines = F.filter(F.transform(_pieces(F.col("text")), _hash), lambda x: x.isNotNull())
    hashed = documents.where("doc_id is not null").select("doc_id", F.hash("text").alias("text_hash"), lines.alias("line"))
    three = lambda x, k: F.xxhash64(x, F.get("line", k + 1), F.get("line", k + 2))
    starts = F.slice("line", 1, F.greatest(F.size("line") - 2, F.lit(0)))
    # The outer form: Spark would put a filter on the plain one before it, which hashes every line again.
    places = hashed.select("doc_id", "text_hash", F.posexplode_outer(F.transform(starts, three)).alias("at", "window")).where("window is not null")
    # Counts and first ids have a partial step in each task, so a window on every page is one row from each.
    repeated = places.groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).where("n > 1").drop("n")
    found = places.join(repeated.hint("shuffle_hash"), "window")
    in_first = F.when(F.col("doc_id") == F.col("first_id"), F.col("window"))
    covered = found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct(in_first.alias("own"), F.col("at")))).alias("places"))
    # In the first document only, the first place of each window stays; sorting has put it first.
    later = F.filter("places", lambda p, k: p["own"].isNull() | ((k > 0) & p["own"].eqNullSafe(F.get("places", k - 1)["own"])))
    return covered.select("doc_id", "text_hash", F.array_sort(F.transform(later, lambda p: p["at"])).alias("windows")).where(F.size("windows") > 0)


def _merged(windows: Column) -> Column:
    """Line ranges (end exclusive) that sorted windows of three lines cover together."""
    before, after = (lambda k: F.get(windows, k - 1)), (lambda k: F.get(windows, k + 1))
    starts = F.filter(windows, lambda at, k: (k == 0) | (before(k) + 3 < at))
    ends = F.filter(windows, lambda at, k: (k == F.size(windows) - 1) | (at + 3 < after(k)))
    return F.zip_with(starts, ends, lambda start, last: F.struct(start.alias("start"), (last + 3).alias("end")))


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS, drop_emptied: bool = False) -> DataFrame:
    """The documents with every column as it was, but ``text`` without passages that occur earlier.

    Three lines in a row that stand in another place before count as repeated; a passage of
    merged windows goes when it has ``min_words`` words or more, so short stock phrases stay.
    Null texts, texts of under three lines and rows without ``doc_id`` stay as they are. Rows
    with one ``doc_id`` count as one document: equal ones stay equal. A document of which
    nothing is left has an empty text, or goes if ``drop_emptied``.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    text = F.col("row")["text"]
    same = (F.col("row")["doc_id"] == F.col("doc_id")) & (F.hash(text) == F.col("text_hash"))
    joined = rows.join(repeated_windows(documents).hint("shuffle_hash"), same, "left")
    pieces = joined.select("row", "windows", F.when(F.col("windows").isNotNull(), _pieces(text)).alias("pieces"))
    # The piece that each line is; the windows count the lines that have a hash.
    full = F.filter(F.transform("pieces", lambda x, k: F.when(_hash(x).isNotNull(), k)), lambda k: k.isNotNull())
    lines = pieces.select("row", "pieces", _merged(F.col("windows")).alias("ranges"), F.concat(full, F.array(F.size("pieces"))).alias("line"))
    passage = lambda r: F.struct(F.get("line", r["start"]).alias("start"), F.get("line", r["end"]).alias("end"))
    part = lambda start, end: F.slice("pieces", start + 1, end - start)
    words = lambda p: F.size(F.filter(F.split(F.array_join(part(p["start"], p["end"]), ""), r"\s+"), lambda w: w != ""))
    gone = lines.select("row", "pieces", F.filter(F.transform("ranges", passage), lambda p: words(p) >= min_words).alias("gone"))
    n = F.size("gone")
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get("gone", k - 1)["end"])
    end = lambda k: F.when(k == n, F.size("pieces")).otherwise(F.get("gone", k)["start"])
    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), n), lambda k: part(begin(k), end(k)))), "")
    left = gone.select("row", (n > 0).alias("cut"), F.when(n > 0, kept).otherwise(text).alias("left"))
    columns = [F.col("left").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    if not drop_emptied:
        return left.select(*columns)
    # A plain filter would be pushed below the projections with all of their expressions copied into it.
    stays = F.coalesce(~F.col("cut") | (F.btrim("left", F.lit(" \n\r\t")) != ""), F.lit(True))
    out = left.select(F.inline_outer(F.when(stays, F.array(F.struct(F.struct(*columns).alias("row"), F.lit(True).alias("stays"))))))
    return out.where("stays is not null").select("row.*")
