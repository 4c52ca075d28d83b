"""Lines that repeat across documents, exactly or within a few edited characters.

Equal lines are counted once. A line is then cut into one segment more than
edits are allowed, one half of them placed from its begin and the other from
its end. Of a near copy, at least one half has fewer edits than segments, so it
holds an untouched segment that moved by no more characters than there are
segments between it and that end of the line. Every line is indexed by its
segments and looks for them at these places. Candidates whose letter counts
differ by more than the edits can change are dropped inside the join; a
bit-parallel edit distance over the diagonals that the edits can reach decides
on the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import components, stored
from wardlake.session import fresh_dir
from wardlake.sources.files import remove_folder

LETTERS = "eationrsld"
#: A line may differ in one character of so many, and in so many at most: about a changed word.
CHARS_PER_EDIT, MOST_EDITS = 10, 6
#: Bands of line lengths, of about equally many lines, that are searched one after another.
BANDS = 4


def _allowed(length: Column, edits: int | None, least: int) -> Column:
    """Edits between a line of this length and an equally long or longer one."""
    if edits is None:
        return F.when(length >= least, F.least(F.floor(length / CHARS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")).otherwise(0)
    return F.when(length >= max(least, edits + 1), edits).otherwise(0)


def _places(most: int, moved: bool) -> Column:
    """For 0 to ``most`` edits, the segments (counted from 0 at the begin, from -1 at the end) and how far each may have moved."""
    def of(edits: int) -> Column:
        parts = range(-((edits + 1) // 2), edits // 2 + 1) if edits else ()
        reach = lambda part: (part if part >= 0 else -part - 1) * moved
        return F.array(*[F.struct(F.lit(part).alias("part"), F.lit(shift).alias("shift"))
                         for part in parts for shift in range(-reach(part), reach(part) + 1)]).cast("array<struct<part: int, shift: int>>")

    return F.array(*map(of, range(most + 1)))


def _segment_size(length: Column, edits: Column) -> Column:
    """Characters of a segment, with three leading binary digits, so that lines of similar length mostly have the same."""
    whole = F.floor(length / (edits + 1)).cast("int")
    return (whole - whole % F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(whole)) - 3, F.lit(0)))).cast("int")


def _keys(line: Column, length: Column, size: Column, places: Column) -> Column:
    def key(place: Column) -> Column:
        begin = F.when(place["part"] < 0, length).otherwise(0) + place["part"] * size + place["shift"]
        return F.xxhash64(F.substring(line, begin + 1, size), place["part"], size)

    return F.transform(places, key)


def _index_keys(line: Column, length: Column, edits: int | None, least: int) -> Column:
    allowed = _allowed(length, edits, least)
    return _keys(line, length, _segment_size(length, allowed), F.get(_places(edits or MOST_EDITS, False), allowed))


def _probe_keys(line: Column, length: Column, edits: int | None, least: int) -> Column:
    """Keys of the substrings that can equal a segment of a near copy of equal or smaller length."""
    most = edits or MOST_EDITS

    def cut(less: Column) -> Column:
        allowed = _allowed(length - less, edits, least)
        return F.struct(F.when(less <= allowed, allowed).otherwise(0).alias("allowed"), _segment_size(length - less, allowed).alias("size"))

    cuts = F.array_distinct(F.transform(F.sequence(F.lit(0), F.least(F.lit(most), length)), cut))
    places = _places(most, True)
    return F.array_distinct(F.flatten(F.transform(cuts, lambda c: _keys(line, length, c["size"], F.get(places, c["allowed"])))))


def letter_counts(line: Column) -> Column:
    """Counts of ten frequent letters modulo 32, five bits each."""
    packed = F.lit(0).cast("bigint")
    for k, letter in enumerate(LETTERS):
        count = F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(count.cast("bigint").bitwiseAND(31), 5 * k))
    return packed


def _counts_apart(a: Column, b: Column) -> Column:
    total = F.lit(0)
    for k in range(len(LETTERS)):
        apart = F.pmod(F.shiftright(a, 5 * k).bitwiseAND(31) - F.shiftright(b, 5 * k).bitwiseAND(31), F.lit(32))
        total = total + F.least(apart, 32 - apart)
    return total


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _reversed_rests(texts: Column) -> Column:
    """Texts ``a`` and ``b`` reversed, without their equal beginning as far as steps of halving size reach."""
    def further(done: Column, step: Column) -> Column:
        fits = done + step <= F.least(F.length(texts["a"]), F.length(texts["b"]))
        same = F.substring(texts["a"], done + 1, step) == F.substring(texts["b"], done + 1, step)
        return done + F.when(fits & same, step).otherwise(0)

    shared = F.aggregate(F.array(*[F.lit(1 << k) for k in range(10, -1, -1)]), F.lit(0), further)
    return _once(shared, lambda n: F.struct(*[
        F.reverse(F.substring(texts[name], n + 1, F.length(texts[name]))).alias(name) for name in ("a", "b")]))


def _distance(a: Column, b: Column, most: int) -> Column:
    """Edit distance of two arrays of characters if it is at most ``most``, else any larger number.

    Of the table of distances between beginnings of ``a`` and ``b``, only the
    ``most`` cells on either side of the diagonal matter. Two words of bits tell
    where the distance rises or falls from cell to cell, and one character of
    ``b`` renews them all at once. The sum runs along the diagonal that ends in
    the last cell.
    """
    long = lambda number: F.lit(number).cast("bigint")
    apart = F.size(a) - F.size(b)

    def advance(state: Column, char: Column) -> Column:
        equal = reduce(Column.bitwiseOR, [
            F.when(F.get(a, state["at"] + (k - most)) == char, long(1 << k)).otherwise(long(0)) for k in range(2 * most + 1)])
        rises, falls = state["rises"], state["falls"]

        def renewed(free: Column) -> Column:
            """``free`` marks the cells that cost no more than their neighbour on the diagonal."""
            right, below = falls.bitwiseOR(F.bitwise_not(free.bitwiseOR(rises))), F.shiftrightunsigned(free, 1)
            return F.struct(
                (state["at"] + 1).alias("at"),
                free.bitwiseAND(rises).bitwiseOR(F.bitwise_not(below.bitwiseOR(right))).alias("rises"),
                below.bitwiseAND(right).alias("falls"),
                (state["cost"] + 1 - F.getbit(free, apart + most)).cast("int").alias("cost"))

        free = _once(equal, lambda e: (e.bitwiseAND(rises) + rises).bitwiseXOR(rises).bitwiseOR(e).bitwiseOR(falls))
        return F.when(state["cost"] > most, state).otherwise(_once(free, renewed))

    start = F.struct(F.lit(0).alias("at"), long(-1 << most).alias("rises"), long((1 << most) - 1).alias("falls"), F.abs(apart).alias("cost"))
    return F.aggregate(b, start, advance, lambda state: state["cost"])


def within_edits(a: Column, b: Column, edits: int | Column, most: int = MOST_EDITS) -> Column:
    """Whether at most ``edits`` (up to ``most``) inserted, deleted or changed characters turn text ``a`` into ``b``."""
    characters = lambda text: F.filter(F.split(text, ""), lambda c: c != "")

    def decided(rests: Column) -> Column:
        near = F.lit(False)
        for k in range(1, most + 1):
            near = F.when(F.lit(edits) == k, _distance(rests["a"], rests["b"], k) <= k).otherwise(near)
        return F.when(F.abs(F.size(rests["a"]) - F.size(rests["b"])) <= edits, near).otherwise(False)

    middles = _once(_once(F.struct(a.alias("a"), b.alias("b")), _reversed_rests), _reversed_rests)
    return (a == b) | _once(_once(middles, lambda m: F.struct(characters(m["a"]).alias("a"), characters(m["b"]).alias("b"))), decided)


def _verified(pairs: DataFrame, lines: DataFrame, near: Column) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose lines ``line_a`` and ``line_b`` are ``near``."""
    pairs = (pairs.join(lines.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
             .join(lines.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b"))
    return pairs.where(near).select("a", "b")


def _near_lines(distinct: DataFrame, edits: int | None, least: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different lines within the edits that connect the same lines as all such pairs.

    The lines of a segment and length have a lead, with which every line that
    probes the segment is compared first. Only lines that the leads leave
    unconnected are then compared with each other. Segments are looked up for
    one band of line lengths after another, so that only one band's substrings
    are on disk at a time.
    """
    spark, most = distinct.sparkSession, edits or MOST_EDITS
    facts = ("id", "chars", "letters")
    # Long expressions, which are the same in every band, are built once.
    segments = F.explode(_index_keys(F.col("line"), F.col("chars"), edits, least)).alias("key")
    substrings = F.explode(_probe_keys(F.col("line"), F.col("chars"), edits, least)).alias("key")
    alike = _counts_apart(F.col("letters"), F.col("other_letters")) <= 2 * _allowed(F.col("size"), edits, least)
    near = within_edits(F.col("line_a"), F.col("line_b"), _allowed(F.least(F.length("line_a"), F.length("line_b")), edits, least), most)
    long_enough = distinct.where(_allowed(F.col("chars"), edits, least) > 0)
    cuts = sorted({int(c) for c in long_enough.approxQuantile("chars", [k / BANDS for k in range(1, BANDS)], 0.01)})
    used, places, rest, links = [], [], [], []

    def kept(df: DataFrame, name: str) -> DataFrame:
        used.append(fresh_dir(spark, name))
        return stored(df, name, used[-1])

    for low, high in zip([0, *cuts], [*cuts, 1 << 31], strict=True):
        band = long_enough.where((F.col("chars") >= low) & (F.col("chars") < high + most))
        indexed = kept(band.where(F.col("chars") < high).select(*facts, segments), "segments")
        leads = indexed.groupBy("key", F.col("chars").alias("size")).agg(
            F.min(F.struct("id", "letters")).alias("lead"), F.count("*").alias("lines"))
        probes = band.select(*facts, substrings)
        met = kept(probes.join(leads, "key").where(
            (F.col("chars") - F.col("size")).between(0, _allowed(F.col("size"), edits, least))
            & ((F.col("id") != F.col("lead.id")) | (F.col("lines") > 1))), "line-places")
        pairs = met.where("id <> lead.id").withColumn("other_letters", F.col("lead.letters")).where(alike).select(
            F.col("id").alias("a"), F.col("lead.id").alias("b")).distinct()
        links.append(stored(_verified(pairs, band, near), "lead-links"))
        crowded = met.where("lines > 1").select("key", "size", "lead", *facts)
        places.append(crowded.drop("lead"))
        rest.append(indexed.join(crowded.select("key", F.col("size").alias("chars"), "lead.id").distinct()
                                 .withColumnRenamed("id", "lead"), ["key", "chars"]).where("id <> lead").drop("lead"))

    links = reduce(DataFrame.unionByName, links)
    groups = stored(components(links), "lead-groups").withColumnRenamed("node", "id")
    grouped = lambda df: df.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    others = kept(grouped(reduce(DataFrame.unionByName, rest)).select(
        "key", F.col("chars").alias("size"), F.col("group").alias("other"), F.col("id").alias("other_id"),
        F.col("letters").alias("other_letters")), "other-lines")
    wanted = (grouped(reduce(DataFrame.unionByName, places)).join(others.select("key", "size", "other").distinct(), ["key", "size"])
              .where(F.col("group") != F.col("other")))
    pairs = kept(wanted.join(others, ["key", "size", "other"]).where("chars > size or id < other_id").where(alike).select(
        F.col("id").alias("a"), F.col("other_id").alias("b")).distinct(), "line-pairs")
    found = stored(_verified(pairs, long_enough, near).unionByName(links), "line-links")
    for path in used:
        remove_folder(spark, path)
    return found


def repeated_lines(docs: DataFrame, edits: int | None = None, least: int = CHARS_PER_EDIT) -> DataFrame:
    """Find the lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier line.

    Lines that are equal or, from ``least`` characters on, within the allowed
    edits, directly or through other lines, form a class; its first line, by
    document id and position, stays. Allowed are ``edits`` or, if not given, one
    for every ten characters of the shorter line, six at most. Returns per row
    ``doc_id``, ``n_lines`` and ``repeated``: position (from 0) of each line that
    repeats another, and the document in which the class's first line stays.
    Lines of white space alone never repeat. Null texts have no lines, empty ones have one.
    Documents without an id come first. Rows that repeat an id are documents of
    their own. Other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.split(F.col("text").cast("string"), "\n", -1).alias("pieces"))
    rows = stored(docs.select("row", "doc_id", F.when(F.col("pieces").isNull(), 0).otherwise(F.size("pieces")).alias("n_lines"), "pieces"), "lines")
    texts = rows.select("row", "doc_id", F.posexplode("pieces").alias("at", "line")).where(F.regexp_like("line", F.lit(r"\S")))
    lines = texts.select("row", "doc_id", "at", F.xxhash64("line").alias("one"), F.xxhash64(F.lit(7), "line").alias("two"), "line")
    distinct = lines.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "at", "line")).alias("first"))
    distinct = stored(distinct.select(
        F.monotonically_increasing_id().alias("id"), "one", "two", "n", F.struct("first.doc_id", "first.row", "first.at").alias("first"),
        F.length("first.line").alias("chars"), letter_counts(F.col("first.line")).alias("letters"), "first.line"), "distinct-lines")
    groups = components(_near_lines(distinct, edits, least))
    named = distinct.select("id", "one", "two", "n", "first").join(groups, F.col("id") == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", "id"))
    classes = named.groupBy("class").agg(F.sum("n").alias("size"), F.min("first").alias("keep")).where("size > 1")
    keep = stored(named.join(classes, "class").select("one", "two", "keep"), "line-classes")
    repeated = (lines.select("row", "at", "one", "two").join(keep, ["one", "two"]).where("row <> keep.row or at <> keep.at")
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", F.col("keep.doc_id").alias("doc_id")))).alias("repeated")))
    return rows.select("row", "doc_id", "n_lines").join(repeated, "row", "left").select(
        "doc_id", F.col("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<struct<at: int, doc_id: bigint>>")).alias("repeated"))


def without_repeated(text: Column, repeated: Column) -> Column:
    """The text without the lines that :func:`repeated_lines` found in it."""
    at = F.transform(repeated, lambda x: x["at"])
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line, k: ~F.array_contains(at, k)), "\n")
