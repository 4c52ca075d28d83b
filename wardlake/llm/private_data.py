"""Personal data in texts: fixed rules, and further spans that boosted trees accept.

Mail addresses, network addresses, card and phone numbers that follow the rules
are always found. Looser patterns propose more spans, often overlapping ones.
Trees learn how such data are written and what stands around them from the
rules' own finds and from numbers that are known to be harmless, such as dates
and failed checksums. They accept an undecided proposal where, on finds and
harmless numbers kept apart from training, at least 99 of 100 with such a score
were finds.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms of the rules: they match the same spans and stay linear on texts of any length.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = (
    r"(?<![A-Za-z0-9])\(?[0-9][0-9().\x20-]{5,28}[0-9](?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9.-])[0-9][0-9.-]{5,38}[0-9](?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,64}(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{1,64}){1,4}",
)
CONTEXT = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|account|mail|contact|address|host|server)\W{0,3}\w{0,8}\W{0,3}$"
#: Dates, decimal numbers, and what stands before or after digits inside a hexadecimal id.
HARMLESS = (r"^(?:(?:19|20)[0-9]{2}[.-][01]?[0-9][.-][0-3]?[0-9]|[0-3]?[0-9][.-][0-3]?[0-9][.-](?:19|20)[0-9]{2}|[0-9]+\.[0-9]+)$")
HEX_BEFORE, HEX_AFTER = r"[A-Fa-f][0-9A-Fa-f]*-$", r"^-[0-9A-Fa-f]*[A-Fa-f]"
SPAN = "struct<begin: int, end: int, found: string>"
FEATURES = ("digits", "groups", "longest", "spaces", "dots", "dashes", "brackets", "at_sign", "letters", "checksum", "small_parts",
            "context", "word_before", "word_after")


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with begin and end in characters, from the pieces between them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state, piece):
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["found"]), F.lit(0))
        one = F.struct(begin.alias("begin"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(piece["found"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(one))).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the checksum of 16 to 19 digits is right."""
    def add(total, k):
        digit = F.substring(number, F.length(number) - k, 1).cast("int") * (1 + k % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add)
    return F.when(F.length(number).between(16, 19), total % 10 == 0).otherwise(False)


def small_parts(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))


CHECKS = {
    "email": lambda found: F.lit(True),
    "ip": small_parts,
    "card": lambda found: luhn(digits(found)),
    "phone": lambda found: F.length(digits(found)).between(8, 15),
}


def _by_rule(text: Column, kind: str) -> Column:
    return F.transform(F.filter(matches(text, RULES[kind]), lambda s: CHECKS[kind](s["found"])),
                       lambda s: F.struct(F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end")))


def _written(spans: Column) -> Column:
    """Spans as text, by kind in the order of ``KINDS``, then by begin."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"), s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")


def _features(proposal: Column, text: Column) -> dict[str, Column]:
    found, begin, end = proposal["found"], proposal["begin"], proposal["end"]
    count = lambda pattern: F.length(found) - F.length(F.regexp_replace(found, pattern, ""))
    groups = F.filter(F.split(found, "[^0-9]+"), lambda x: x != "")
    before = F.substring(text, F.greatest(begin - 24, F.lit(0)) + 1, F.least(begin, F.lit(24)))
    return {
        "digits": count("[0-9]"), "groups": F.size(groups), "longest": F.array_max(F.transform(groups, F.length)),
        "spaces": count(r"\x20"), "dots": count(r"\."), "dashes": count("-"), "brackets": count("[()]"), "at_sign": count("@"),
        "letters": count("[A-Za-z]"), "checksum": luhn(digits(found)),
        "small_parts": (F.size(F.split(found, r"\.")) == 4) & small_parts(found),
        "context": F.regexp_like(before, F.lit(CONTEXT)), "word_before": F.regexp_like(before, F.lit(r"\w\W?$")),
        "word_after": F.regexp_like(F.substring(text, end + 1, 2), F.lit(r"^\W?\w")),
    }


def _harmless(proposal: Column, text: Column) -> Column:
    """Whether a proposal cannot be personal data, whatever stands around it."""
    found, begin, end = proposal["found"], proposal["begin"], proposal["end"]
    size = F.length(digits(found))
    before = F.substring(text, F.greatest(begin - 12, F.lit(0)) + 1, F.least(begin, F.lit(12)))
    return ~F.regexp_like(found, F.lit("[A-Za-z]")) & (
        (size > 19) | ((size >= 16) & ~luhn(digits(found))) | F.regexp_like(found, F.lit(HARMLESS))
        | (F.regexp_like(found, F.lit(r"^[0-9]+(?:\.[0-9]+){3}$")) & ~small_parts(found))
        | F.regexp_like(before, F.lit(HEX_BEFORE)) | F.regexp_like(F.substring(text, end + 1, 12), F.lit(HEX_AFTER)))


def _accepted(proposals: DataFrame) -> DataFrame:
    """Undecided proposals (null ``label``) that the trees accept; none if there is nothing to learn from."""
    ready = proposals.select("row", "kind", "begin", "end", "label", F.xxhash64("row", "begin", "end").alias("draw"),
                             *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # Examples that look alike are one row with their number as its weight.
    examples = stored(ready.where("label is not null").groupBy(*FEATURES, "label", (F.pmod("draw", F.lit(4)) == 0).alias("apart"))
                      .agg(F.count("*").cast("double").alias("weight")), "examples")
    examples = assembler.transform(examples)
    train, kept_apart = examples.where("not apart"), examples.where("apart")
    if train.select("label").distinct().count() < 2:
        return proposals.select("row", "kind", "begin", "end").limit(0)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1, maxMemoryInMB=64, weightCol="weight").fit(train)
    score = F.floor(vector_to_array("probability")[1] * 50)
    bins = {r.score: (r.right, r.n) for r in model.transform(kept_apart).groupBy(score.alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).collect()}
    threshold, right, n = 51, 0.0, 0
    for level in sorted(bins, reverse=True):
        right, n = right + bins[level][0], n + bins[level][1]
        if right >= 0.99 * n:
            threshold = level
    return model.transform(assembler.transform(ready.where("label is null"))).where(score >= threshold).select("row", "kind", "begin", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, the number of finds by the rules of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` of these
    finds written as ``kind:begin:end``, and ``spans``: all finds, written so.
    Positions count characters; ends are exclusive. Null texts count as empty.
    The trees learn from all finds by the rules and all harmless spans, but for
    a quarter that sets the threshold. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rules = [_by_rule(F.col("text"), kind) for kind in KINDS]
    proposals = F.flatten(F.array(*[matches(F.col("text"), p) for p in PROPOSALS]))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    found = found.select("row", "doc_id", F.concat(*rules).alias("base"), F.transform(proposals, lambda s: F.struct(
        s["begin"].alias("begin"), s["end"].alias("end"), _harmless(s, F.col("text")).alias("harmless"), *[c.cast("double").alias(n) for n, c in _features(s, F.col("text")).items()]))
        .alias("proposals"))
    found = stored(found, "found")
    overlap = F.exists("base", lambda b: (b["begin"] < F.col("p.end")) & (b["end"] > F.col("p.begin")))
    kind = (F.when(F.col("p.letters") > 0, "email").when(F.col("p.small_parts") > 0, "ip")
            .when(F.col("p.digits") >= 16, "card").otherwise("phone"))
    added = (_accepted(found.where("size(proposals) > 0").select("row", "base", F.explode("proposals").alias("p"))
                       .select("row", kind.alias("kind"), "p.*", F.when(overlap, 1.0).when(F.col("p.harmless"), 0.0).alias("label")))
             .groupBy("row").agg(F.collect_set(F.struct("kind", "begin", "end")).alias("added"))
             .select("row", F.filter("added", lambda s: ~F.exists("added", lambda o: (o["begin"] <= s["begin"]) & (o["end"] >= s["end"]) & (
                 o["end"] - o["begin"] > s["end"] - s["begin"]))).alias("added")))  # of nested spans, the outermost
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.drop("proposals").join(added, "row", "left").select(
        "doc_id", *map(number, KINDS), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind: string, begin: int, end: int>>")))).alias("spans"))
