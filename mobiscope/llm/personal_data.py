"""Finding personal data by format, and further identifiers by the words before them.

E-mail and IP addresses, card numbers and phone numbers are found by their
format. They and long mixed runs of letters and digits are the seeds of a
bootstrap: the words and signs before a string are its lexical patterns, and
patterns and the strings they introduce form a graph. In rounds, a pattern is scored by the share of known strings among those it
introduces, and a string by its best pattern. Patterns that stay reliable
point out identifiers whose format is not known. These count as known strings in
turn, so they lead to patterns that never introduce a seed.

Only built-in functions are used. Each text is read once; what travels between
tasks are the few strings found in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read
from mobiscope.sources.tables import shared_dir

KINDS = ("email", "ip", "card", "phone", "id")
BASE_KINDS = KINDS[:4]
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Quantifiers are possessive and starts are fixed, so long runs of fitting characters take linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "id": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+",
}
NEEDED = {"email": "@", "phone": "+"}
MARK, PLAIN = "\u0001", "\u0002"
CONTEXT = 64
ROUNDS = 3
# Long arrays are worked through in blocks of this size, since an array that grows by one is copied each time.
BLOCK = 256


def _marked(text: F.Column, kind: str) -> F.Column:
    """The text cut at both ends of each match: every second part is a match. Most texts lack what a match needs."""
    possible = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]")
    marked = F.regexp_replace(text, PATTERNS[kind], f"{MARK}$0{MARK}")
    return F.when(possible, F.split(marked, MARK)).otherwise(F.array())


def _blocks(items: F.Column) -> F.Column:
    """An array cut into blocks, at least one."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(items, i + 1, BLOCK)
    )


def _running(blocks: F.Column, first: F.Column, add) -> F.Column:
    """For each block, what ``add`` has made of ``first`` and all blocks before it."""
    sums = F.aggregate(blocks, F.array(first), lambda s, block: F.concat(s, F.array(add(F.element_at(s, -1), block))))
    return F.slice(sums, F.lit(1), F.size(blocks))


def _part_blocks(parts: F.Column) -> F.Column:
    """The blocks of a cut text, each with the end of the text before it; null if there is no match."""
    before = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1, F.lit(BLOCK)),
        lambda i: F.when(i > 0, F.right(F.get(parts, i - 1), F.lit(CONTEXT))).otherwise(""),
    )
    return F.when(F.size(parts) > 1, F.arrays_zip(_blocks(parts).alias("parts"), before.alias("before")))


def _text_length(total: F.Column, block: F.Column) -> F.Column:
    return F.aggregate(block["parts"], total, lambda n, part: n + F.length(part))


def _mentions(blocks: F.Column) -> F.Column:
    """Start, stop, value and the words before each match, from the blocks of a cut text."""
    none = F.array().cast("array<struct<start:int,stop:int,value:string,before:string>>")

    def add(s: F.Column, part: F.Column) -> F.Column:
        stop = s["at"] + F.length(part)
        mention = F.struct(s["at"].alias("start"), stop.alias("stop"), part.alias("value"), s["before"].alias("before"))
        return F.struct(
            stop.alias("at"),
            F.right(part, F.lit(CONTEXT)).alias("before"),
            (~s["match"]).alias("match"),
            F.when(s["match"], F.concat(s["found"], F.array(mention))).otherwise(s["found"]).alias("found"),
        )

    def of_block(block: F.Column, at: F.Column) -> F.Column:
        start = F.struct(at.alias("at"), block["before"].alias("before"), F.lit(False).alias("match"), none.alias("found"))
        return F.aggregate(block["parts"], start, add, lambda s: s["found"])

    found = F.flatten(F.zip_with(blocks, _running(blocks, F.lit(0), _text_length), of_block))
    return F.when(blocks.isNotNull(), found).otherwise(none)


def _apart(others: F.Column, base: F.Column) -> F.Column:
    """The mentions that overlap none in ``base``; each block is held against the base mentions near it only."""

    def near(block: F.Column) -> F.Column:
        first, last = F.get(block, F.lit(0))["start"], F.element_at(block, -1)["stop"]
        return F.struct(block.alias("block"), F.filter(base, lambda b: (b["start"] < last) & (first < b["stop"])).alias("near"))

    def free(pair: F.Column) -> F.Column:
        return F.filter(
            pair["block"], lambda m: ~F.exists(pair["near"], lambda b: (b["start"] < m["stop"]) & (m["start"] < b["stop"]))
        )

    return F.when(F.size(others) > 0, F.flatten(F.transform(F.transform(_blocks(others), near), free))).otherwise(others)


def _valid(kind: str, value: F.Column) -> F.Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        return _luhn_sum(digits) % 10 == 0
    if kind == "id":
        return F.length(digits) >= 4
    return F.lit(True)


def _secret(value: F.Column) -> F.Column:
    """Whether an identifier looks like a key or password. It is a seed, but only a reliable pattern makes it personal data."""
    return (F.length(value) >= 20) & (F.length(F.regexp_replace(value, "[^A-Za-z]", "")) >= 4)


def _valid_mentions(kind: str) -> F.Column:
    """The valid ones of a kind's mentions, with the patterns before each."""
    return F.transform(
        F.filter(kind, lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(m["start"], m["stop"], m["value"], _patterns(m["before"]).alias("patterns")),
    )


def _of_kind(kind: str) -> F.Column:
    """The base mentions of a kind, marked by its number."""
    return F.transform(kind, lambda m: m.withField("kind", F.lit(KINDS.index(kind))))


def _luhn_sum(digits: F.Column) -> F.Column:
    """Sum of the digits, where every second one from the right counts double, less 9 if that has two digits."""

    def add(total: F.Column, place: F.Column) -> F.Column:
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _patterns(before: F.Column) -> F.Column:
    """What leads to a match, without case: the last two words, and the last word with signs such as ``= "`` after it."""
    lower = F.lower(before)
    words = F.regexp_extract(lower, r"(\p{L}+)[^\p{L}\p{N}]+(\p{L}+)[^\p{L}\p{N}]*$", 0)
    signed = F.regexp_extract(lower, r"\p{L}+[^\p{L}\p{N}]*[=:#\"'][^\p{L}\p{N}]*$", 0)
    both = F.array(F.trim(F.regexp_replace(words, r"[^\p{L}]+", " ")), F.regexp_replace(signed, r"\s+", ""))
    return F.filter(both, lambda pattern: pattern != "")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", confidence: float = 0.6, support: int = 5
) -> DataFrame:
    """Spans of personal data in each whole text, as ``id_col, spans``.

    A span has ``kind, start, stop`` in characters, stop exclusive; spans are
    sorted by kind (e-mail, IP, card, phone, other identifier) and start. Those
    of one kind do not overlap, and other identifiers overlap no span. A pattern
    counts as reliable from ``confidence`` and ``support`` distinct known strings on.
    A null text has no spans. One row per input row; other columns are ignored.
    """
    return _find_by_text(docs, id_col, text_col, confidence, support).select(F.col("doc").alias(id_col), "spans")


def _find_by_text(docs: DataFrame, id_col: str, text_col: str, confidence: float = 0.6, support: int = 5) -> DataFrame:
    """The spans of each row, with its id as ``doc`` and a hash of id and text as ``key``."""
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    clean = F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, PLAIN)).otherwise(text)
    cut = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("key"), clean.alias("text")).select(
        "doc", "key", *[_marked(F.col("text"), k).alias(k) for k in KINDS]
    )
    for step in (_part_blocks, _mentions):
        cut = cut.select("doc", "key", *[step(F.col(k)).alias(k) for k in KINDS])
    found = cut.select("doc", "key", *[_valid_mentions(k).alias(k) for k in KINDS])
    base = F.concat(*map(_of_kind, BASE_KINDS))
    apart = _apart(F.col("id"), F.col("base"))
    mentions = found.withColumn("base", base).select("doc", "key", "base", apart.alias("others")).checkpoint()

    others = mentions.select("doc", "key", F.inline("others")).withColumn("pattern", F.explode("patterns"))
    learnt = (
        others.join(_reliable_patterns(mentions, confidence, support), "pattern")
        .groupBy("doc", "key")
        .agg(F.collect_set(F.struct(F.lit(len(BASE_KINDS)).alias("kind"), "start", "stop")).alias("learnt"))
        .withColumnsRenamed({"doc": "learnt_doc", "key": "learnt_key"})
    )
    same = (F.col("key") == F.col("learnt_key")) & F.col("doc").eqNullSafe(F.col("learnt_doc"))
    placed = F.transform("base", lambda m: F.struct(m["kind"], m["start"], m["stop"]))
    every = F.array_sort(F.concat(placed, F.coalesce("learnt", F.array())))
    names = F.array(*map(F.lit, KINDS))
    return mentions.join(learnt, same, "left").select(
        "doc",
        "key",
        F.transform(every, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"], s["stop"])).alias("spans"),
    )


def _reliable_patterns(mentions: DataFrame, confidence: float, support: int) -> DataFrame:
    """Patterns that mostly introduce known strings.

    What a reliable pattern introduces is known from then on, with the pattern's trust as its
    score, and can make further patterns reliable. This ends when no pattern is added.
    """
    pattern = F.explode("patterns").alias("pattern")
    known = mentions.select(F.inline("base")).select(pattern, "value", F.lit(1.0).alias("seed"))
    others = mentions.select(F.inline("others")).select(pattern, "value", _secret(F.col("value")).cast("double").alias("seed"))
    links = (
        known.unionByName(others)
        .groupBy("pattern", "value")
        .agg(F.max("seed").alias("seed"))
        .checkpoint()
    )
    count = 0
    while True:
        enough = (F.col("trust") >= confidence) & (F.col("seeds") >= support)
        reliable = _scored_patterns(links).where(enough).select("pattern", "trust").checkpoint()
        before, count = count, reliable.count()
        if count == before:
            return reliable.select("pattern")
        learnt = links.join(reliable, "pattern").groupBy("value").agg(F.max("trust").alias("learnt"))
        seed = F.when(F.col("seed") > 0, F.col("seed")).otherwise(F.coalesce("learnt", F.lit(0.0)))
        links = links.join(learnt, "value", "left").select("pattern", "value", seed.alias("seed")).checkpoint()


def _scored_patterns(links: DataFrame) -> DataFrame:
    """Trust in each pattern, after scoring patterns and strings in turn, and its number of known strings."""
    scored = links.withColumn("score", F.col("seed"))
    for turn in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count_if(F.col("seed") > 0).alias("seeds")
        )
        if turn < ROUNDS - 1:
            values = links.join(patterns, "pattern").groupBy("value").agg(F.max(F.greatest("seed", "trust")).alias("score"))
            scored = links.join(values, "value").checkpoint()
    return patterns


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace each span of personal data in the text by its kind in brackets, such as ``[email]``.

    Where spans overlap, the one that starts first is masked, and then what the others add
    goes with it. All columns stay. Each row is masked by what its own text has, also where ids are null or repeated.
    """
    spans = _find_by_text(docs.select(id_col, text_col), id_col, text_col).where(F.size("spans") > 0)
    keyed = spans.dropDuplicates(["key", "doc"]).withColumnsRenamed(
        {"doc": "masked_id", "key": "masked_key", "spans": "masked_spans"}
    )
    by_start = F.array_sort(F.transform("masked_spans", lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    same = (F.xxhash64(docs[id_col], docs[text_col]) == keyed["masked_key"]) & docs[id_col].eqNullSafe(keyed["masked_id"])
    joined = docs.join(keyed.withColumn("masked_spans", _blocks(by_start)), same, "left")
    masked = _masked(F.col(text_col), F.col("masked_spans"))
    return joined.withColumn(text_col, F.when(F.col("masked_spans").isNull(), F.col(text_col)).otherwise(masked)).select(
        *docs.columns
    )


def _masked(text: F.Column, blocks: F.Column) -> F.Column:
    """The text with the kind in place of each span; spans come sorted by start, in blocks."""

    def reach(at: F.Column, block: F.Column) -> F.Column:
        return F.greatest(at, F.array_max(F.transform(block, lambda s: s["stop"])))

    def of_block(block: F.Column, begin: F.Column) -> F.Column:
        # A block's own text is cut out once, since finding a place in a text takes as long as the text before it.
        own = F.struct(block.alias("spans"), begin.alias("begin"), F.substr(text, begin + 1, reach(begin, block) - begin).alias("text"))
        return F.transform(F.array(own), mask)[0]

    def mask(own: F.Column) -> F.Column:
        def add(s: F.Column, span: F.Column) -> F.Column:
            kept = F.substr(own["text"], s["at"] - own["begin"] + 1, span["start"] - s["at"])
            parts = F.array(kept, F.concat(F.lit("["), span["kind"], F.lit("]")))
            return F.struct(
                F.greatest(s["at"], span["stop"]).alias("at"),
                F.when(span["start"] >= s["at"], F.concat(s["parts"], parts)).otherwise(s["parts"]).alias("parts"),
            )

        start = F.struct(own["begin"].alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(own["spans"], start, add, lambda s: F.array_join(s["parts"], ""))

    masked = F.array_join(F.zip_with(blocks, _running(blocks, F.lit(0), reach), of_block), "")
    return F.concat(masked, F.substr(text, F.aggregate(blocks, F.lit(0), reach) + 1))


def _spans_of(*kinds: str) -> F.Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Per document: counts of each kind of personal data, a hash of the spans found by format, and all spans."""
    found = find_personal_data(read(spark, tables_dir, "documents", "doc_id", "text"))
    counts = [F.size(_spans_of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = _listed(_spans_of(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
