"""Secrets in texts, judged by who owns them.

Patterns find candidates; the corpus tells what they are.  A key that many owners hold is an
example copied from a manual.  A key that one owner holds, in however many repositories, looks
live.  So the values of all candidates are hashed and counted by distinct owners and
repositories, and each span carries both counts and the verdict ``example``.

Kinds of spans, in this order where they start together: ``assign`` (a value given to a name such as
password), ``access`` (access key ids), ``hex`` (long runs of hexadecimal digits), and ``opaque``
(other long runs that mix small letters, capitals and digits).  The last kind is weak evidence,
so its spans count only where they look live.

Positions are in code points, the end exclusive.  A null or empty text has no spans.  Repeated
rows are scanned each by itself, and count as one repository if they share its name.  A null owner
or repository is one like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.common import join_each
from bourse.storage import stored_copy


KINDS = ["assign", "access", "hex", "opaque"]
#: What matches, and the part of a match that is the secret itself.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
    "opaque": (r"[A-Za-z0-9+/_-]{20,}", 0),
}
#: An assigned value is a secret from this length on.
SHORTEST = 6
#: Values that more owners than this hold are examples.
MOST_OWNERS = 2


MATCH = "struct<i:int,gap:int,size:int,kind:int,valid:boolean,secret:bigint>"


def _matches(text: Column, kind: str, values: Column) -> Column:
    """The matches of one kind in order: how far each begins after the end of the one before, its length and the secret in it."""
    pattern, group = PATTERNS[kind]
    pieces = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def match(piece: Column, i: Column) -> Column:
        secret = F.regexp_extract(piece["value"], pattern, group)
        found = F.struct(F.lit(KINDS.index(kind)).alias("kind"), secret.alias("secret"))
        return F.struct(i.alias("i"), piece["gap"].alias("gap"), F.length(piece["value"]).alias("size"), found["kind"].alias("kind"), _valid(found).alias("valid"), F.xxhash64(secret).alias("secret"))

    matched = F.filter(pieces, lambda p: p["value"].isNotNull())  # the last gap has no match after it
    return F.when(F.size(values) > 0, F.transform(matched, match)).otherwise(F.expr(f"cast(array() as array<{MATCH}>)"))


def _valid(span: Column) -> Column:
    secret, assigned, opaque = span["secret"], span["kind"] == KINDS.index("assign"), span["kind"] == KINDS.index("opaque")
    mixed = secret.rlike("[a-z]") & secret.rlike("[A-Z]") & secret.rlike("[0-9]")
    return (~assigned | (F.length(secret) >= SHORTEST)) & (~opaque | mixed)


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """``row, doc_id, text_hash, owner, repository, matches`` of every row."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[id_col].alias("doc_id"),
        text.alias("text"),
        docs[owner_col].cast("string").alias("owner"),
        docs[repository_col].cast("string").alias("repository"),
    )
    values = rows.select("*", *(F.regexp_extract_all("text", F.lit(PATTERNS[k][0]), F.lit(0)).alias(k) for k in KINDS))
    matches = F.concat(*(_matches(F.col("text"), k, F.col(k)) for k in KINDS))
    found = values.select("row", "doc_id", F.xxhash64("text").alias("text_hash"), "owner", "repository", matches.alias("matches"))
    return stored_copy(found)  # row numbers must stay as they are


def _placed(found: DataFrame) -> DataFrame:
    """A row for each valid match of :func:`candidates`, with its ``start`` and ``end`` in the text: the gaps and
    the matches of a kind add up to the text."""
    each = found.where(F.size("matches") > 0).select("row", "owner", "repository", F.inline("matches"))
    until = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(until).cast("int")).where("valid")
    return each.select("row", "owner", "repository", (F.col("end") - F.col("size")).alias("start"), "kind", "end", "secret")


def scan(docs: DataFrame, owner_col: str, repository_col: str, id_col: str = "doc_id", text_col: str = "text", most_owners: int = MOST_OWNERS) -> DataFrame:
    """``doc_id, text_hash, spans`` of every row; a span has ``start, kind, end, owners, repositories,
    example``, kind being an index into KINDS."""
    found = candidates(docs, id_col, text_col, owner_col, repository_col)
    each = stored_copy(_placed(found))
    owned = each.select("secret", "owner", "repository").distinct().groupBy("secret", "owner").count()
    owners = owned.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    judged = join_each(each, owners, "secret").withColumn("example", F.col("owners") > most_owners)
    judged = judged.where(~F.col("example") | (F.col("kind") != KINDS.index("opaque")))
    span = F.struct("start", "kind", "end", "owners", "repositories", "example")
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("judged"))
    whole = found.join(spans, "row", "left")
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,owners:bigint,repositories:bigint,example:boolean>>)")
    return whole.select("doc_id", "text_hash", F.coalesce("judged", empty).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


#: Characters of a text that are looked up together when parts of it are taken out.
CHUNK = 1000


def _parts(text: Column, places: Column) -> Column:
    """The parts of a text from ``first`` to before ``last`` for each place.  The text is cut into chunks once,
    as every look into a long text walks there from its start."""
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    number = lambda at: F.floor(at / CHUNK).cast("int")

    def of(chunks: Column) -> Column:
        near = lambda p: F.array_join(F.slice(chunks, number(p["first"]) + 1, number(p["last"]) - number(p["first"]) + 1), "")
        return F.transform(places, lambda p: F.substring(near(p), p["first"] % CHUNK + 1, p["last"] - p["first"]))

    return F.transform(F.array(chunks), of)[0]


def redacted(docs: DataFrame, owner_col: str, repository_col: str, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span that looks live replaced by ``mark``; examples stay as they are."""
    found = scan(docs, owner_col, repository_col, id_col, text_col).dropDuplicates(["doc_id", "text_hash"])
    live = found.select("doc_id", "text_hash", F.inline("spans")).where(~F.col("example"))
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    live = live.withColumn("first", F.coalesce(F.max("end").over(before), F.lit(0)))
    place = F.when(F.col("start") >= F.col("first"), F.struct("first", F.col("start").alias("last")))  # null: begins inside another
    kept = live.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(place)).alias("kept"), F.max("end").alias("end"))
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row")[text_col].cast("string")
    same = F.col("row")[id_col].eqNullSafe(F.col("doc_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("text_hash"))
    clean = F.concat(F.array_join(_parts(text, F.col("kept")), mark), F.lit(mark), F.substring(text, F.col("end") + 1, F.length(text)))
    new = F.when(F.col("kept").isNull(), F.col("row")[text_col]).otherwise(clean)
    return whole.join(kept, same, "left").select(*((new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
