"""Find credentials in texts, linking parts that are only telling together.

Assigned secrets, access key ids and long hex strings count by themselves. User names, mail
addresses, opaque tokens and service addresses are weak: they are reported only when a part that
completes them (an identifier or address for a secret, a secret for the others) lies beside them, within
``SCOPE`` characters in the same text. What overlaps a part never completes it, and a token in the path
of an address completes identifiers only: links alone are no credentials. Parts are joined by position
ranges, not in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlytics.llm.tables import brought_back, read, set_aside, written

SCOPE = 200
MIN_ASSIGNED = 12
MASK = "[secret]"

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: What counts by itself, then what counts with its complement; spans at one start come in this order.
STRONG = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
}
WEAK = {
    "user": r"""(?i:username|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "token": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}",
    "endpoint": r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\x20\x09-\x0D"'<>]+""",
}
KINDS = {**STRONG, **WEAK}
RANK = {kind: i for i, kind in enumerate(KINDS)}
#: Roles that complete a part of each role; ``path`` is a token inside an address.
COMPLEMENTS = {"identifier": ["secret", "path"], "endpoint": ["secret"], "secret": ["identifier", "endpoint"], "path": ["identifier"]}


def _hits(text: Column, kind: str) -> Column:
    """Every match with the length of the text between it and the one before; the last has no match."""
    pattern = KINDS[kind]
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.lit(kind).alias("kind"), F.length(gap).cast("long").alias("gap"), hit.alias("hit")))
    return F.when(text.rlike(pattern), pieces).otherwise(F.array().cast("array<struct<kind:string,gap:long,hit:string>>"))


def _counts_alone() -> Column:
    """Whether a match is long or mixed enough to be a part at all."""
    long_enough = F.length(F.regexp_extract("hit", ASSIGN, 2)) >= MIN_ASSIGNED
    mixed = F.col("hit").rlike("[0-9]") & F.col("hit").rlike("[a-z]") & F.col("hit").rlike("[A-Z]")
    return F.when(F.col("kind") == "assign", long_enough).when(F.col("kind") == "token", mixed).otherwise(True)


def _parts(scanned: DataFrame) -> DataFrame:
    """Position of every part: _row, kind, start, end and the role it plays in a credential."""
    so_far = Window.partitionBy("_row", "kind").orderBy("pos")
    length = F.coalesce(F.length("hit"), F.lit(0)).cast("long")
    end = F.sum(F.col("gap") + length).over(so_far)
    role = (F.when(F.col("kind").isin("access", "user", "mail"), "identifier")
            .when(F.col("kind") == "endpoint", "endpoint")
            .when((F.col("kind") != "hex") | F.col("hit").rlike("[a-f]"), "secret"))
    return (scanned.select("_row", F.posexplode("hits")).select("_row", "pos", "col.*")
            .withColumn("end", end).withColumn("start", F.col("end") - length)
            .where(F.col("hit").isNotNull() & _counts_alone())
            .select("_row", "kind", "start", "end", role.alias("role")))


def _linked(parts: DataFrame) -> DataFrame:
    """Weak parts outside strong ones that have a complement within the scope.

    A complement ends within the scope before the part or starts within the scope after it. Ends and
    starts are reduced to cells of ``SCOPE`` characters; the first and last per cell and role decide
    exactly whether some lie in a range that is longer than a cell.
    """
    order = Window.partitionBy("_row").orderBy("start", "end")
    strong = F.col("kind").isin(*STRONG)
    before = F.max(F.when(strong, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(strong, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    address = F.max(F.when(F.col("kind") == "endpoint", F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    in_path = (F.col("kind") == "token") & (F.coalesce(address, F.lit(0)) > F.col("start"))
    parts = parts.withColumn("free", free).withColumn("role", F.when(in_path, "path").otherwise(F.col("role")))
    sides = F.array(
        F.struct(F.lit("end").alias("edge"), F.greatest(F.col("start") - SCOPE, F.lit(0)).alias("low"), F.col("start").alias("high")),
        F.struct(F.lit("start").alias("edge"), F.col("end").alias("low"), (F.col("end") + SCOPE).alias("high")))
    weak = (parts.where(~strong & F.col("free")).select("*", F.inline(sides))
            .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / SCOPE), F.floor(F.col("high") / SCOPE)))))
    edges = F.array(*[F.struct(F.lit(edge).alias("edge"), F.col(edge).alias("at")) for edge in ("end", "start")])
    cells = (parts.where("role is not null").select("_row", F.col("role").alias("other"), F.inline(edges))
             .groupBy("_row", "edge", F.floor(F.col("at") / SCOPE).alias("cell"), "other")
             .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    completes = F.concat_ws(" ", "role", "other").isin(*[f"{role} {other}" for role, others in COMPLEMENTS.items() for other in others])
    near = (F.col("last") >= F.col("low")) & (F.col("first") <= F.col("high"))
    return (weak.join(cells, ["_row", "edge", "cell"]).where(completes & near)
            .select("_row", "kind", "start", "end").distinct())


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials of every text.

    Returns the id, ``text_hash`` and ``spans``: an array of start, rank, kind and end, in code points
    with the end exclusive, by start and then kind. One row per input row: repeated rows and null
    ids too; a null or empty text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = written(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.concat(*[_hits(text, kind) for kind in KINDS]).alias("hits")), "hits")
    parts = written(_parts(scanned), "parts")
    strong = parts.where(F.col("kind").isin(*STRONG)).select("_row", "kind", "start", "end")
    rank = F.element_at(F.create_map(*[F.lit(x) for pair in RANK.items() for x in pair]), F.col("kind"))
    spans = (strong.unionByName(_linked(parts)).groupBy("_row")
             .agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:long,rank:int,kind:string,end:long>>")
    return (scanned.select("_row", "id", "text_hash").join(spans, "_row", "left")
            .select(F.col("id").alias(id_col), "text_hash", F.coalesce("spans", none).alias("spans")))


def mask(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows with every credential in their text replaced by ``MASK``; other columns stay.

    Texts without any part pass by; only the others meet their spans in a join.
    """
    columns, used = docs.columns, [id_col, text_col]
    docs = set_aside(docs, used)
    suspect = F.coalesce(F.col(text_col).rlike("|".join(KINDS.values())), F.lit(False))
    spans = (scan(docs, id_col, text_col).where(F.size("spans") > 0)
             .groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.first("spans").alias("_spans")))
    text = F.col(text_col)

    def cut(done: Column, span: Column) -> Column:
        fresh = F.concat(done.out, F.substring(text, (done.at + 1).cast("int"), (span.start - done.at).cast("int")), F.lit(MASK))
        return F.struct(F.greatest(done.at, span.end).alias("at"),
                        F.when(span.start >= done.at, fresh).otherwise(done.out).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("_spans", start, cut,
                         lambda done: F.concat(done.out, F.substring(text, (done.at + 1).cast("int"), F.length(text))))
    found = docs.where(suspect).withColumn("_hash_of_text", F.xxhash64(text))
    same = F.col("_hash_of_text").eqNullSafe(F.col("_hash")) & F.col(id_col).eqNullSafe(F.col("_id"))
    found = found.join(spans, same, "left").withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(masked))
    return brought_back(docs.where(~suspect).unionByName(found.select(docs.columns)), columns, used)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*STRONG))
    return scan(read(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in STRONG], F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
