"""Mix sources to target weights: budgets flow down a tree of categories, then each leaf is drawn.

A node shares its budget among its children by weight. A child that can't use its share, even
repeating its texts, leaves the rest to its siblings; only what all of them can't use goes back up.
Each leaf then gives whole epochs and the beginning of one more, in an order seeded per epoch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlytics.llm.tables import brought_back, read, set_aside, written

#: Draws are counted in so many ranges per leaf before any are sorted.
DRAW_RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"

#: Levels of the corpus, outermost first, each with the weight of a node among its siblings.
#: A power below one of what a node holds lifts small languages and sources.
LEVELS = {"domain": "tokens", "lang": "pow(tokens, 0.7)", "source": "pow(tokens, 0.5)"}
MAX_EPOCHS = 4


def _same(left: str, right: str, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns], F.lit(True))


def budgets(leaves: DataFrame, weights: dict[str, str], budget: float, max_epochs: int) -> DataFrame:
    """Share ``budget`` tokens among leaves, given their columns named in ``weights`` and ``tokens``.

    A node can use its tokens ``max_epochs`` times. A node with no positive weight gets nothing.
    """
    levels = list(weights)
    nodes = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    tree = []
    for depth in range(len(levels), 0, -1):
        weight = F.greatest(F.coalesce(F.expr(weights[levels[depth - 1]]).cast("double"), F.lit(0.0)), F.lit(0.0))
        nodes = nodes.withColumn("weight", weight).withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
        tree.append(nodes)
        nodes = nodes.groupBy(*levels[: depth - 1]).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room"))
    shares = nodes.select(F.least(F.lit(float(budget)), "room").alias("share"))
    for depth, nodes in enumerate(reversed(tree)):
        above = levels[:depth]
        by = Window.partitionBy(*above).orderBy(F.col("room") / F.nullif("weight", F.lit(0.0)), *levels[: depth + 1])
        # with siblings in the order in which they run out, the level at which the budget is spent
        used = F.coalesce(F.sum("room").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(by.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        joined = nodes.alias("n").join(shares.alias("s"), _same("n", "s", above)).select("n.*", F.col("s.share").alias("given"))
        shares = (joined.withColumn("level", F.try_divide(F.col("given") - used, open_weight))
                  .withColumn("level", F.max("level").over(Window.partitionBy(*above)))
                  .withColumn("share", F.least("room", F.col("level") * F.col("weight")))
                  .select(*levels[: depth + 1], "tokens", "share"))
    return shares


def mix(docs: DataFrame, weights: dict[str, str], budget_ratio: float = 1.0, max_epochs: int = MAX_EPOCHS,
        seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``tokens`` and ``copies`` to the texts that a mix of ``budget_ratio`` times all tokens takes.

    ``weights`` gives the category columns, outermost first, and each node's weight among its
    siblings as a SQL expression on its categories and ``tokens``. A token is a word between white space.
    ``copies`` is the number of epochs that hold the text; texts in none are left out. A null
    category is one of its own. Texts without words, null ones too, cost nothing and go with every whole
    epoch of their leaf. Rows that repeat an id are drawn together. A leaf never exceeds its budget.
    Other columns stay, but those named ``tokens`` and ``copies`` are replaced.
    """
    levels = list(weights)
    tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    counted = written(docs.select(F.col(id_col).alias("_id"), *levels, tokens.alias("tokens")), "tokens")
    leaves = counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    share = budgets(leaves, weights, budget_ratio * total, max_epochs)
    epochs = F.coalesce(F.try_divide(F.col("share") * (1 + 1e-12), F.col("tokens")), F.lit(float(max_epochs)))
    plan = written(share.withColumn("epochs", F.floor(epochs).cast("long"))
                   .withColumn("rest", F.floor(F.col("share") - F.col("epochs") * F.col("tokens"))), "plan")

    draw = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("_id"))
    span = F.shiftrightunsigned(draw.bitwiseXOR(F.lit(-(2**63))), 64 - DRAW_RANGES.bit_length() + 1)
    rows = (counted.alias("n").join(plan.alias("s").where("rest > 0"), _same("n", "s", levels))
            .select("n.*", "s.epochs", "s.rest").withColumn("draw", draw).withColumn("range", span))
    by_range = Window.partitionBy(*levels).orderBy("range")
    ranges = (rows.groupBy(*levels, "range", "rest").agg(F.sum("tokens").alias("held"))
              .withColumn("upto", F.sum("held").over(by_range)).where("upto > rest")
              .groupBy(*levels).agg(F.min_by(F.struct("range", (F.col("rest") - F.col("upto") + F.col("held")).alias("left")), "range").alias("last"))
              .select(*levels, "last.*"))
    by_draw = Window.partitionBy(*levels).orderBy("draw")
    cut = (rows.alias("n").join(ranges.alias("s"), _same("n", "s", [*levels, "range"]))
           .select("n.*", "s.left").withColumn("upto", F.sum("tokens").over(by_draw)).where("upto > left")
           .groupBy(*levels).agg(F.min("draw").alias("end")))
    plan = written(plan.alias("n").join(cut.alias("s"), _same("n", "s", levels), "left")
                   .select("n.*", "s.end"), "cuts")

    names = [f"_{i}" for i in range(len(levels))]
    plan = plan.select(*[F.col(c).alias(n) for c, n in zip(levels, names)], "epochs", "end")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(levels, names)])
    used = [id_col, text_col, *levels]
    taken = set_aside(docs, used).withColumn("tokens", tokens).join(plan, same)
    partly = F.coalesce(F.xxhash64(F.lit(seed), F.col("epochs"), F.col(id_col)) < F.col("end"), F.lit(False))
    taken = taken.withColumn("copies", F.col("epochs") + partly.cast("long")).where("copies > 0")
    return brought_back(taken, docs.columns, used, added=["tokens", "copies"])


def with_domain(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the outermost category: texts laid out in table cells, or prose."""
    return docs.withColumn("domain", F.when(F.contains(F.col(text_col), F.lit(" | ")), "table").otherwise("prose"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that a mix of the corpus' own size takes, with how often each is in it."""
    docs = with_domain(read(spark, data_dir, "documents"))
    return mix(docs, LEVELS, seed=11).select("doc_id", *LEVELS, "tokens", "copies")
