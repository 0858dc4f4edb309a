"""Mixing corpus sources to target weights by Poisson replication.

Each source has a rate: its target share of the corpus over its present
share. Every document is repeated a Poisson-distributed number of times with
that mean, so a source under its target is repeated and one over it is
thinned, without counting documents out. The draw inverts the Poisson
distribution at a number hashed from the seed and the document's id, so a
rerun or a recomputed task gives the same copies. The copies are then dealt
out and ordered by another hash, which shuffles the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tables import free_name, stored

SEED = 20240
FLATTENING = 0.5


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """(source, size) of each source, NULL included: bytes of text, and one for each document."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("double").alias("size")
    )


def flattened_weights(sizes: DataFrame, power: float = FLATTENING) -> DataFrame:
    """Target weights (source, weight) between the present shares (power 1) and equal ones (power 0)."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson distribution with
    mean ``rate``, until what is left is below double precision. Terms are
    carried as logarithms, so large rates don't underflow."""
    last = F.ceil(rate + F.lit(12.0) * F.sqrt(rate) + F.lit(24.0)).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])


def replication_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """(source, rate) for targets ``weights`` (source, weight >= 0; one row for
    each source). ``growth`` is the size of the mixed corpus over the present
    one. A source without a weight gets rate 0."""
    targets = weights.select(F.col("source").alias("target"), "weight")
    both = sizes.join(targets, F.col("source").eqNullSafe(F.col("target")), "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0.0))
    )
    size, weight = both.agg(F.sum("size"), F.sum("weight")).first()
    scale = growth * size / weight if size and weight else 0.0
    return both.select("source", (F.lit(scale) * F.col("weight") / F.col("size")).alias("rate"))


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with each row repeated by its source's rate and all rows
    shuffled. The added column ``replica`` (an underscore is appended if the
    name is taken) counts a document's copies from 1.

    A document without an id draws by its text; rows that are alike in both
    draw alike. NULL is a source like any other. An empty table stays empty."""
    replica = free_name(docs, "replica")
    # Written first, so that the planner knows the size of this table and sends it to the documents if it is small.
    steps = stored(
        rates.where("rate > 0").select(F.col("source").alias("of_source"), poisson_steps(F.col("rate")).alias("steps")), "mixing-rates"
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    identity = [F.col(f"`{doc_id}`"), F.when(F.col(f"`{doc_id}`").isNull(), F.col(f"`{text}`"))]
    drawn = docs.select(row.alias("row"), F.col(f"`{source}`").alias("source"), _uniform(F.lit(seed), *identity).alias("at"), F.xxhash64(*identity).alias("name"))
    copies = (
        drawn.join(steps, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", F.size(F.filter("steps", lambda p: p <= F.col("at"))))
        .where("copies > 0")
        .select("row", "name", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("nth"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "name", "nth"))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", F.col("nth").alias(replica))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    growth: float = 1.0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """``docs`` mixed to target ``weights`` (source, weight), by default the
    flattened present shares; see :func:`replicate` for the result."""
    sizes = stored(source_sizes(docs, source, text), "mixing-sizes")
    rates = replication_rates(sizes, flattened_weights(sizes) if weights is None else weights, growth)
    return replicate(docs, rates, doc_id, source, text, seed)
