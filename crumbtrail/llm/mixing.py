"""Training order that mixes sources to target weights.

Each source's share of all tokens is raised to one exponent for all sources
and normalised.  The exponent, between 0 (equal weights) and 1 (weights as the
corpus has them), is bisected: the flattest mixture that keeps to a repetition
limit, or the one with a target entropy.  Every source is then laid out along
the whole training run, in passes that are each a new permutation, and the run
is cut into blocks of a token budget, so that every block has the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crumbtrail.llm.tables import read, staged

MOST_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
#: A permutation is dealt into so many slices, so that no source is one task's work.
SLICES = 1024
#: Subword vocabularies spend about one token on so many bytes of prose.
BYTES_PER_TOKEN = 4
_STEPS = 50


def token_estimate(text: Column) -> Column:
    """Tokens of a text by its size in UTF-8, which also suits languages without spaces; 1 for an empty one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN), F.lit(1)).cast("double")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _weights(tokens: Column, exponent: Column) -> Column:
    """Normalised powers of the token shares."""
    powers = F.transform(tokens, lambda x: F.pow(x / F.array_max(tokens), exponent))
    return F.transform(powers, lambda x: x / _sum(powers))


def source_weights(totals: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """Per source: tokens, exponent, weight, run_tokens and repeats, from ``totals`` (source, tokens).

    Repeats are the passes over a source in a run that shows every source once
    at least.  With ``entropy`` (in nats), the mixture has that entropy, or the
    nearest that exponents from 0 to 1 give; otherwise no source is shown more
    than ``most_repeats`` times.
    """
    one = totals.agg(F.array_sort(F.collect_list(F.struct("source", "tokens"))).alias("sources"))
    one = one.select("sources", F.transform("sources", lambda s: s["tokens"]).alias("tokens"))
    tokens = F.col("tokens")

    def flat_enough(exponent: Column) -> Column:
        """Whether the mixture at ``exponent`` may still be flatter."""
        if entropy is not None:
            weights = _weights(tokens, exponent)
            return -_sum(F.transform(weights, lambda w: w * F.log(F.greatest(w, F.lit(1e-300))))) <= F.lit(entropy)
        return F.pow(F.array_max(tokens) / F.array_min(tokens), 1 - exponent) <= F.lit(most_repeats)

    bounds = F.aggregate(
        F.sequence(F.lit(1), F.lit(_STEPS)),
        F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")),
        lambda at, _: F.when(
            flat_enough((at["low"] + at["high"]) / 2),
            F.struct(at["low"].alias("low"), ((at["low"] + at["high"]) / 2).alias("high")),
        ).otherwise(F.struct(((at["low"] + at["high"]) / 2).alias("low"), at["high"].alias("high"))),
    )
    one = one.withColumn("exponent", bounds["high"])
    one = one.withColumn("weights", _weights(tokens, F.col("exponent")))
    rows = one.select("exponent", F.explode(F.arrays_zip("sources", "weights")).alias("row"))
    rows = rows.select("row.sources.source", "row.sources.tokens", "exponent", F.col("row.weights").alias("weight"))
    # A run that shows the least repeated source once has max(tokens / weight) tokens.
    rows = rows.withColumn("run_tokens", F.max(F.col("tokens") / F.col("weight")).over(Window.partitionBy("exponent")))
    return rows.withColumn("repeats", F.greatest(F.col("weight") * F.col("run_tokens") / F.col("tokens"), F.lit(1.0)))


def _drawn(place: Column, number: Column) -> Column:
    """Place of a row in the permutation of a pass."""
    return F.xxhash64(place, number)


def _row_place() -> Column:
    return F.xxhash64("doc_id", "text")


def _plan(docs: DataFrame, most_repeats: float, entropy: float | None) -> tuple[DataFrame, DataFrame]:
    """Rows with their tokens, and the weights of their sources."""
    sizes = docs.select("doc_id", "source", token_estimate(F.col("text")).alias("tokens"), _row_place().alias("drawn"))
    sizes = staged(sizes, "sizes")
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    weights = staged(source_weights(totals, most_repeats, entropy), "weights")
    return sizes, weights.select(F.col("source").alias("of"), F.col("tokens").alias("total"), "repeats", "run_tokens")


def _placed(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Every showing of every row, with ``share``: how much of its source's part of the run comes before it."""
    shown = (
        sizes.join(weights, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)))
        .withColumn("place", _drawn(F.col("drawn"), F.col("pass")))
        .withColumn("slice", F.pmod("place", F.lit(SLICES)))
    )
    before = Window.partitionBy("of", "pass").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        shown.groupBy("of", "pass", "slice")
        .agg(F.sum("tokens").alias("size"))
        .select("of", "pass", "slice", F.coalesce(F.sum("size").over(before), F.lit(0.0)).alias("before"))
    )
    inside = Window.partitionBy("of", "pass", "slice").orderBy("place", "doc_id")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("x.of").eqNullSafe(F.col("y.of")) & (F.col("x.pass") == F.col("y.pass")) & (F.col("x.slice") == F.col("y.slice"))
    placed = shown.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0.0)))
    placed = placed.alias("x").join(slices.alias("y"), same).select("x.*", "y.before")
    share = (F.col("pass") * F.col("total") + F.col("before") + F.col("inside")) / (F.col("total") * F.col("repeats"))
    return placed.withColumn("share", share).filter("pass = 0 or share < 1")


def mixed_order(
    docs: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """The training order: doc_id, source, pass, block, place and tokens.

    Every document comes once at least; documents of repeated sources come
    again in later passes, of which the last may show a part of the source.
    Blocks are read by number, and documents in a block by ``place``.  A null
    source is a source of its own.  An empty or null text counts as one token.
    Rows that share a ``doc_id`` are rows like any other.  No rows give none.
    """
    block = F.floor(F.col("share") * F.ceil(F.col("run_tokens") / block_tokens))
    return _placed(*_plan(docs, most_repeats, entropy)).select(
        "doc_id", "source", "pass", block.alias("block"), "place", F.col("tokens").cast("long").alias("tokens")
    )


def mixed_documents(docs: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """``docs`` with all columns, each row as often as the training order shows it.

    The last pass over a source ends at one place of its permutation, so a row
    knows from its own place whether that pass still shows it; texts are not
    moved.
    """
    sizes, weights = _plan(docs, most_repeats, entropy)
    ends = (
        _placed(sizes, weights)
        .filter("pass > 0 and pass = ceil(repeats) - 1")
        .groupBy("of")
        .agg(F.max(F.struct("slice", "place")).alias("end"))
    )
    last = weights.alias("w").join(ends.alias("e"), F.col("w.of").eqNullSafe(F.col("e.of")), "left")
    last = staged(last.select(F.struct("w.of", F.ceil("repeats").cast("int").alias("passes"), "end").alias("_mixed")), "passes")
    final = _drawn(F.col("drawn"), F.col("_mixed.passes") - 1)
    reached = F.struct(F.pmod(final, F.lit(SLICES)).alias("slice"), final.alias("place")) <= F.col("_mixed.end")
    times = F.when((F.col("_mixed.passes") == 1) | reached, F.col("_mixed.passes")).otherwise(
        F.greatest(F.col("_mixed.passes") - 1, F.lit(1))
    )
    # All columns travel as one, so that none can clash with those added here.
    whole = docs.select(F.struct("*").alias("_row"), _row_place().alias("drawn"))
    shown = whole.join(last, F.col("_row.source").eqNullSafe(F.col("_mixed.of")))
    return shown.select("_row", F.explode(F.sequence(F.lit(1), times))).select("_row.*")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of all documents."""
    return mixed_order(read(spark, tables_dir, "documents"))
