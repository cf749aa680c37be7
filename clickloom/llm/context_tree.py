"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) using aggregations and joins.

Each byte is modelled as eight binary decisions, each with its own context tree. An *n-gram* is an
integer with the target byte in its lowest eight bits and the preceding bytes in the higher bits.
A *node* uses the same encoding, with the decision in place of the byte: a 1 followed by the bits
decided so far. Dropping a node's highest byte gives its parent, so each node has at most 256
children and there are no hot keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.sources.workspace import materialize

MAX_DEPTH = 6


def ngram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return ``unit`` and ``score``, the log10 probability of each n-gram's byte given its context.

    ``ngrams`` holds each n-gram to score in ``unit`` and its training count, possibly zero, in
    ``learned``. The result is the predictive probability given all training text: a mixture of
    the Krichevsky-Trofimov estimates at all depths, weighted by the evidence for each tree.
    """
    decisions = ngrams.selectExpr(
        "*", "explode(sequence(1, 8)) AS undecided"
    ).selectExpr(
        "unit",
        "learned",
        "unit & ~255 | shiftright(256 | unit & 255, undecided) AS node",
        "getbit(unit, undecided - 1) AS bit",
    )
    leaves = decisions.groupBy("node").agg(
        F.expr("sum(learned * (1 - bit)) AS zeros"),
        F.expr("sum(learned * bit) AS ones"),
    )
    levels = [
        materialize(leaves.withColumns({"weighted": _log_kt(), "stop": F.lit(1.0)}))
    ]
    for level in reversed(range(depth)):
        levels.append(materialize(_aggregate_parents(levels[-1], level)))

    mixture = _accumulate_mixture(
        levels.pop().selectExpr("*", "0d AS p0", "0d AS p1", "1d AS rest")
    )
    for level, nodes in enumerate(reversed(levels)):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = _accumulate_mixture(
            nodes.withColumn("parent", _ancestor(level)).join(parents, "parent")
        )
    by_ngram = decisions.join(mixture, "node").groupBy("unit")
    return by_ngram.agg(F.expr("sum(log10(if(bit = 1, p1, p0))) AS score"))


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (level + 1)) - 1)


def _aggregate_parents(children: DataFrame, level: int) -> DataFrame:
    """Compute each parent's counts, weighted log probability and posterior of being a leaf."""
    parent_totals = children.groupBy(_ancestor(level).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("weighted").alias("split"),
    )
    return parent_totals.withColumn("own", _log_kt()).selectExpr(
        "node",
        "zeros",
        "ones",
        "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS weighted",
        "1 / (1 + exp(split - own)) AS stop",
    )


def _accumulate_mixture(nodes: DataFrame) -> DataFrame:
    """Add each node's estimate to its ancestors'; ``rest`` is the weight left for descendants."""
    return nodes.selectExpr(
        "node",
        "p0 + rest * stop * (zeros + 0.5d) / (zeros + ones + 1) AS p0",
        "p1 + rest * stop * (ones + 0.5d) / (zeros + ones + 1) AS p1",
        "rest * (1 - stop) AS rest",
    )


def _log_kt() -> Column:
    """Return the log Krichevsky-Trofimov probability of a sequence with a node's bit counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(x: Column, shift: int = 12) -> Column:
    """Approximate log-gamma by Stirling's series, shifting ``x`` up for ten-digit accuracy."""
    z = x + shift
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = math.prod((x + step for step in range(1, shift)), start=x)
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
