"""Labels spread along the network of reposts.

An account without a label is as bot-like as its neighbours on average, all at
once: the solution of a large, sparse system of linear equations.  Conjugate
gradients solve it with one join of the links and one aggregation per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.operators.labels import labelled_classes
from botsift.session import checkpointed

#: Greatest error of a score for which the solver stops; scores are asked for to 0.0001.
ERROR = 1e-6
MAX_STEPS = 2000


def repost_links(posts: DataFrame) -> DataFrame:
    """Each pair of accounts linked by reposts, in both directions: ``account``, ``neighbour`` and ``weight`` (distinct posts)."""
    a, b = F.col("user_id"), F.col("retweeted_author")
    pairs = posts.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), "id").distinct()
    weights = pairs.groupBy("a", "b").agg(F.count("*").alias("weight"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("account"), F.col("b").alias("neighbour")),
                             F.struct(F.col("b").alias("account"), F.col("a").alias("neighbour"))))
    return weights.select(ends.alias("x"), "weight").select("x.*", "weight")


def propagated_scores(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """``id_str``, number of ``neighbours`` and ``score`` of every linked account without a label.

    A score is null where no chain of neighbours leads to a labelled account.
    """
    links = checkpointed(repost_links(posts))
    classes = labelled_classes(labels).select(F.col("id").alias("neighbour"), F.coalesce("class", F.lit(0)).alias("class"))
    known = links.join(classes, "neighbour", "left")
    free = checkpointed(known.join(classes.select(F.col("neighbour").alias("account")), "account", "left_anti"))
    # Two systems share a matrix.  The second has every label at 1, so its true solution is 1, or 0 out of reach:
    # that shows both who can be scored and how far the solver has come.
    nodes = free.groupBy("account").agg(
        F.count("*").alias("neighbours"), F.sum("weight").cast("double").alias("degree"),
        F.coalesce(F.sum(F.when(F.col("class") == 1, F.col("weight"))), F.lit(0)).cast("double").alias("bots"),
        F.coalesce(F.sum(F.when(F.col("class").isNotNull(), F.col("weight"))), F.lit(0)).cast("double").alias("labelled"))
    inner = checkpointed(free.where("class is null").select("account", "neighbour", "weight"))
    solved = _solve(nodes, inner)
    reached = F.col("reach") > 0.5
    return solved.select(F.col("account").alias("id_str"), "neighbours", F.when(reached, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).alias("score"))


def _solve(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """``score`` and ``reach`` of each account: solutions for right sides ``bots`` and ``labelled``.

    Columns end in 0 and 1 for the two systems: solution x, residual r and
    direction p.  Residuals are divided by the degree, which evens out busy and
    quiet accounts (Jacobi's preconditioner).
    """
    both = (0, 1)
    state = nodes.select("account", "neighbours", "degree", *[F.lit(0.0).alias(f"x{i}") for i in both],
                         *[F.col(side).alias(f"r{i}") for i, side in enumerate(("bots", "labelled"))],
                         *[(F.col(side) / F.col("degree")).alias(f"p{i}") for i, side in enumerate(("bots", "labelled"))])
    state = checkpointed(state)
    sizes = _sums(state, {f"s{i}": F.col(f"r{i}") ** 2 / F.col("degree") for i in both})
    for _ in range(MAX_STEPS):
        if all(size == 0 for size in sizes.values()):
            break
        directions = state.select(F.col("account").alias("neighbour"), "p0", "p1")
        passed = inner.join(directions, "neighbour").groupBy("account").agg(*[F.sum(F.col("weight") * F.col(f"p{i}")).alias(f"in{i}") for i in both])
        state = state.join(passed, "account", "left").select(
            *state.columns, *[(F.col("degree") * F.col(f"p{i}") - F.coalesce(f"in{i}", F.lit(0.0))).alias(f"q{i}") for i in both])
        state = checkpointed(state)
        curves = _sums(state, {f"s{i}": F.col(f"p{i}") * F.col(f"q{i}") for i in both})
        step = {i: sizes[f"s{i}"] / curves[f"s{i}"] if curves[f"s{i}"] else 0.0 for i in both}
        state = state.select("account", "neighbours", "degree", "p0", "p1", *[(F.col(f"x{i}") + step[i] * F.col(f"p{i}")).alias(f"x{i}") for i in both],
                             *[(F.col(f"r{i}") - step[i] * F.col(f"q{i}")).alias(f"r{i}") for i in both])
        # The known solution's error, and what is left of each residual relative to the account's degree.
        off = F.when(F.abs("x1") > 0, F.abs(F.col("x1") - 1))
        left = F.greatest(*[F.abs(f"r{i}") / F.col("degree") for i in both])
        now = state.agg(*[F.sum(F.col(f"r{i}") ** 2 / F.col("degree")).alias(f"s{i}") for i in both], F.max(off).alias("off"), F.max(left).alias("left")).first()
        if (now["off"] or 0.0) < ERROR and now["left"] < ERROR / 100:
            break
        turn = {i: now[f"s{i}"] / sizes[f"s{i}"] if sizes[f"s{i}"] else 0.0 for i in both}
        sizes = {f"s{i}": now[f"s{i}"] for i in both}
        state = state.select("account", "neighbours", "degree", "x0", "x1", "r0", "r1",
                             *[(F.col(f"r{i}") / F.col("degree") + turn[i] * F.col(f"p{i}")).alias(f"p{i}") for i in both])
    else:
        raise RuntimeError(f"scores did not settle in {MAX_STEPS} steps")
    return state.select("account", "neighbours", F.col("x0").alias("score"), F.col("x1").alias("reach"))


def _sums(df: DataFrame, terms: dict[str, Column]) -> dict[str, float]:
    return {name: value or 0.0 for name, value in df.agg(*[F.sum(c).alias(name) for name, c in terms.items()]).first().asDict().items()}
