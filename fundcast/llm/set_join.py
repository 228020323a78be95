"""Links between similar sets, given each set's tokens in one common order.

Two sets are similar when their Jaccard similarity reaches 0.75. A set is described by ``id``, its
size ``n``, its ``tokens`` that other sets have too, from rare to common, the number of those in its
``prefix`` and the number ``shared`` that a partner with the same demand must have in common with it
there. Members of a large group are compared with a leader and joined to its component; pairs are
only listed for sets that are still in different components and could be similar enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.components import connected_components
from fundcast.llm.tables import Written, written

#: Similarity in percent.
SIMILARITY = 75
#: How the leader of a group is chosen in the first rounds: the set from which edited copies stem has
#: no token of its own, and a passage with little around it is the smallest of its group. After that,
#: components and their sets take turns at random.
_LEADERS = (("alone", "n"), ("n", "alone"))
#: Pairs are listed once there are no more of them for each posting of the first round: checking so
#: many costs less than another round.
_PAIRS_PER_POSTING = 8
#: Rounds go on while one connects so large a part of the components that are left.
_WORTHWHILE = 0.05


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the candidate pairs ``(a, b)``, those whose sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = 100 * both >= SIMILARITY * (F.col("n_a") + F.col("n_b") - both)
    return pairs.join(a, "a").join(b, "b").where(similar).select("a", "b")


def _postings(sets: DataFrame) -> DataFrame:
    """A row for each prefix token of each set. ``alone`` counts the set's tokens that no other
    has. ``reach`` bounds what the set can have in common with one that shares this token as its
    ``shared``-th or an earlier one: the tokens from here on, and those before."""
    rows = sets.select("id", "n", "shared", F.size("tokens").alias("m"), F.posexplode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("at", "token"))
    return rows.select("token", "id", "n", "shared", (F.col("n") - F.col("m")).alias("alone"), (F.col("m") - F.col("at") + F.col("shared") - 1).alias("reach"), F.col("id").alias("root"))


def _within_reach(reach: str, n_a: str, n_b: str) -> Column:
    """Whether so many common tokens would make sets of these sizes similar enough."""
    return (100 + SIMILARITY) * F.col(reach) >= SIMILARITY * (F.col(n_a) + F.col(n_b))


def _open_postings(posts: DataFrame) -> DataFrame:
    """Postings that can still link two components: their token occurs in several, and even the
    smallest of its sets is within reach."""
    groups = posts.groupBy("token").agg(F.min("n").alias("least_n"), F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    return posts.join(groups, "token").where(_within_reach("reach", "n", "least_n")).select(*posts.columns)


def _leader_pairs(posts: DataFrame, step: int) -> DataFrame:
    """Each set with the group leader with which it shares most prefix tokens. The leader of a
    token is the first of its sets in the order of the round."""
    order = _LEADERS[step] if step < len(_LEADERS) else [F.xxhash64(c, F.lit(step)) for c in ("root", "id")]
    leaders = posts.groupBy("token").agg(F.min(F.struct(F.array(*[F.col(c).cast("long") if isinstance(c, str) else c for c in order]).alias("rank"), "id", "n", "root")).alias("l")).select("token", F.col("l.id").alias("b"), F.col("l.n").alias("n_b"), F.col("l.root").alias("root_b"))
    met = posts.join(leaders, "token").where((F.col("root") != F.col("root_b")) & _within_reach("reach", "n", "n_b"))
    counted = met.groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("common"))
    return counted.groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))


def _all_pairs(posts: DataFrame) -> DataFrame:
    """Candidate pairs of different components that share as many prefix tokens as they must.

    At the first token that two sets share, all they have in common still lies ahead, so pairs are
    only formed where that is within reach; then their common tokens are counted."""
    ahead = posts.withColumn("reach", F.col("reach") - F.col("shared") + 1)
    left, right = (ahead.select("token", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "shared", "reach", "root")]) for x in "ab")
    fits = _within_reach("reach_a", "n_a", "n_b") & _within_reach("reach_b", "n_a", "n_b")
    met = left.join(right, "token").where((F.col("id_a") < F.col("id_b")) & (F.col("root_a") != F.col("root_b")) & fits)
    pairs = met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.least("shared_a", "shared_b").alias("least")).distinct()
    own, other = posts.select(F.col("id").alias("a"), "token"), posts.select(F.col("id").alias("b"), "token")
    counted = pairs.join(own, "a").join(other, ["b", "token"]).groupBy("a", "b", "least").agg(F.count("*").alias("common"))
    return counted.where("common >= least").select("a", "b")


def _pairs_left(posts: DataFrame) -> int:
    """Pairs of sets that meet at a token, an upper bound for the pairs that would be listed."""
    sizes = posts.groupBy("token").agg(F.count("*").alias("c"))
    return sizes.agg(F.sum(F.col("c") * (F.col("c") - 1) / 2)).first()[0] or 0


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of similar sets that connect every set with all it is similar to.

    Pairs are listed once there are only a few of them for each posting, or when comparing with
    leaders connects nothing more.
    """
    state, linked, step = Written(_open_postings(_postings(sets)), "postings"), None, 0
    few, apart = _PAIRS_PER_POSTING * state.rows.count(), None
    while _pairs_left(state.rows) > few:
        links = written(_verified(_leader_pairs(state.rows, step), sets), "links")
        # Components go on from those of the last round: a link from each set to its root stands for all earlier ones.
        linked = connected_components(links if linked is None else links.union(linked))
        named = state.rows.join(linked.withColumnRenamed("root", "known"), F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("known", "id"))
        after = Written(_open_postings(named.select(*state.rows.columns)), "postings")
        state.drop()
        state, step = after, step + 1
        before, apart = apart, state.rows.select("root").distinct().count()
        if step > len(_LEADERS) and before - apart < _WORTHWHILE * before:
            break
    links = written(_verified(_all_pairs(state.rows), sets), "links")
    state.drop()
    return links if linked is None else links.union(linked)
