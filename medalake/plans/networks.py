"""Graph analysis of athletes: connected components of teammates and PageRank over defeats.

Athletes are linked through their team or contest rather than pairwise, so the cost scales with the
number of entries instead of quadratically with team or contest size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalake.functions.text import normalized
from medalake.operators.cleaning import normalize_and_deduplicate, require_present
from medalake.operators.components import connected_components, build_star_edges
from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.sources.dataset import Dataset
from medalake.workspace import materialize, release

DAMPING_FACTOR = 0.85
PAGERANK_ITERATIONS = 10

_TEAM_KEY = ["result_id", "country_noc"]
_MEMBER_KEY = [*_TEAM_KEY, "athlete_id"]
_ENTRY_KEY = ["result_id", "athlete_id"]


def group_teammates(results: DataFrame) -> DataFrame:
    """Return each team athlete's team count and connected component in the teammate graph."""
    members = require_present(
        results.filter("is_team").select(_MEMBER_KEY), _MEMBER_KEY
    )
    members = materialize(normalize_and_deduplicate(members))
    athletes = members.groupBy("athlete_id").agg(F.count("*").alias("teams"))
    components = connected_components(
        athletes, "athlete_id", build_star_edges(members, _TEAM_KEY, "athlete_id")
    )
    return components.select("athlete_id", "group_id", "group_size", "teams")


class _DefeatGraph:
    """A bipartite graph that propagates ratings from losers through contests to winners.

    ``athletes`` holds each athlete's ``wins`` and ``links``, their count of loser-to-winner edges.
    ``losses`` holds the ``share`` of an athlete's rating contributed to each winner of a contest.
    """

    def __init__(self, results: DataFrame):
        entries = materialize(
            require_present(results, _ENTRY_KEY)
            .groupBy(_ENTRY_KEY)
            .agg(F.max(normalized("medal").eqNullSafe("gold")).alias("won"))
        )
        self._hot = {key: HotKeys(entries, [key]) for key in _ENTRY_KEY}
        self._wins = materialize(entries.filter("won").drop("won"))
        winner_counts = self._wins.groupBy("result_id").agg(
            F.count("*").alias("winners")
        )
        out_degree = F.sum(F.when(~F.col("won"), F.col("winners")))
        self.athletes = materialize(
            self.join(entries, winner_counts, "result_id", "left")
            .groupBy("athlete_id")
            .agg(F.count_if("won").alias("wins"), out_degree.alias("links"))
        )
        self._population = self.athletes.count()
        losses = self.join(
            entries.filter("NOT won"), self.athletes.filter("links > 0"), "athlete_id"
        )
        self.losses = losses.select(
            *_ENTRY_KEY, "wins", (DAMPING_FACTOR / F.col("links")).alias("share")
        )

    def join(
        self, entries: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join entries to a contest or athlete lookup table, handling skewed keys."""
        return skew_join(entries, lookup, [on], how, hot=self._hot[on])

    def hand_over(self, losses: DataFrame) -> DataFrame:
        """Return one row per win with the total ``share`` contributed by that contest's losses."""
        contest_totals = losses.groupBy("result_id").agg(F.sum("share").alias("share"))
        return self.join(self._wins, contest_totals, "result_id").select(
            "athlete_id", "share"
        )

    def settle(self, contribs: DataFrame) -> tuple[DataFrame, float]:
        """Return each winner's summed ``credit`` and the base rating that keeps the mean at 1."""
        credit = materialize(
            contribs.groupBy("athlete_id").agg(F.sum("share").alias("credit"))
        )
        total = credit.agg(F.sum("credit")).first()[0]
        return credit, 1 - (total / self._population if total else 0)


def compute_athlete_pagerank(
    results: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank with edges from the losers of each contest to its winners.

    Ratings start at 1 and keep a mean of 1. Each is a uniform ``base_rating`` plus ``credit``, the
    contributions from defeated opponents. Only winners have credit, so iterations process only
    winners. The base rating's contribution to a winner is a fixed multiple of it, precomputed in
    ``base_weights``.
    """
    graph = _DefeatGraph(results)
    base_weights, base_rating = graph.settle(graph.hand_over(graph.losses))
    losses_of_winners = materialize(graph.losses.filter("wins > 0").drop("wins"))
    credit = base_weights
    for _ in range(iterations - 1):
        losses = graph.join(losses_of_winners, credit, "athlete_id")
        credit_contribs = graph.hand_over(
            losses.withColumn("share", losses.share * losses.credit)
        )
        base_contribs = base_weights.select(
            "athlete_id", (base_weights.credit * base_rating).alias("share")
        )
        previous_credit = credit
        credit, base_rating = graph.settle(credit_contribs.unionByName(base_contribs))
        if previous_credit is not base_weights:
            release(previous_credit)
    rating = (base_rating + F.coalesce("credit", F.lit(0.0))).alias("rating")
    return graph.athletes.join(credit, "athlete_id", "left").select(
        "athlete_id", "wins", rating
    )


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of athletes connected by shared teams across all editions."""
    return group_teammates(Dataset(spark, data_dir).results)


def athlete_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each athlete by the strength of the opponents they defeated, using PageRank."""
    return compute_athlete_pagerank(Dataset(spark, data_dir).results)
