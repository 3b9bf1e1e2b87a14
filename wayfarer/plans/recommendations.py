"""Beyond a user's own favourite routes: what similar users search, and what searches lead to a purchase."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.codes import normalize_code
from wayfarer.functions.dates import as_date, utc_day
from wayfarer.plans.profiles import ANONYMOUS_USER, AS_OF, DECAY, LOOKBACK_DAYS, decayed_scores
from wayfarer.plans.tickets import sold_tickets

ROUTE = ["dep", "arr"]
#: Chances that a task works out together (16 MB).
CHANCES = 2_000_000


# --- routes of similar users -------------------------------------------------------

def suggest_new_routes(searches: DataFrame, routes: DataFrame, as_of=AS_OF, top: int = 5) -> DataFrame:
    """Routes that a user hasn't searched lately but users with like searches have.

    The ``chance`` of a route is that of a walk: from the user to one of their routes (by score), on to any user who has it, and to
    any route of that user. Only listed routes count, of which there are few. So the last two steps are summed up first, for each
    pair of routes, and no user meets another one. Every task then gets these sums as a matrix and needs nothing but a user's own
    routes to find the chances of all others, so only the best ones are ever written down as rows.
    """
    spark = searches.sparkSession
    listed = routes.select(normalize_code("scode").alias("dep"), normalize_code("ecode").alias("arr")).dropna().distinct().orderBy(*ROUTE).toArrow()
    numbers = spark.createDataFrame(listed.append_column("route", pa.array(range(len(listed)), pa.int32())))
    scores = decayed_scores(searches, as_of).join(numbers, ROUTE).select("userid", F.struct("route", "score").alias("own"))
    own = scores.groupBy("userid").agg(F.collect_list("own").alias("own")).select("userid", "own.route", "own.score")

    pairs = own.select(F.explode("route").alias("from"), "route").select("from", F.explode("route").alias("to"), (1 / F.size("route")).alias("share"))
    pairs = pairs.groupBy("from", "to").agg(F.sum("share").alias("share")).toArrow()
    steps = np.zeros((len(listed), len(listed)))
    steps[pairs["from"].to_numpy(), pairs["to"].to_numpy()] = pairs["share"].to_numpy()
    # The shares of a user add up to 1, so those of a route add up to the number of its users.
    steps /= np.maximum(steps.sum(axis=1, keepdims=True), 1)
    known = spark.sparkContext.broadcast((listed, steps))

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, steps = known.value
        together = max(1, CHANCES // max(1, len(listed)))
        for batch in batches:
            for at in range(0, len(batch), together):
                users = batch.slice(at, together)
                user, route, chance = _best_new_routes(users["route"], users["score"], steps, top)
                rank = np.arange(len(user)) - np.searchsorted(user, user) + 1
                yield from pa.table({
                    "userid": users["userid"].take(pa.array(user)), **{c: listed[c].take(pa.array(route)) for c in ROUTE},
                    "chance": chance, "rank": rank.astype(np.int32)}).combine_chunks().to_batches()

    return own.mapInArrow(suggest, "userid string, dep string, arr string, chance double, rank int")


def _best_new_routes(routes: pa.ListArray, scores: pa.ListArray, steps: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` routes of each user by chance, then number, without their own: user, route and chance, rounded to 9 decimals."""
    n = len(steps)
    mine = np.zeros((len(routes), n))
    mine[pc.list_parent_indices(routes).to_numpy(), routes.flatten().to_numpy()] = scores.flatten().to_numpy()
    chance = mine / mine.sum(axis=1, keepdims=True) @ steps
    # One whole number holds the rounded chance and, for ties, how early the route comes.
    place = np.floor(chance * 1e9 + 0.5).astype(np.int64) * n + np.arange(n)[::-1]
    place[(mine > 0) | (chance <= 0)] = -1
    best = -np.sort(-place, axis=1)[:, :top]
    user, column = np.nonzero(best >= 0)
    rounded, early = np.divmod(best[user, column], n)
    return user, n - 1 - early, rounded / 1e9


# --- searches that lead to a purchase ----------------------------------------------

PURCHASE_DAYS = 7
FEATURES = ["decayed", "log_searches", "days", "days_since", "share", "log_users_searches"]


def purchase_features(searches: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS, decay: float = DECAY) -> DataFrame:
    """What is known on ``as_of`` about each route that a user searched in the days before."""
    day = F.lit(as_date(as_of))
    age = F.datediff(day, "dt")
    recent = searches.where((F.col("dt") >= F.date_sub(day, lookback_days)) & (F.col("dt") < day) & (F.col("userid") != ANONYMOUS_USER))
    routes = recent.select("userid", normalize_code("dep").alias("dep"), normalize_code("arr").alias("arr"), "dt").dropna()
    found = routes.groupBy("userid", *ROUTE).agg(
        F.sum(F.pow(F.lit(decay), age)).alias("decayed"), F.count("*").alias("n"), F.count_distinct("dt").cast("double").alias("days"),
        F.min(age).cast("double").alias("days_since"))
    users = found.groupBy("userid").agg(F.sum("n").alias("total"))
    return found.join(users, "userid").select(
        "userid", *ROUTE, "decayed", F.log1p("n").alias("log_searches"), "days", "days_since",
        (F.col("n") / F.col("total")).alias("share"), F.log1p("total").alias("log_users_searches"))


def with_purchases(features: DataFrame, orders: DataFrame, details: DataFrame, as_of, days: int = PURCHASE_DAYS) -> DataFrame:
    """The rows with ``bought``: whether the user bought the route within ``days`` days from ``as_of`` on."""
    start = as_date(as_of)
    day = utc_day("bought_at")
    sold = sold_tickets(orders, details).where((day >= F.lit(start)) & (day < F.lit(start + _dt.timedelta(days=days))))
    bought = sold.select("userid", *ROUTE).distinct().withColumn("bought", F.lit(True))
    return features.join(bought, ["userid", *ROUTE], "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def train_purchase_model(searches: DataFrame, orders: DataFrame, details: DataFrame, as_of, path: str) -> PipelineModel:
    """Learn from what was searched before, and bought within, the last ``PURCHASE_DAYS`` days before ``as_of``; the model is stored under the new folder ``path``.

    Nothing from ``as_of`` on is read.
    """
    before = as_date(as_of) - _dt.timedelta(days=PURCHASE_DAYS)
    rows = with_purchases(purchase_features(searches, before), orders, details, before).withColumn("label", F.col("bought").cast("double"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(regParam=1e-4)]
    model = Pipeline(stages=steps).fit(rows)
    model.write().save(path)
    return model


def predict_purchases(model: PipelineModel, searches: DataFrame, as_of) -> DataFrame:
    """Each route that a user searched before ``as_of`` with the probability ``p`` that they buy it soon, and its decayed score."""
    scored = model.transform(purchase_features(searches, as_of))
    return scored.select("userid", *ROUTE, vector_to_array("probability")[1].alias("p"), "decayed")


def ranking_shares(predicted: DataFrame) -> dict[str, float]:
    """How often a bought route stands above one that wasn't (ties count half), by ``p`` and by the decayed score."""
    rows = predicted.withColumn("label", F.col("bought").cast("double"))
    return {by: BinaryClassificationEvaluator(rawPredictionCol=by, numBins=0).evaluate(rows) for by in ("p", "decayed")}
