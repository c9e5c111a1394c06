"""Learned models over match states, trained with Spark ML on earlier seasons.

Every feature is computed with DataFrame windows over one innings or one
match, so feature building scales with the delivery table; Spark ML fits the
models with distributed optimisers, and scoring applies the fitted numbers
(coefficients, scaling, cluster centres) as built-in column expressions, so no
model object travels with the tasks.
Features are written once to the run's :class:`~crease.sources.workspace.Workspace`: fitting and
scoring read them many times, and would otherwise go back to the deliveries each time.
Training uses seasons up to ``last_train_season``; later seasons are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crease.functions.expressions import legal_ball, zero_if_null
from crease.operators.scorecards import distinct_deliveries, row_fingerprint, team_runs
from crease.sources.workspace import Workspace

LAST_TRAIN_SEASON = 2022


def _scaled_terms(fitted, columns: list[str]) -> list:
    """Column expressions of the standardised features of a fitted scaler stage."""
    scaler = fitted.stages[1]
    std = scaler.std.toArray()
    mean = scaler.mean.toArray() if scaler.getWithMean() else [0.0] * len(columns)
    return [(F.col(c) - float(m)) / float(sd) if sd > 0 else F.lit(0.0)
            for c, m, sd in zip(columns, mean, std)]


def _linear_score(fitted, columns: list[str]):
    """Intercept plus coefficients times standardised features, as an expression.

    Scoring with the fitted numbers as built-in expressions keeps model objects
    out of task closures and keeps scoring inside generated code.
    """
    model = fitted.stages[-1]
    terms = _scaled_terms(fitted, columns)
    score = F.lit(float(model.intercept))
    for w, t in zip(model.coefficients.toArray(), terms):
        score = score + float(w) * t
    return score


def _probability(fitted, columns: list[str]):
    return 1.0 / (1.0 + F.exp(-_linear_score(fitted, columns)))


def _of_match(total: Column) -> Column:
    """An aggregate over all deliveries of the match."""
    return total.over(Window.partitionBy("match_id"))


def _in_order() -> WindowSpec:
    """The deliveries of a match in order, repeats side by side."""
    return Window.partitionBy("match_id").orderBy("innings_no", "over_id", "ball_id", "striker",
                                                  "_print")


def _so_far() -> WindowSpec:
    return _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole_match() -> WindowSpec:
    return _in_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _match_steps(balls: DataFrame, *columns: str) -> DataFrame:
    """Each distinct delivery once: ``runs``, ``out`` and ``legal`` as numbers, and ``columns``.

    Rows are sorted once, by :func:`_in_order`.  That brings repeats side by side, where they are
    dropped without a table of all rows, and windows in the same order don't sort again.
    """
    steps = balls.withColumn("_print", row_fingerprint(balls.columns)[0]).where(
        F.col("match_id").isNotNull()).select(
        "match_id", "innings_no", "over_id", "ball_id", "striker", "season", *columns,
        team_runs().alias("runs"), F.col("player_out").isNotNull().cast("int").alias("out"),
        legal_ball().cast("int").alias("legal"), "_print").repartition("match_id")
    return steps.withColumn("_before", F.lag("_print").over(_in_order())).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("_print"))).drop("_before")


def chase_states(balls: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Every second-innings delivery with the chase state after it and the match label."""
    second = F.col("innings_no") == 2
    chase = _match_steps(balls, "battingteam_sk").withColumns({
        "match_season": F.min("season").over(_whole_match()),
        "first_runs": F.sum(F.when(F.col("innings_no") == 1, F.col("runs"))).over(_whole_match()),
        "chasing_sk": F.min(F.when(second, F.col("battingteam_sk"))).over(_whole_match()),
        **{f"cum_{c}": F.sum(F.when(second, F.col(c))).over(_so_far()) for c in ("runs", "out", "legal")},
    }).where(second & F.col("first_runs").isNotNull())
    names = teams.select(F.col("team_sk").alias("chasing_sk"), F.col("team_name").alias("chaser"))
    label = (matches.where(F.col("match_winner").isNotNull())
             .select("match_id", "match_winner"))
    return chase.join(label, "match_id").join(names, "chasing_sk", "left").select(
        "match_id", "over_id", "ball_id", "match_season",
        (F.col("match_winner") == F.col("chaser")).cast("double").alias("label"),
        "first_runs", (F.col("first_runs") + 1 - F.col("cum_runs")).alias("need"),
        F.greatest(F.lit(0), 120 - F.col("cum_legal")).alias("balls_left"),
        F.greatest(F.lit(0), 10 - F.col("cum_out")).alias("wickets_left"))


def with_chase_features(states: DataFrame) -> DataFrame:
    """Chase states with the model's features, which are cheaper to work out than to store."""
    need, balls_left, wkts_left = (F.col(c) for c in ("need", "balls_left", "wickets_left"))
    return states.select(
        "match_id", "over_id", "ball_id", "match_season", "label",
        need.cast("double").alias("runs_needed"),
        balls_left.cast("double").alias("balls_left"),
        wkts_left.cast("double").alias("wickets_left"),
        (need * 6.0 / (balls_left + 1)).alias("required_rate"),
        (need <= 0).cast("double").alias("target_reached"),
        (wkts_left == 0).cast("double").alias("all_out"),
        (need / (wkts_left + 1)).alias("need_per_wicket"),
        (F.col("first_runs") * 1.0).alias("target_size"))


CHASE_FEATURES = ["runs_needed", "balls_left", "wickets_left", "required_rate", "target_reached",
                  "all_out", "need_per_wicket", "target_size"]


def win_probability(balls: DataFrame, matches: DataFrame, teams: DataFrame,
                    last_train_season: int = LAST_TRAIN_SEASON) -> DataFrame:
    """Chasing side's win probability after every second-innings delivery of later seasons."""
    states = with_chase_features(Workspace(balls.sparkSession, "win-probability").write(
        "states", chase_states(balls, matches, teams)))
    train = states.where(F.col("match_season") <= last_train_season)
    test = states.where(F.col("match_season") > last_train_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CHASE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200,
                           regParam=0.001)]).fit(train)
    return test.select(F.col("match_id").cast("long").alias("match_id"),
                       F.col("over_id").cast("long").alias("over_id"),
                       F.col("ball_id").cast("long").alias("ball_id"),
                       _probability(model, CHASE_FEATURES).alias("win_prob"))


def powerplay_states(balls: DataFrame, legal_mark: int = 36) -> DataFrame:
    """First innings with at least ``legal_mark`` legal balls: state then and final runs."""
    s = _match_steps(balls.where(F.col("innings_no") == 1)).withColumn(
        "nth_legal", F.sum("legal").over(_so_far()))
    early = F.col("nth_legal") - F.col("legal") < legal_mark  # up to the ball that makes the mark
    totals = s.groupBy("match_id").agg(
        F.min("season").alias("match_season"),
        F.sum(F.when(early, F.col("runs"))).cast("double").alias("runs_at_mark"),
        F.sum(F.when(early, F.col("out"))).cast("double").alias("wickets_at_mark"),
        F.sum("runs").cast("double").alias("final_runs"),
        F.max("nth_legal").alias("legal_balls"))
    return totals.where(F.col("legal_balls") >= legal_mark).drop("legal_balls")


def first_innings_projection(balls: DataFrame,
                             last_train_season: int = LAST_TRAIN_SEASON) -> DataFrame:
    """Projected first-innings totals of later seasons from the state after six overs."""
    states = Workspace(balls.sparkSession, "innings-projection").write(
        "states", powerplay_states(balls).withColumn(
            "runs_x_wickets", F.col("runs_at_mark") * F.col("wickets_at_mark")))
    features = ["runs_at_mark", "wickets_at_mark", "runs_x_wickets"]
    train = states.where(F.col("match_season") <= last_train_season)
    test = states.where(F.col("match_season") > last_train_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="final_runs", loss="huber")]).fit(train)
    return test.select(F.col("match_id").cast("long").alias("match_id"),
                       _linear_score(model, features).alias("projected_total"))


def _rate_table(train: DataFrame, key: str, prior: float, strength: float) -> DataFrame:
    """Smoothed wicket rate per ``key`` value from training deliveries."""
    return train.groupBy(key).agg(
        ((F.sum("wicket") + prior * strength) / (F.count(F.lit(1)) + strength))
        .alias(f"{key}_rate"))


def wicket_probability(balls: DataFrame, players: DataFrame,
                       last_train_season: int = LAST_TRAIN_SEASON) -> DataFrame:
    """Chance that a legal delivery of a later season takes a wicket.

    Features: the bowler's and the batter's smoothed wicket rates from training
    seasons (the bowler's style as a fallback group), the phase of the innings
    and the match state before the ball (wickets down, balls bowled, run rate).
    """
    work = Workspace(balls.sparkSession, "wicket-probability")
    w = (Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id", "striker")
         .rowsBetween(Window.unboundedPreceding, -1))
    d = (distinct_deliveries(balls).where(F.col("match_id").isNotNull())
         .withColumn("match_season", _of_match(F.min("season")))
         .withColumn("wicket", F.coalesce(F.col("bowler_wicket") == 1, F.lit(False)).cast("double"))
         .withColumn("wkts_before", F.coalesce(F.sum(F.col("player_out").isNotNull()
                                                     .cast("int")).over(w), F.lit(0)))
         .withColumn("runs_before", F.coalesce(F.sum(team_runs()).over(w), F.lit(0)))
         .withColumn("balls_before", F.coalesce(F.count(F.when(legal_ball(), 1)).over(w),
                                                F.lit(0)))
         .where(legal_ball() & F.col("bowler").isNotNull() & F.col("striker").isNotNull()))
    skills = players.select(F.col("player_id").alias("bowler"), "bowling_skill")
    d = work.write("deliveries", d.join(skills, "bowler", "left").fillna(
        {"bowling_skill": "unknown"}).select(
        "match_id", "innings_no", "over_id", "ball_id", "bowler", "striker", "match_season", "wicket",
        "wkts_before", "runs_before", "balls_before", "bowling_skill"))
    train = d.where(F.col("match_season") <= last_train_season)
    base = train.agg(F.avg("wicket")).first()[0] or 0.0
    feats = (d.join(_rate_table(train, "bowler", base, 200.0), "bowler", "left")
             .join(_rate_table(train, "striker", base, 200.0), "striker", "left")
             .join(_rate_table(train, "bowling_skill", base, 500.0), "bowling_skill", "left"))
    feats = work.write("features", feats.select(
        "match_id", "innings_no", "over_id", "ball_id", "bowler", "striker", "match_season",
        "wicket",
        F.coalesce("bowler_rate", "bowling_skill_rate", F.lit(base)).alias("bowler_rate"),
        F.coalesce("striker_rate", F.lit(base)).alias("striker_rate"),
        F.coalesce("bowling_skill_rate", F.lit(base)).alias("skill_rate"),
        (F.col("over_id") <= 6).cast("double").alias("powerplay"),
        (F.col("over_id") >= 16).cast("double").alias("death"),
        F.col("wkts_before").cast("double").alias("wkts_before"),
        F.col("balls_before").cast("double").alias("balls_before"),
        (F.col("runs_before") * 6.0 / (F.col("balls_before") + 1)).alias("run_rate")))
    work.remove("deliveries")
    cols = ["bowler_rate", "striker_rate", "skill_rate", "powerplay", "death", "wkts_before",
            "balls_before", "run_rate"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="wicket", maxIter=100,
                           regParam=0.05)]).fit(feats.where(
                               F.col("match_season") <= last_train_season))
    scored = feats.where(F.col("match_season") > last_train_season)
    return scored.select(
        *[F.col(c).cast("long").alias(c) for c in
          ["match_id", "innings_no", "over_id", "ball_id", "bowler", "striker"]],
        _probability(model, cols).alias("wicket_prob"),
        F.col("wicket").cast("long").alias("took_wicket"))


ROLE_FEATURES = ["bat_share", "strike_rate", "average", "position", "boundary_share",
                 "bowl_share", "economy", "wickets_per_over", "death_share"]


def player_career_features(balls: DataFrame) -> DataFrame:
    """Career batting and bowling profile of every player who batted or bowled."""
    d = distinct_deliveries(balls, [
        "striker", "bowler", "over_id", "striker_batting_position", "runs_scored", "wides", "noballs",
        "bowler_extras", "bowler_wicket", "player_out"])
    roles = d.select("*", F.posexplode(F.array("striker", "bowler")).alias("role", "player_id"))
    bats, bowls = F.col("role") == 0, F.col("role") == 1
    j = roles.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count(F.when(bats & (zero_if_null("wides") == 0), 1)).alias("faced"),
        F.sum(F.when(bats, zero_if_null("runs_scored"))).alias("runs"),
        F.count(F.when(bats & F.col("runs_scored").isin(4, 6), 1)).alias("boundaries"),
        F.avg(F.when(bats, F.col("striker_batting_position"))).alias("position"),
        F.count(F.when(bats & (F.col("player_out") == F.col("striker")), 1)).alias("outs"),
        F.count(F.when(bowls & legal_ball(), 1)).alias("bowled"),
        F.sum(F.when(bowls, zero_if_null("runs_scored") + zero_if_null("bowler_extras")))
        .alias("conceded"),
        F.count(F.when(bowls & (F.col("bowler_wicket") == 1), 1)).alias("wickets"),
        F.count(F.when(bowls & (F.col("over_id") >= 16), 1)).alias("death_balls"))
    j = j.fillna(0, ["runs", "conceded"])
    total = F.col("faced") + F.col("bowled")
    return j.where(total > 0).select(
        F.col("player_id").cast("long").alias("player_id"), "faced", "bowled",
        (F.col("faced") / total).alias("bat_share"),
        F.when(F.col("faced") > 0, 100.0 * F.col("runs") / F.col("faced")).otherwise(0.0)
        .alias("strike_rate"),
        (F.col("runs") / F.greatest(F.col("outs"), F.lit(1))).alias("average"),
        F.coalesce(F.col("position"), F.lit(11.0)).alias("position"),
        F.when(F.col("faced") > 0, F.col("boundaries") / F.col("faced")).otherwise(0.0)
        .alias("boundary_share"),
        (F.col("bowled") / total).alias("bowl_share"),
        F.when(F.col("bowled") > 0, 6.0 * F.col("conceded") / F.col("bowled")).otherwise(0.0)
        .alias("economy"),
        F.when(F.col("bowled") > 0, 6.0 * F.col("wickets") / F.col("bowled")).otherwise(0.0)
        .alias("wickets_per_over"),
        F.when(F.col("bowled") > 0, F.col("death_balls") / F.col("bowled")).otherwise(0.0)
        .alias("death_share"))


def _role_of_centre(c: dict) -> str:
    """A readable role for a cluster centre (features in original units)."""
    if c["bowl_share"] >= 0.6:
        return "strike bowler" if c["wickets_per_over"] >= 0.3 else "economy bowler"
    if c["bowl_share"] >= 0.25:
        return "all-rounder"
    if c["position"] <= 2.5:
        return "opener"
    if c["position"] >= 5 and c["strike_rate"] >= 130:
        return "finisher"
    return "middle-order batter"


def player_roles(balls: DataFrame, players: DataFrame, clusters: int = 6,
                 seed: int = 11) -> DataFrame:
    """K-means clusters of career profiles, each named after its centre's profile."""
    feats = Workspace(balls.sparkSession, "player-roles").write(
        "profiles", player_career_features(balls).sortWithinPartitions("player_id"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=ROLE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", k=clusters, seed=seed, predictionCol="cluster")]).fit(feats)
    terms = _scaled_terms(model, ROLE_FEATURES)
    distances = [sum(((t - float(c)) * (t - float(c)) for t, c in zip(terms, centre)),
                     F.lit(0.0)) for centre in model.stages[-1].clusterCenters()]
    nearest = F.lit(0)
    best = distances[0]
    for k, d in enumerate(distances[1:], start=1):
        nearest = F.when(d < best, F.lit(k)).otherwise(nearest)
        best = F.least(best, d)
    assigned = feats.withColumn("cluster", nearest)
    centres = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in ROLE_FEATURES])
    names = {r["cluster"]: _role_of_centre(r.asDict()) for r in centres.collect()}
    role = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    reg = players.select("player_id", "player_name")
    return assigned.join(reg, "player_id", "left").select(
        "player_id", "player_name", F.col("cluster").cast("long").alias("cluster"),
        role[F.col("cluster")].alias("role"), F.col("faced").cast("long").alias("balls_faced"),
        F.col("bowled").cast("long").alias("balls_bowled"),
        F.round("strike_rate", 2).alias("strike_rate"), F.round("economy", 2).alias("economy"),
        F.round("position", 2).alias("batting_position"))
