"""Sports-betting position risk and user behaviour.

Inputs: ``positions`` (``position_id, position_name, league, stake_amount,
fair_value, max_risk``), ``market`` prices (``position_id, bookmaker,
market_price, timestamp``), ``bets`` (``user_id, result, profit_loss``),
``open_positions`` (``user_id, stake_amount``), ``profiles`` (``user_id,
username, risk_tolerance, avg_bet_size``) and ``risk_users`` (``id, risk, cost,
time``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import classify

POSITION_COLUMNS = ["position_id", "position_name", "league", "stake_amount", "max_risk", "fair_value"]


def _latest_price(market: DataFrame, keys: list[str], bookmaker_tiebreak: bool) -> DataFrame:
    """Newest price per key; ties go to the larger price, then the smaller bookmaker.

    ``min_by`` over a negated ordering struct keeps this an ordinary aggregate
    (combined per task before the shuffle) even with a string tie-breaker.
    """
    order = [-F.unix_micros(F.col("timestamp").cast("timestamp")),
             F.coalesce(-F.col("market_price"), F.lit(float("inf")))]
    if bookmaker_tiebreak:
        order.append(F.col("bookmaker"))
    cols = [c for c in ["bookmaker", "market_price", "timestamp"] if c not in keys]
    return (market.where(F.col("timestamp").isNotNull() & F.col("position_id").isNotNull())
                  .groupBy(*keys)
                  .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("__m"))
                  .select(*keys, *[F.col(f"__m.{c}").alias(c) for c in cols]))


def risk_level(profit_loss, max_risk):
    return classify([(profit_loss > max_risk, "High"),
                     (profit_loss.between(max_risk * 0.5, max_risk), "Medium")], "Low")


def position_overview(positions: DataFrame, market: DataFrame) -> DataFrame:
    """Per position: P&L at the latest market price and a risk level."""
    latest = _latest_price(market, ["position_id"], bookmaker_tiebreak=True)
    j = positions.select(*POSITION_COLUMNS).join(latest, "position_id")
    pl = (F.col("market_price") - F.col("fair_value")) * F.col("stake_amount")
    return (j.withColumn("profit_loss", pl)
             .withColumn("risk_level", risk_level(F.col("profit_loss"), F.col("max_risk")))
             .select("position_id", "position_name", "league", "stake_amount", "max_risk", "fair_value",
                     "market_price", "profit_loss", "risk_level", F.col("timestamp").alias("last_update")))


def risk_summary(overview: DataFrame) -> DataFrame:
    """Number of positions at each risk level."""
    return overview.groupBy("risk_level").agg(F.count(F.lit(1)).alias("position_count"))


def market_summary(positions: DataFrame, market: DataFrame) -> DataFrame:
    """Latest price per position and bookmaker, for known positions."""
    latest = _latest_price(market, ["position_id", "bookmaker"], bookmaker_tiebreak=False)
    return (positions.select("position_id", "position_name", "league").join(latest, "position_id")
            .select("position_id", "position_name", "league", "bookmaker", "market_price",
                    F.col("timestamp").alias("last_update")))


def user_betting_patterns(bets: DataFrame) -> DataFrame:
    """Per user: bets, wins, losses, mean and total P&L."""
    return bets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_bets"),
        F.count_if(F.col("result") == "Win").alias("wins"),
        F.count_if(F.col("result") == "Loss").alias("losses"),
        F.avg("profit_loss").alias("avg_profit_loss"),
        F.sum("profit_loss").alias("total_profit_loss"))


def real_time_user_exposure(open_positions: DataFrame) -> DataFrame:
    """Per user: total stake of open positions and their number."""
    return open_positions.groupBy("user_id").agg(
        F.sum("stake_amount").alias("total_exposure"), F.count(F.lit(1)).alias("active_positions"))


def high_risk_users(profiles: DataFrame, exposure: DataFrame, patterns: DataFrame,
                    exposure_factor: float = 5.0) -> DataFrame:
    """Users exposed beyond ``exposure_factor`` x their usual bet with a negative mean P&L."""
    j = (profiles.select("user_id", "username", "risk_tolerance", "avg_bet_size")
         .join(exposure.select("user_id", "total_exposure"), "user_id")
         .join(patterns.select("user_id", "total_bets", "avg_profit_loss", "total_profit_loss"), "user_id"))
    return (j.where((F.col("total_exposure") > exposure_factor * F.col("avg_bet_size"))
                    & (F.col("avg_profit_loss") < 0))
             .select("user_id", "username", "risk_tolerance", "total_exposure", "total_bets",
                     "avg_profit_loss", "total_profit_loss"))


def risk_dashboard_rollups(overview: DataFrame, market_latest: DataFrame) -> DataFrame:
    """Dashboard series in long form ``(rollup, label, minute, value)``:
    mean P&L per league per minute of last update, total P&L per risk level,
    mean fair value, and mean latest price per bookmaker."""
    minute = F.date_trunc("minute", F.col("last_update"))
    by_league = (overview.groupBy(F.col("league").alias("label"), minute.alias("minute"))
                 .agg(F.avg("profit_loss").alias("value"))
                 .select(F.lit("avg_profit_by_league").alias("rollup"), "label", "minute", "value"))
    by_level = (overview.groupBy(F.col("risk_level").alias("label"))
                .agg(F.sum("profit_loss").alias("value"))
                .select(F.lit("profit_by_risk_level").alias("rollup"), "label",
                        F.lit(None).cast("timestamp_ntz").alias("minute"), "value"))
    fair = (overview.agg(F.avg("fair_value").alias("value"))
            .select(F.lit("avg_fair_value").alias("rollup"), F.lit(None).cast("string").alias("label"),
                    F.lit(None).cast("timestamp_ntz").alias("minute"), "value"))
    by_book = (market_latest.groupBy(F.col("bookmaker").alias("label"))
               .agg(F.avg("market_price").alias("value"))
               .select(F.lit("avg_price_by_bookmaker").alias("rollup"), "label",
                       F.lit(None).cast("timestamp_ntz").alias("minute"), "value"))
    return by_league.unionByName(by_level).unionByName(fair).unionByName(by_book)


def serve_highest_risks(risk_users: DataFrame) -> DataFrame:
    """Every row at the global maximum risk (the maximum is a scalar subquery)."""
    top = risk_users.agg(F.max("risk")).scalar()
    return risk_users.where(F.col("risk") == top).select("id", "risk", "cost", "time")


def serve_risk_by_spending(risk_users: DataFrame) -> DataFrame:
    """Rows, total and mean cost per risk level."""
    return risk_users.groupBy("risk").agg(
        F.count(F.lit(1)).alias("user_count"), F.sum("cost").alias("total_cost"), F.avg("cost").alias("avg_cost"))
