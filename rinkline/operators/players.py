"""Season statistics aggregated by player ID."""

from pyspark.sql import DataFrame

from rinkline.functions.sql import aggregate, lookup
from rinkline.operators.ordering import last_per_group
from rinkline.operators.skew import look_up

# Maps the feed's player type to the credit the player receives for a shot.
CREDIT_BY_PLAYER_TYPE = {
    "Shooter": "took",
    "Scorer": "took",
    "Assist": "assisted",
    "Goalie": "faced",
}

# Columns that `compute_player_stats` requires in addition to the model matrix.
PLAYER_STATS_INPUT_COLUMNS = ("season", "game_type", "players")

_STAT_AGGREGATES = {
    "shots": "count_if(credit = 'took')",
    "goals": "count_if(credit = 'took' and label = 1)",
    "assists": "count_if(credit = 'assisted' and label = 1)",
    "xg": "sum(if(credit = 'took', preds_prob, 0D))",
    "shots_against": "count_if(credit = 'faced')",
    "goals_against": "count_if(credit = 'faced' and label = 1)",
    "xg_against": "sum(if(credit = 'faced', preds_prob, 0D))",
}


def compute_player_stats(scored_shots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate shots taken, assisted and faced by season, game type and player, joined to the latest profile.

    A player is counted once per shot and credit, regardless of where or how often the play lists them.
    """
    credits_sql = f"transform(players, one -> struct(one.id as player_id, {lookup('one.type', CREDIT_BY_PLAYER_TYPE)} as credit))"
    group_keys = ["season", "game_type", "player_id"]
    credits_df = scored_shots.selectExpr(
        "*", f"inline(array_distinct({credits_sql}))"
    ).dropna(subset=[*group_keys, "credit"])
    game_stats = aggregate(credits_df, [*group_keys, "game_id"], **_STAT_AGGREGATES)
    season_stats = aggregate(
        game_stats,
        group_keys,
        games="count(*)",
        **{name: f"sum({name})" for name in _STAT_AGGREGATES},
    )
    latest_profiles = last_per_group(profiles, ["player_id"], ["fetched_at"]).select(
        "player_id", "full_name", "position_type"
    )
    return look_up(season_stats, latest_profiles, "player_id", group_keys).select(
        *group_keys, "full_name", "position_type", "games", *_STAT_AGGREGATES
    )
