import json

from rinkline.plans import games
from rinkline.sources.tables import read_table
from tests.builders import GAME_ID, feed, make_play
from tests.comparing import values


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: drop_nulls(item) for key, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def sorted_object(pairs):
    assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
    return dict(pairs)


def test_play_json_export_round_trips(spark, messy_dir):
    sorted_feeds_df = read_table(spark, messy_dir, "game_feeds").orderBy(
        "fetched_at", "feed_id"
    )
    latest_plays_by_game = dict(
        sorted_feeds_df.select("game_pk", "live_data.plays.allPlays").collect()
    )
    expected = {
        (game_id, event_idx): drop_nulls(play.asDict(recursive=True))
        for game_id, plays in latest_plays_by_game.items()
        for event_idx, play in enumerate(plays or [])
    }
    exported_rows = games.play_json_export(spark, messy_dir).collect()
    assert len(exported_rows) == len(expected)
    for row in exported_rows:
        assert row.play_json.startswith("{\n ")
        assert (
            json.loads(row.play_json, object_pairs_hook=sorted_object)
            == expected[row.game_id, row.event_idx]
        )


def test_play_by_play_browser_returns_requested_play(spark, tables):
    plays = [make_play("HIT"), make_play("GOAL", "02:03", period=2, y=None)]
    data_dir = tables(
        game_feeds=[
            feed(game_id, plays, game_id)
            for game_id in (GAME_ID, GAME_ID + 8, 2018030111, 2018030112)
        ]
    )
    (row,) = games.play_by_play_browser(
        spark, data_dir, "2018-2019", regular=True, game_no=2, event_no=2
    ).collect()
    assert (row.game_id, row.marker, row.on_rink, row.coord_x) == (
        GAME_ID + 8,
        "*",
        False,
        None,
    )
    assert row.title == f"GOAL - A play\n02:03 P-2\nAWA{' ' * 31}HOM"


def test_schedule_board_filters_by_date(spark, messy_dir):
    expected = values(
        games.schedule_board(spark, messy_dir).filter("game_date = '2021-10-02'")
    )
    assert expected
    assert values(games.schedule_board(spark, messy_dir, "2021-10-02")) == expected
