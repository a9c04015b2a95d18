-- The good polls as typed feeds.
-- uses: checked_polls
SELECT game_pk AS game_id, poll_id AS feed_id, polled_at AS fetched_at,
    from_json(try_cast(body AS JSON) -> 'gameData', '{
        "game": {"pk": "BIGINT", "season": "VARCHAR", "type": "VARCHAR"},
        "datetime": {"dateTime": "VARCHAR"},
        "status": {"statusCode": "VARCHAR", "abstractGameState": "VARCHAR"},
        "teams": {"home": {"id": "INTEGER", "name": "VARCHAR", "triCode": "VARCHAR"},
                  "away": {"id": "INTEGER", "name": "VARCHAR", "triCode": "VARCHAR"}},
        "players": "MAP(VARCHAR, STRUCT(id BIGINT, fullName VARCHAR, primaryPosition STRUCT(type VARCHAR)))"
    }') AS game_data,
    from_json(try_cast(body AS JSON) -> 'liveData', '{
        "plays": {"allPlays": [{
            "result": {"event": "VARCHAR", "eventTypeId": "VARCHAR", "description": "VARCHAR",
                       "secondaryType": "VARCHAR", "emptyNet": "BOOLEAN", "penaltyMinutes": "INTEGER",
                       "strength": {"name": "VARCHAR"}},
            "about": {"period": "INTEGER", "periodType": "VARCHAR", "periodTime": "VARCHAR",
                      "periodTimeRemaining": "VARCHAR", "ordinalNum": "VARCHAR", "dateTime": "VARCHAR"},
            "coordinates": {"x": "DOUBLE", "y": "DOUBLE"},
            "team": {"id": "INTEGER", "name": "VARCHAR", "triCode": "VARCHAR"},
            "players": [{"player": {"id": "BIGINT", "fullName": "VARCHAR"}, "playerType": "VARCHAR"}]}]},
        "linescore": {
            "periods": [{"home": {"rinkSide": "VARCHAR"}, "away": {"rinkSide": "VARCHAR"}}],
            "teams": {"home": {"team": {"triCode": "VARCHAR"}, "goals": "INTEGER", "shotsOnGoal": "INTEGER"},
                      "away": {"team": {"triCode": "VARCHAR"}, "goals": "INTEGER", "shotsOnGoal": "INTEGER"}}}
    }') AS live_data
FROM checked_polls
WHERE reason IS NULL
