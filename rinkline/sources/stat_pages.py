"""Parse player season totals from saved HTML pages."""

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from rinkline.functions.sql import with_columns, literal_list

PLAYER_TYPES = ("skaters", "goalies")

_ATTRIBUTES_PATTERN = r"""(?:[\s/](?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)?"""
_REGEX_FLAGS = re.IGNORECASE | re.DOTALL
_NON_CONTENT_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", _REGEX_FLAGS
)
_TABLE_RE = re.compile(
    rf"<table{_ATTRIBUTES_PATTERN}>(.*?)(?:</table\s*>|\Z)", _REGEX_FLAGS
)
_ROW_RE = re.compile(rf"<tr{_ATTRIBUTES_PATTERN}>(.*?)</tr\s*>", _REGEX_FLAGS)
_CELL_RE = re.compile(rf"<t[dh]{_ATTRIBUTES_PATTERN}>(.*?)</t[dh]\s*>", _REGEX_FLAGS)
_TAG_RE = re.compile(rf"</?[a-z][^\s/>]*{_ATTRIBUTES_PATTERN}>", _REGEX_FLAGS)


def first_table(page: str | None) -> list[list[str]] | None:
    """Return the first HTML table as rows of cell text, or None if absent. Ignores comments, scripts and styles."""
    table_match = _TABLE_RE.search(_NON_CONTENT_RE.sub("", page or ""))
    if table_match is None:
        return None
    return [
        [html.unescape(_TAG_RE.sub("", cell)).strip() for cell in _CELL_RE.findall(row)]
        for row in _ROW_RE.findall(table_match[1])
    ]


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with its first table's `header` and `rows`, and add a rejection `reason` (null if valid)."""

    @pandas_udf("array<array<string>>")
    def extract_first_table_udf(html_pages: pd.Series) -> pd.Series:
        return html_pages.map(first_table)

    tables_df = pages_df.withColumn("rows", extract_first_table_udf("html")).drop(
        "html"
    )
    # Skip the first row, which contains only column group headings.
    parsed_df = with_columns(
        tables_df,
        header="get(rows, 1)",
        rows="filter(rows, (cells, position) -> position > 1)",
    )
    return with_columns(
        parsed_df,
        reason=f"""case
            when (player_type in ({literal_list(PLAYER_TYPES)})) is not true then 'wrong_player_type'
            when rows is null then 'no_table'
            when (array_contains(header, 'Player') and array_contains(header, 'Tm')) is not true
                then 'no_player_header' end""",
    )


def extract_player_rows(parsed_pages_df: DataFrame) -> DataFrame:
    """Return one row per player and page. Players who changed teams keep only their total row and are numbered last."""
    exploded_df = parsed_pages_df.where("reason is null").selectExpr(
        "* except (rows)", "posexplode(rows) as (position, cells)"
    )
    extracted_df = with_columns(
        exploded_df,
        player=_cell_expr("Player"),
        team=_cell_expr("Tm"),
        games_played=f"try_cast({_cell_expr('GP')} as int)",
    )
    players_df = with_columns(
        extracted_df.where("player is distinct from 'Player'"),
        is_total="team <=> 'TOT'",
    ).repartition("page_id")
    season_totals_df = with_columns(
        players_df, has_total="max(is_total) over (partition by page_id, player)"
    ).where("is_total = has_total")
    return season_totals_df.selectExpr(
        "page_id",
        "row_number() over (partition by page_id order by is_total, position) as row_no",
        "league",
        "season_year",
        "player_type",
        "player",
        "team",
        "games_played",
        "header",
        "cells",
    )


def _cell_expr(header_name: str) -> str:
    return f"get(cells, cast(array_position(header, '{header_name}') as int) - 1)"
