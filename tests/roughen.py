"""Copy the sample tables and inject synthetic data quality issues: hot keys, nulls and edge-case values."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INPUT_TABLES

# Table -> column -> (fraction of rows to overwrite, replacement values to sample from).
FAULTS = {
    "team_feed": {
        "event_id": (0.1, [None, "fx:match:1001", " fx:match:1002\n"]),
        "sent_at": (0.05, [None]),
        "score": (0.1, ["inf", "-1", "2.5", "TRUE", "3d"]),
        "team_qualifier": (0.1, ["home", "away", None]),
    },
    "player_feed": {
        "event_id": (0.33, ["fx:match:1001"] * 9 + [None]),
        "player_id": (0.2, ["fx:player:7"] * 9 + [None]),
        "sent_at": (0.05, [None]),
        "assists": (0.1, ["-inf", "1e3", " ", 'a "quoted",\r\nline']),
    },
    "wh_season": {
        "name": (0.2, [None, "٢٠٢١", "202"]),
        "league_id": (0.2, ["fx:league:5", None]),
    },
    "wh_league": {"country": (0.5, [None])},
    "wh_team": {"name": (0.5, [None, "", ' Twin, "FC" '])},
    "wh_player": {"name": (0.2, [None, "Twin"])},
    "wh_match": {
        "season_id": (0.05, [None, "unknown"]),
        "home_team_id": (0.1, [None, "fx:team:1", "unknown"]),
    },
    "wh_team_stat": {
        "event_id": (0.1, [None, "fx:match:1001", "fx:match:1001"]),
        "team_id": (0.1, [None, "fx:team:1", "fx:team:1"]),
        "statistic_id": (0.02, [None, 999]),
        "value": (0.01, [math.inf, -4.0, 0.25]),
    },
    "wh_player_stat": {
        "event_id": (0.2, [None] + ["fx:match:1001"] * 9),
        "player_id": (0.1, [None] + ["fx:player:7"] * 9),
        "team_id": (0.33, [None] + ["fx:team:1"] * 19),
        "statistic_id": (0.02, [None, 999]),
        "value": (0.005, [math.inf, -4.0, 1e6]),
    },
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(1)
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = table.to_pylist()
        for column, (fraction, replacements) in FAULTS.get(name, {}).items():
            for record in rng.sample(records, round(fraction * len(records))):
                record[column] = rng.choice(replacements)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: str, target_dir: Path) -> None:
    for name in INPUT_TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
