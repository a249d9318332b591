"""Generate a small synthetic test league with known team strengths, known player roles and dirty rows."""

import itertools
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from touchline.plans.models.profiles import PLAYER_FEATURES, TEAM_FEATURES

SLUGS = sorted({"score", "shots_on_target", *TEAM_FEATURES, *PLAYER_FEATURES})
TEAM_COUNT = 12
# Players with role n have a higher mean for the n-th entry of PLAYER_FEATURES.
ROLE_POSITIONS = ("FW", "MF", "MF", "DF", "GK", "FW")


def _generate_team_metrics(
    rng: np.random.Generator, advantage: float
) -> dict[str, float]:
    chances = rng.poisson(8 * math.exp(advantage))
    shots = chances + rng.poisson(3)
    on_target = rng.binomial(shots, 0.4)
    return {
        "score": rng.binomial(on_target, 0.5),
        "shots_on_target": on_target,
        "shots_total": shots,
        "chances_created": chances,
        "ball_possession": round(rng.normal(50 + 15 * advantage, 4)),
        "corner_kicks": rng.poisson(5),
        "fouls": rng.poisson(12),
        "yellow_cards": rng.poisson(2),
    }


def _generate_matches_and_team_facts(rng: np.random.Generator) -> tuple[list, list]:
    fixtures = list(itertools.permutations(range(TEAM_COUNT), 2)) * 2 + [(0, 1)] * 130
    matches, facts = [], []
    for index, (home, away) in enumerate(fixtures):
        season = ["s1", "s1", "s2", "s3", "orphan", None, "s1"][index % 7]
        matches.append((f"m{index}", season, "closed", f"t{home}", f"t{away}"))
        advantage = (home - away) / TEAM_COUNT + 0.1
        for team, sign in ((home, 1), (away, -1)):
            metrics = _generate_team_metrics(rng, sign * advantage)
            facts += [
                (f"m{index}", f"t{team}", SLUGS.index(s), v) for s, v in metrics.items()
            ]
    matches += [("self", "s1", None, "t0", "t0"), ("half", "s1", None, "t0", None)]
    facts += [
        (event_id, "t0", SLUGS.index("score"), 1)
        for event_id in ("self", "half", "unknown")
    ]
    return matches, facts


def _generate_player_facts_and_feed(rng: np.random.Generator) -> tuple[list, list]:
    facts, feed = [], []
    for player, match in itertools.product(range(125), range(9)):
        role = player % len(ROLE_POSITIONS)
        ids = {
            "event_id": f"m{match}",
            "player_id": f"p{player}",
            "team_id": f"t{player % TEAM_COUNT}",
        }
        metrics = {
            s: rng.poisson(12 if n == role else 2)
            for n, s in enumerate(PLAYER_FEATURES)
        }
        facts += [
            (*ids.values(), SLUGS.index(slug), value) for slug, value in metrics.items()
        ]
        cells = {
            slug: rng.choice([str(v)] * 20 + ["n.d.", "inf"])
            for slug, v in metrics.items()
        }
        feed.append(
            ids | cells | {"position": ROLE_POSITIONS[role] if player > 3 else "mf"}
        )
    feed += [{"player_id": " "}, {"player_id": "unused", "position": "NA"}]
    return facts, [row | {"line_id": line_id} for line_id, row in enumerate(feed)]


def _inject_dirty_rows(rng: np.random.Generator, facts: list[tuple]) -> list[tuple]:
    """Drop random facts, add duplicates, infinities and null foreign keys, then assign record IDs."""
    sampled = [(*fact[:-1], float(fact[-1])) for fact in facts if rng.random() > 0.03]
    infinite_rows = [(*fact[:-1], math.inf) for fact in sampled[::97]]
    null_key_rows = [
        (*f[:i], None, *f[i + 1 :]) for f in sampled[::89] for i in range(len(f) - 1)
    ]
    return [
        (n, *fact)
        for n, fact in enumerate(
            infinite_rows + sampled + sampled[::41] + null_key_rows
        )
    ]


def write_toy_league(tables_dir: Path) -> None:
    """Populate the existing empty input tables in `tables_dir` with the synthetic league."""
    rng = np.random.default_rng(7)
    matches, team_facts = _generate_matches_and_team_facts(rng)
    player_facts, player_feed = _generate_player_facts_and_feed(rng)
    tables = {
        "wh_season": [("s1", "1", "l1"), ("s2", "2", "l1"), ("s3", None, "l2")],
        "wh_metric": [
            (metric_id, slug, slug) for metric_id, slug in enumerate([*SLUGS, "unused"])
        ],
        "wh_match": matches,
        "wh_team_stat": _inject_dirty_rows(rng, team_facts),
        "wh_player_stat": _inject_dirty_rows(rng, player_facts),
        "player_feed": player_feed,
    }
    for name, rows in tables.items():
        path = tables_dir / f"{name}.parquet"
        schema = pq.read_schema(path)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), path)
