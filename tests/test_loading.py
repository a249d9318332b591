import pytest

from tests.helpers import rows, settings
from tests.samples import TEAM_CSV
from touchline.plans.loading.deliveries import load_deliveries
from touchline.plans.loading.preview import rank_teams_from_csv
from touchline.schema import PLAYER_STAT, TEAM_STAT


def select_facts(store, table, condition):
    warehouse = store.warehouse()
    return (
        warehouse.with_slug(warehouse[table])
        .filter(condition)
        .select("slug", "team_id", "value")
    )


def test_ranks_teams_directly_from_csv(spark, tmp_path):
    path = tmp_path / "team.csv"
    path.write_text(TEAM_CSV)
    assert rows(rank_teams_from_csv(spark, str(path), k=2)) == [
        (1, "Alba", 12),
        (2, "Brisa", 3),
    ]
    assert rows(rank_teams_from_csv(spark, str(path), "no_such_metric")) == []
