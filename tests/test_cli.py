from pathlib import Path

import pytest

from freshet import cli
from freshet.streaming.ingest_sql import RAW_USERS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_prints_job_result(odd_data, capsys):
    cli.main(["user_point_lookup", odd_data, "--user-id", str(2**40)])
    assert str(2**40) in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
