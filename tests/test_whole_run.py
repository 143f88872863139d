"""End-to-end tests from saved pages to predictions, through the resumable pipeline and the CLI."""

import pytest

from startgate import cli, schemas
from startgate.plans import features, run_all
from tests import builders
from tests.builders import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def site() -> list[dict]:
    return builders.make_site(builders.make_race_history(20, starters=10))


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, warehouse, site, monkeypatch
):
    def run_pipeline(run_id: str, stages=run_all.STAGES) -> list[str]:
        pages_df = make_df(spark, site, schemas.RACE_PAGES)
        return run_all.run_stages(
            pages_df, warehouse, run_id, stages, settings={"gb": {"n_trees": 3}}
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(features, "build_features", lambda *_: 1 / 0)
        run_pipeline("monday")
    assert run_pipeline("monday") == ["features", "train", "predict"]
    assert run_pipeline("monday") == []
    assert run_pipeline("tuesday", ["predict"]) == ["predict"]

    predictions = collect_sorted_tuples(
        warehouse["predictions"].read(),
        "race_id",
        "predicted_rank",
        "predicted_podium",
        "podium",
    )
    assert [row[1] for row in predictions] == [*range(1, 11)] * 2
    assert sum(predicted * actual for _, _, predicted, actual in predictions) >= 4


def test_cli_end_to_end(spark, site, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = builders.write_data_dir(tmp_path / "data", race_pages=site)

    def run_cli(*args: str) -> str:
        cli.main(
            [
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--location",
                f"clean={tmp_path}/apart",
                *args,
            ]
        )
        return capsys.readouterr().out

    run_cli("crawl", "--pages", f"{data_dir}/race_pages.parquet", "--only-new")
    run_cli("clean")
    run_cli("features")
    assert "cv_accuracy" in run_cli("train", "--grids", '{"gb": {"n_trees": [2]}}')
    assert "recall" in run_cli("evaluate", "--model", "Gradient Boosting")
    assert "Athlete 00" in run_cli("history", "--name", "Athlete 00")
    run_cli(
        "--output",
        f"{tmp_path}/board",
        "leaderboard",
        "--season",
        "2022",
        "--gender",
        "men",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/board").count() == 10
        and (tmp_path / "apart").exists()
    )
