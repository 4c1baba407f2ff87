"""End-to-end CLI tests, from command-line arguments to stored output."""

import json
from pathlib import Path

import pytest

from pawledger import cli
from pawledger.feeds import INTAKES, OUTCOMES
from pawledger.jobs.cleaning import STAYS
from pawledger.jobs.comparing import COMPARISON
from pawledger.plans.reports import REPORTS
from pawledger.plans.warehouse import FACT
from pawledger.queries.definitions import build_definition_sql
from pawledger.queries.ingestion import union_landed_datasets
from tests.support import assert_matches_sql, rows


@pytest.fixture
def command(spark, store, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)

    def run(name, *arguments):
        cli.main(
            [
                name,
                *([] if name in ("ask", "list") else ["--store", store.root]),
                *map(str, arguments),
            ]
        )
        return capsys.readouterr().out

    return run


def test_pipeline_stages_run_individually(command, store, small_dir, tmp_path):
    command("land", "--data", small_dir)
    command("clean")
    command("load")
    export_dir = Path(command("export").splitlines()[0])
    assert {file.stem for file in export_dir.glob("*.csv")} == set(REPORTS)
    assert command("dashboard").count("built") == 6
    assert "outcome_mix" in command("findings")
    command("compare", "--output", tmp_path / "comparison")
    assert rows(store.spark.read.parquet(str(tmp_path / "comparison"))) == rows(
        store.read(COMPARISON)
    )

    query_file = tmp_path / "animals.sql"
    query_file.write_text("SELECT count(*) AS animals FROM fact_animal")
    command("sql", "--files", query_file)
    assert rows(store.read("result_animals")) == [(1, store.read(STAYS).count())]


def test_fetch_with_record_cap_populates_reports(command, store, monkeypatch):
    def get_full_page(url, timeout):
        event_date = "2020-01-01" if "intakes" in url else "2020-01-03"
        return json.dumps(
            [
                {"animal_id": f"A{n}", "datetime": event_date, "animal_type": "Dog"}
                for n in range(5000)
            ]
        )

    monkeypatch.setattr(cli, "http_get", get_full_page)
    feed_args = (
        "--intakes",
        "https://portal.example/intakes",
        "--outcomes",
        "https://portal.example/outcomes",
    )
    command("fetch", *feed_args, "--record-cap", 1)
    export_dir = Path(command("run", "--run-id", "trial").strip())
    assert store.read(FACT).count() == 5000
    assert "2020,1,Dog,5000" in (export_dir / "monthly_intake_trend.csv").read_text()


@pytest.mark.parametrize("flags", [[], ["--uniform"]])
def test_clean_csv_builds_stays_from_local_files(command, store, tmp_path, flags):
    intakes_csv = (
        ",".join(INTAKES.required) + '\na,wob,2020-01-01\na,"pip, jr",2020-01-01,NULL\n'
    )
    (tmp_path / "in.csv").write_text(intakes_csv, encoding="utf-8-sig")
    (tmp_path / "out.csv").write_text(
        ",".join(OUTCOMES.required) + "\r\na,2020-01-08,RTO\r\n"
    )
    command(
        "clean-csv",
        "--intakes",
        tmp_path / "in.csv",
        "--outcomes",
        tmp_path / "out.csv",
        *flags,
    )
    stays = rows(
        store.read(STAYS),
        "name",
        "sex_upon_intake",
        "outcome_type",
        "length_of_stay_days",
    )
    assert stays == [("Pip, Jr", None, "Rto", 7)]


def test_update_reapplies_changes_after_second_refresh(command, store, small_dir):
    for name in ("refresh", "update", "refresh", "update"):
        command(name, "--data", small_dir)
    assert_matches_sql(
        store.read(FACT),
        small_dir,
        build_definition_sql(FACT, records="changed_records"),
    )
    assert f"{store.root}/{FACT}/data-" in command("superseded")


def test_land_loads_feeds_completed_by_resume(command, store, odd_dir):
    assert "failed" in command("resume", "--data", odd_dir)
    command("land")
    landed_df = union_landed_datasets(
        store.read(name) for name in store.tables() if name.endswith("_raw")
    )
    assert_matches_sql(landed_df, odd_dir, build_definition_sql("landed_records"))


def test_lists_and_runs_named_queries(command, small_dir):
    assert "outcome_categories" in command("list")
    assert "Return to Owner" in command(
        "ask", "--data", small_dir, "--query", "outcome_categories"
    )
