import pytest

from tests.comparison import assert_matches, connect
from tillhouse.cli import main
from tillhouse.sources.tables import Table
from tillhouse.sql_specs import build_spec_query


def test_jobs_build_warehouse_with_custom_layer_names(
    spark, odd_feeds, tmp_path, capsys
):
    target_args = [
        "--target",
        str(tmp_path / "shop"),
        "--bronze",
        "raw",
        "--silver",
        "clean",
        "--gold",
        "star",
    ]
    for job in ("ingest-crm", "ingest-database", "refresh-tables"):
        main([job, *target_args, "--feeds", odd_feeds])
    main(["publish-model", *target_args])
    main(
        [
            "metrics",
            *target_args,
            "--by",
            "industry",
            "--measures",
            "total_revenue",
            "--output",
            str(tmp_path / "answer"),
        ]
    )

    assert {layer.name for layer in (tmp_path / "shop").iterdir()} == {
        "raw",
        "clean",
        "star",
        "semantic",
    }
    assert_matches(
        spark.read.parquet(str(tmp_path / "answer")),
        connect(odd_feeds),
        build_spec_query("revenue_by_industry"),
    )

    main(["quarantine", *target_args])
    main(["sql", *target_args, "SELECT DISTINCT failed_rules FROM silver_quarantine"])
    assert "non-null transaction_id" in capsys.readouterr().out


def test_query_command_prints_results(spark, odd_feeds, capsys):
    main(["query", "opportunity_funnel", "--feeds", odd_feeds])
    assert "expected_open_amount" in capsys.readouterr().out


def test_unknown_query_error_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "profit", "--feeds", "anywhere"])
    assert "kpi_totals" in capsys.readouterr().err
