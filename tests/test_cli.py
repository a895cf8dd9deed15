"""CLI tests, from importing a dump on disk to validating the star schema."""

import json

import pytest

from clickmart.cli import main
from tests.support import assert_same_rows, to_local_path, write_tables

# Synthetic test data.
PURCHASE_EVENT = {
    "_id": {"$oid": "a1"},
    "collection": "checkout_success",
    "time_stamp": 1586044800,
    "user_id_db": "42",
    "ip": "10.0.0.1",
    "cart_products": [
        {"product_id": 7, "amount": 2, "price": "1.000,00", "currency": "EUR"}
    ],
}
VIEW_EVENT = {"_id": "a0", "collection": "view_product_detail", "product_id": "7"}
FETCH_RECORD = {
    "fetch_id": 1,
    "product_id": "7",
    "round": 1,
    "priority": 0,
    "url": "c/7",
    "status": 200,
}


def test_commands_build_star_schema_from_dump(spark, tmp_path, capsys):
    files = {
        "dump/events.jsonl": f"{json.dumps(VIEW_EVENT)}\n{json.dumps(PURCHASE_EVENT)}\nnot a document\n",
        "rates.csv": "currency,rate_to_usd\nEUR,1.25\n",
        "notices/1.json": '{"name": "processed/summary/again.jsonl"}',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    write_tables(tmp_path, page_fetches=[{**FETCH_RECORD, "html": "<h1>Ring</h1>"}])

    def run_cli(command):
        args = command.replace("./", f"{tmp_path}/").split()
        return main([*args, "--warehouse", f"{tmp_path}/warehouse", "--prefix", "cli_"])

    run_cli("import ./dump")
    assert spark.table("cli_ingest.quarantine").count() == 1
    run_cli("explore")
    assert "objectId,string" in capsys.readouterr().out
    run_cli("explore --output ./reports")
    assert spark.read.parquet(f"{tmp_path}/reports/fields").count() == len(
        PURCHASE_EVENT | VIEW_EVENT
    )
    run_cli("locate ./ip_ranges.parquet --export ./landing/processed/ip_locations")
    (tmp_path / "no_fetches").mkdir()
    run_cli("crawl ./no_fetches --catalog-prefix c/ --requests ./requests")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/requests"), [("7", 1, 0, "c/7")])
    run_cli("crawl ./page_fetches.parquet --export ./landing/processed/product_details")
    main(["export", f"{tmp_path}/dump", f"{tmp_path}/landing/processed/summary"])
    run_cli("load ./landing")
    run_cli("build --rates ./rates.csv")
    fact_df = spark.table("cli_marts.fact_sales_order")
    assert_same_rows(
        fact_df.select("event_id", "price_usd", "date_key"), [("a1", 1250.0, 20200405)]
    )
    assert run_cli("check") == 0

    (tmp_path / "landing/processed/summary/again.jsonl").write_text(
        json.dumps(VIEW_EVENT)
    )
    run_cli("load ./landing --notices ./notices")
    run_cli("profile")
    assert "view_product_detail" in capsys.readouterr().out
    run_cli("build")
    assert run_cli("check") == 1
    assert "FAIL  stg_events.event_id unique: 1 failures" in capsys.readouterr().out

    (tmp_path / "landing/processed/summary/odd.jsonl").write_text(
        '{"_id": "a2", "option": ""}'
    )
    run_cli("load ./landing")
    run_cli("recover ./landing")
    assert spark.table("cli_raw.summary").where("_id = 'a2'").count() == 1
    with pytest.raises(SystemExit, match="no such landing folder"):
        run_cli("load ./mistyped")


def test_refresh_upserts_locations_after_transfer(spark, tmp_path):
    write_tables(
        tmp_path,
        event_docs=[{"line_no": 1, "doc": json.dumps(PURCHASE_EVENT)}],
        ip_locations=[
            {"ip": "10.0.0.1", "city": "Old"},
            {"ip": "10.0.0.2", "city": "Kept"},
        ],
        ip_ranges=[{"ip_from": 0x0A000000, "ip_to": 0x0A0000FF, "city": "New"}],
    )
    (tmp_path / "rates.csv").write_text("currency,rate_to_usd\n")
    for command in ("transfer ./ ./landing", "build --rates ./rates.csv", "refresh ./"):
        args = command.replace("./", f"{tmp_path}/").split()
        main([*args, "--warehouse", f"{tmp_path}/warehouse", "--prefix", "moved_"])
    cities_df = spark.table("moved_marts.dim_locations").select(
        "ip_address", "city_name"
    )
    assert_same_rows(cities_df, [("10.0.0.1", "New"), ("10.0.0.2", "Kept")])


def test_stream_processes_available_data_and_terminates(spark, awkward_dir, tmp_path):
    main(
        [
            "stream",
            "customers",
            awkward_dir,
            "--warehouse",
            str(tmp_path),
            "--prefix",
            "live_",
        ]
    )
    assert spark.table("live_marts.live_customers").count() > 0


def test_named_query_runs_and_cleans_up_checkpoints_and_databases(
    spark, awkward_dir, tmp_path, capsys
):
    def list_checkpoints_and_databases():
        checkpoint_dirs = to_local_path(
            spark.conf.get("spark.checkpoint.dir")
        ).iterdir()
        return set(checkpoint_dirs), set(spark.sql("SHOW DATABASES").collect())

    main(["list"])
    assert "fact_sales_order" in capsys.readouterr().out
    before = list_checkpoints_and_databases()
    main(["query", "dim_locations", awkward_dir, "--output", f"{tmp_path}/out"])
    assert "city_name" in spark.read.parquet(f"{tmp_path}/out").columns
    assert list_checkpoints_and_databases() == before
