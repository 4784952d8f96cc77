"""End-to-end CLI tests, from raw files to a dashboard in a single data directory."""

import json

import pytest

from postpulse.cli import main
from postpulse.sources.warehouse import Warehouse
from postpulse.streaming.dashboards import STATE_TOTALS_SCHEMA
from tests.odd_tables import GEOCODER_RESPONSES
from tests.support import listing_body, collect_sorted, write_file, write_tables

TREES = """\
tree_index,node_index,left_child,right_child,parent_index,split_feature,threshold,value
0,0-S0,0-L0,0-L1,,Column_0,0.0,0
0,0-L0,,,0-S0,,,-1
0,0-L1,,,0-S0,,,1
"""


def test_commands_run_pipeline_end_to_end(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", geocoder_responses=GEOCODER_RESPONSES)

    def run_cli(*args):
        main([*map(str, args), "--data", data_dir])

    def land_scrape(run_id, text):
        item = {"id": f"t{run_id}", "text": text, "author": {"location": "Austin"}}
        downloads = tmp_path / "downloads"
        listings = tmp_path / "listings"
        write_file(
            downloads / f"subject=ada/dataset_id=d{run_id}/items.json",
            json.dumps([item]),
        )
        runs = listing_body(f"d{run_id}")
        write_file(listings / f"subject=ada/listing_id={run_id}/runs.json", runs)
        run_cli("land", "--downloads", downloads, "--listings", listings)

    write_file(tmp_path / "dictionary/index.noun", "win n 1\n")
    write_file(tmp_path / "dictionary/noun.exc", "")
    run_cli("import-lexicon", "--wordnet", tmp_path / "dictionary")
    terms_path = write_file(tmp_path / "terms.csv", "feature,term,idf\n0,win,2.0\n")
    trees_path = write_file(tmp_path / "trees.csv", TREES)
    run_cli("import-model", "--terms", terms_path, "--trees", trees_path)

    land_scrape(1, "Ada WINS")
    export_path = write_file(
        tmp_path / "bob.csv", "tweet,state,state_code\nBob loses,Ohio,OH\n"
    )
    run_cli("ingest", "--follow", "--trigger", "available-now")
    run_cli("backfill", "--export", f"bob={export_path}")
    run_cli("score", "--start", "earliest", "--trigger", "available-now")
    land_scrape(2, "Ada loses")
    run_cli("end-to-end")
    assert "|ada |Texas|2     |1 " in capsys.readouterr().out

    expected = [("ada", "Texas", 2, 1), ("bob", "Ohio", 1, 0)]
    columns = ["name", "state", "scores", "positives"]
    run_cli("dashboard", "state_totals", "--trigger", "available-now")
    totals = Warehouse(spark, data_dir, data_dir).output(
        "state_totals", STATE_TOTALS_SCHEMA
    )
    assert collect_sorted(totals.read(), *columns) == expected
    run_cli("run", "sentiment_by_state", "--save", tmp_path / "report")
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "report")), *columns)
        == expected
    )


def test_options_are_forwarded_to_job(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "bursts")
    main(
        [
            "run",
            "author_bursts",
            "--data",
            odd_dir,
            "--set",
            "min_posts=1",
            "--save",
            output_path,
        ]
    )
    assert min(collect_sorted(spark.read.parquet(output_path), "posts")) == (1,)


def test_job_writes_tables_only_with_out_option(spark, tmp_path):
    data_dir = write_tables(tmp_path, geocoder_responses=GEOCODER_RESPONSES)
    command = ["run", "parse_geocoder_responses", "--data", data_dir]
    main(command)
    assert not (tmp_path / "gazetteer").exists()
    main([*command, "--out", data_dir])
    assert spark.read.parquet(f"{data_dir}/gazetteer/*").count() == len(
        GEOCODER_RESPONSES
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "author_bursts", "--set", "colour=red"], "no option 'colour'"),
        (["run", "author_bursts", "--kafka", "broker.invalid"], "cannot publish"),
        (
            ["backfill", "--export", "ada=x.csv", "--kafka", "broker.invalid"],
            "needs a --topic",
        ),
    ],
)
def test_invalid_options_exit_with_error_message(tmp_path, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([*arguments, "--data", str(tmp_path)])
