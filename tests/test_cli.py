import pandas as pd
import pytest

from patentloom.catalog import get_jobs
from patentloom.cli import main
from tests.support import sample_dir


def test_list_and_describe_cover_all_jobs(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    for name in get_jobs():
        assert f"  {name} " in listing
        main(["describe", name])
    assert 'active_after = "2020-12-31"' in capsys.readouterr().out


def test_run_applies_options_and_exports_result(spark, tmp_path):
    query = 'queries={"old": {"_lt": {"patent_date": "1980-01-01"}}}'
    export_args = ["--export", str(tmp_path / "result"), "--format", "csv.gz"]
    main(
        [
            "run",
            "entity_search",
            "--data",
            str(sample_dir("sf0.001")),
            "--set",
            query,
            "--set",
            "limit=2",
            *export_args,
        ]
    )
    result = pd.concat(map(pd.read_csv, (tmp_path / "result").glob("*.csv.gz")))
    assert sorted(result.result_no) == [1, 2] and (result.patent_date < "1980").all()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["describe", "nothing"], "unknown job"),
        (
            ["run", "page_source_hosts", "--data", "x", "--out", "y"],
            "has no options ['out_dir']",
        ),
        (
            ["run", "corpus_search", "--data", "x", "--set", "query={broken"],
            "not valid JSON",
        ),
        (
            ["run", "page_source_hosts", "--data", "x", "--format", "xlsx"],
            "unknown format",
        ),
        (["run", "page_source_hosts", "--data", "nowhere"], "no table 'pages'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
