"""Tests for the command-line interface."""

import pytest

from stakewatch.cli import main
from stakewatch.plans.catalog import all_queries


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_parameters_and_saves_full_result(spark, awkward_dir, tmp_path):
    save_path = f"{tmp_path}/pages"
    main(
        [
            "run",
            "browse_pages",
            "--data",
            awkward_dir,
            "--set",
            "pages=[2,5]",
            "--save",
            save_path,
        ]
    )
    assert (
        sorted(row.page for row in spark.read.parquet(save_path).collect())
        == [2] * 25 + [5] * 25
    )


def test_store_can_be_updated_compacted_and_queried(
    spark, awkward_dir, tmp_path, capsys
):
    main(["run", "merge_feed", "--data", awkward_dir, "--output", str(tmp_path)])
    capsys.readouterr()
    main(["compact", str(tmp_path)])
    assert capsys.readouterr().out.count("user_transactions/commit=") == 2
    main(["run", "page_info", "--data", str(tmp_path)])
    assert "|842 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["nothing"], "no query 'nothing'"),
        (["mean_tax", "--set", "page=1"], "takes no page"),
        (["page_rows", "--set", "page=0"], "at least 1"),
        (["mean_tax", "--data", "/no/such/folder"], "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, awkward_dir, capsys, arguments, message
):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "--data", awkward_dir, *arguments])
    assert message in capsys.readouterr().err
